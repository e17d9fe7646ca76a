"""Grouping spelling variants: words that are one edit apart, led by the most frequent one.

Comparing all words with each other is out of the question, and so is looking up every string one
edit away, as any letter may come in anywhere. Here letters are first hashed to a few symbols. A
reduced word has few possible neighbours, so all of them are generated and looked up among the
reduced words; the words found that way are compared as they are written. Words that are one edit
apart have reduced words that are equal or one edit apart, so no pair is lost.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.bit_filter import build_filter, mixed
from placekit.llm.storage import as_bytes, slices, stored

#: Letters become this many symbols.
SYMBOLS = 8
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000
#: Multiplier of the words' polynomial hashes, and the number that undoes it modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15
_UNDONE = pow(_FACTOR, -1, 1 << 64)


def noisy_words(text: str, doc_id: bytes, one_in: int, shortest: int) -> Iterator[tuple[str, int]]:
    """The words of a text with their number, some of them with a letter left out.

    Words are runs of Latin letters (up to U+00FF) in which A-Z were lower-cased. Where the CRC-32
    of document and word is a multiple of ``one_in``, the letter it points to is deleted, which
    makes misspellings that are the same in every run. Shorter results are left out.
    """
    start = zlib.crc32(doc_id + b":")
    for word, n in Counter(re.findall(rf"[a-zÀ-ÿ]{{{shortest},}}", text)).items():
        mark = zlib.crc32(word.encode(), start)
        if mark % one_in == 0:
            place = mark % len(word)
            word = word[:place] + word[place + 1 :]
            if len(word) < shortest:
                continue
        yield word, n


def count_words(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", one_in: int = 31, shortest: int = 7, least: int = 2
) -> DataFrame:
    """(word, n) for all words of ``noisy_words`` that occur ``least`` times or more.

    A null text has no words, a null id is an empty one, and repeated rows count each.
    """

    def counted(words: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, 1):
                for name, raw in zip(as_bytes(part.column(0)), as_bytes(part.column(1))):
                    for word, n in noisy_words(raw.lower().decode("utf-8", "replace"), name, one_in, shortest):
                        words[word] = words.get(word, 0) + n
                if len(words) > COUNTED_AT_ONCE:
                    yield counted(words)
                    words = {}
        yield counted(words)

    rows = docs.select(F.col(doc_id).cast("string").alias("_id"), F.col(text).alias("_text"))
    counts = rows.mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list, and their symbols (from 1) in rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        letters = np.array([words[i] for i in places], f"U{length}").view(np.uint32).reshape(len(places), length)
        yield places, letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length, _FACTOR, np.uint64))))


def reduced_hashes(words: list[str]) -> np.ndarray:
    """One hash (uint64) for each word's symbols; words of equal symbols have equal ones."""
    hashes = np.zeros(len(words), np.uint64)
    for places, symbols in _by_length(words):
        hashes[places] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return mixed(hashes)


def neighbourhoods(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and ``reduced_hashes`` of all that is at most one edit from their symbols.

    Each reduced neighbour comes once for a word: of equal symbols in a row only the last is
    deleted, and a symbol is never put before itself.
    """
    factor, undone = np.uint64(_FACTOR), np.uint64(_UNDONE)
    for places, symbols in _by_length(words):
        n, length = symbols.shape
        powers = _powers(length)
        before = np.zeros((n, length + 1), np.uint64)
        np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
        after = before[:, -1:] - before
        yield places, mixed(before[:, -1])
        following = np.concatenate((symbols[:, 1:], np.zeros((n, 1), np.uint64)), axis=1)
        row, at = np.nonzero(symbols != following)
        yield places[row], mixed(before[row, at] + after[row, at + 1] * undone)
        ended = np.concatenate((symbols, np.zeros((n, 1), np.uint64)), axis=1)
        for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
            row, at = np.nonzero(ended != symbol)
            yield places[row], mixed(before[row, at] + symbol * powers[at] + after[row, at] * factor)
            row, at = np.nonzero(symbols != symbol)
            yield places[row], mixed(before[row, at] + symbol * powers[at] + after[row, at + 1])


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all ordered pairs of distinct words (word, n) one edit apart."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = reduced_hashes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["word", "n", "reduced"])

    reduced = stored(spark, words.select("word", "n").mapInArrow(reduce, "word string, n long, reduced long"), "reduced-words")
    known = build_filter(spark, reduced.select("reduced"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 1 << 16):
                found = [(places[held], hashes[held]) for places, hashes in neighbourhoods(part.column(0).to_pylist())
                         if (held := known.may_hold(hashes)).any()]
                for places, hashes in found:
                    rows = part.take(pa.array(places))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes.view(np.int64))], ["word", "n", "reduced"])

    sought = reduced.select("word", "n").mapInArrow(look_up, "word string, n long, reduced long")
    others = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "reduced")
    return sought.join(others, "reduced").where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def _roots(spark: SparkSession, forms: DataFrame, steps: int) -> DataFrame:
    """(word, root) where at most ``steps`` forms lead from a word to its root.

    Each round doubles how far a word sees.
    """
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "word-forms")
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(spark, roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-forms")
    return roots


def group_variants(spark: SparkSession, words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``words`` (word, n).

    A word's form is the most frequent word one edit away (of equals the first in code-point
    order), if that is at least ``ratio`` times as frequent as the word. Its root is where its
    forms lead in the end, or the word itself. No words give an empty result.
    """
    words = stored(spark, words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    nearest = near_words(spark, words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(spark, words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "judged-words")
    # Counts grow by the ratio at every step, which bounds the number of steps.
    most, steps = judged.agg(F.max("form_n")).first()[0] or 0, 0
    while most >= ratio:
        most, steps = most // ratio, steps + 1
    roots = _roots(spark, judged.where(F.col("form").isNotNull()), steps)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
