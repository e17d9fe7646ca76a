"""Mining phrases whose words occur together more often than chance would have it.

Counts are kept in stripes: each beginning of a phrase keys a counter of the words that follow it.
Tasks add up whole stripes over all that they read, and Spark merges those element by element, so a
beginning that many different words follow is spread over all tasks. One structure then tells how often a phrase and
its beginning occur, and how often the most frequent longer phrase does.

A phrase can only be frequent if all its parts are. Phrases are counted by their hashes first, which
are short: pairs in all texts, then, within frequent pairs, phrases that grow by one word at a time from
parts that are frequent. Only phrases whose hash is frequent are then counted by their words, all lengths
at once. Tasks know frequent hashes by bit filters of bounded size, which may let others pass but lose
none; all counts are exact.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.bit_filter import BitFilter, build_filter, mixed
from placekit.llm.storage import as_bytes, slices, stored

#: Characters that no phrase crosses; in UTF-8 the byte 0xFF never occurs and can stand for them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"\xff"
_PLAIN = bytes(0xFF if b in BREAKS else 0x20 if b == 0x09 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text that are counted at once.
TEXT_BYTES = 8 << 20
#: Bytes of counts that a task adds up before it hands them on.
COUNT_BYTES = 16 << 20
_STRIPE = "lang string, prefix string, stripe map<string, long>"


def _passages(texts: list[bytes]) -> Iterator[bytes]:
    """Lower-cased texts with their breaks marked, cut at breaks into passages of bounded size.

    Only a text that goes on without any break makes a longer one.
    """
    joined = _BREAK.join(texts).translate(_PLAIN)
    start = 0
    while start < len(joined):
        end = joined.find(_BREAK, start + TEXT_BYTES)
        end = len(joined) if end < 0 else end
        yield joined[start:end]
        start = end


class Passage:
    """A passage as numbers: ``codes`` holds each word's place in ``words``, 0 for a break."""

    def __init__(self, passage: bytes, lang: str):
        places = defaultdict(itertools.count().__next__)
        places[_BREAK]
        self.tokens = passage.replace(_BREAK, b" \xff ").split()
        self.codes = np.fromiter(map(places.__getitem__, self.tokens), np.int64, len(self.tokens))
        self.words = list(places)
        self._seed = xxhash.xxh3_64_intdigest(lang.encode())

    def starts(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words starts at each place."""
        found = np.zeros(len(self.codes), bool)
        last = len(self.codes) - length + 1
        if last > 0:
            found[:last] = True
            for i in range(length):
                found[:last] &= self.codes[i : last + i] > 0
        return found

    @functools.cached_property
    def _hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(word, self._seed) for word in self.words], np.uint64)[self.codes]

    def hashes(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start at ``places``."""
        sums = np.zeros(len(places), np.uint64)
        for i in range(length):
            sums = sums * np.uint64(_FACTOR) + self._hashes[places + i]
        return mixed(sums)

    def frequent(self, length: int, parts: BitFilter, part: int) -> np.ndarray:
        """Where phrases start whose parts of ``part`` words may all be frequent."""
        held = self.starts(part)
        places = np.flatnonzero(held)
        held[places] = parts.may_hold(self.hashes(places, part))
        found = self.starts(length)
        for i in range(length - part + 1):
            found[: len(found) - i] &= held[i:]
        return found

    def counts(self, length: int, starts: np.ndarray) -> pa.Table:
        """(prefix, next, n) of the phrases at ``starts``: all but the last word, the last, and how often both occur."""
        n = len(self.words)
        prefix = np.zeros(len(starts), np.int64)
        for i in range(length - 1):
            prefix = np.unique(prefix * n + self.codes[starts + i], return_inverse=True)[1]
        found, first, times = np.unique(prefix * n + self.codes[starts + length - 1], return_index=True, return_counts=True)
        words = pa.array(self.words, pa.binary())
        parts = [words.take(pa.array(self.codes[starts[first] + i])) for i in range(length - 1)]
        prefixes = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(found), pa.binary())
        # Words are whole stretches between ASCII bytes of a text, so they are text themselves.
        last = words.take(pa.array(found % n)).view(pa.string())
        return pa.table({"prefix": prefixes.view(pa.string()), "next": last, "n": pa.array(times, pa.int64())})


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Passage]]:
    """The passages of (lang, text) rows, texts of one language together."""
    for batch in batches:
        for part in slices(batch, 1, TEXT_BYTES):
            texts = defaultdict(list)
            for lang, text in zip(part.column(0).to_pylist(), as_bytes(part.column(1))):
                texts[lang].append(text)
            for lang, some in texts.items():
                for passage in _passages(some):
                    yield lang, Passage(passage, lang)


def _sums(counts: list[pa.Table]) -> pa.Table:
    """(lang, prefix, next, n) with the counts of equal phrases added up."""
    sums = pa.concat_tables(counts).group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
    return sums.rename_columns(["lang", "prefix", "next", "n"])


def _added_up(counts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The sums of all ``counts``, in several tables if ``COUNT_BYTES`` can't hold them at once."""
    held, size = [], 0
    for some in counts:
        held.append(some)
        size += some.nbytes
        if size >= COUNT_BYTES:
            held = [_sums(held)]
            size = held[0].nbytes
            if size >= COUNT_BYTES // 2:
                yield held.pop()
                size = 0
    if held:
        yield _sums(held)


def _stripes(counts: pa.Table) -> pa.RecordBatch:
    """One row for each beginning of a phrase, with the counter of the words that follow it."""
    rows = counts.group_by(["lang", "prefix"], use_threads=False).aggregate([("next", "list"), ("n", "list")])
    (rows,) = rows.combine_chunks().to_batches()
    following, times = rows.column("next_list"), rows.column("n_list")
    stripes = pa.MapArray.from_arrays(following.offsets, following.values, times.values)
    return pa.RecordBatch.from_arrays([rows.column("lang"), rows.column("prefix"), stripes], ["lang", "prefix", "stripe"])


def _count(spark: SparkSession, texts: DataFrame, least: int, held: dict[int, BitFilter | None], name: str) -> DataFrame:
    """(lang, phrase, prefix, n) of the phrases that occur ``least`` times.

    ``held`` gives the numbers of words and, for each, a filter of the phrases to count, if not all.
    Single words also come with their total, as the count of the empty phrase.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for lang, passage in _by_language(batches):
            for length, phrases in held.items():
                starts = np.flatnonzero(passage.frequent(length, phrases, length) if phrases else passage.starts(length))
                if len(starts):
                    counts = passage.counts(length, starts)
                    if length == 1:
                        total = pa.table({"prefix": [""], "next": [""], "n": [len(starts)]})
                        counts = pa.concat_tables([counts, total])
                    yield counts.add_column(0, "lang", pa.array([lang] * len(counts), pa.string()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_stripes, _added_up(counted(batches)))

    elements = texts.mapInArrow(run, _STRIPE).select("lang", "prefix", F.explode("stripe").alias("next", "n"))
    merged = elements.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return stored(spark, merged.select("lang", phrase.alias("phrase"), "prefix", "n"), name)


def _frequent(spark: SparkSession, texts: DataFrame, length: int, least: int, parts: BitFilter | None) -> BitFilter:
    """A filter of the phrases of ``length`` words whose hash occurs ``least`` times or more.

    ``parts`` holds the frequent phrases that are one word shorter, if they are known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, passage in _by_language(batches):
            starts = np.flatnonzero(passage.frequent(length, parts, length - 1) if parts else passage.starts(length))
            found, times = np.unique(passage.hashes(starts, length), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], ["hash", "n"])

    hashes = texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = stored(spark, hashes.where(F.col("n") >= least).select("hash"), f"frequent-{length}")
    # Rare phrases far outnumber frequent ones, so even a small share of them would be most of what is counted.
    return build_filter(spark, frequent, room=32, probes=4)


def _stretches(texts: DataFrame, pairs: BitFilter) -> DataFrame:
    """What is left of the texts within frequent pairs of words, with a break wherever words are missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, passage in _by_language(batches):
            held = passage.frequent(2, pairs, 2)
            held[1:] |= held[:-1].copy()
            fresh = held.copy()
            fresh[1:] &= ~held[:-1]
            places = np.flatnonzero(held)
            kept = b" ".join([b"\n" + passage.tokens[i] if new else passage.tokens[i] for i, new in zip(places, fresh[places])])
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([kept]).view(pa.string())], ["lang", "text"])

    return texts.mapInArrow(run, "lang string, text string")


def frequent_phrases(spark: SparkSession, texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of single words and of longer phrases, as ``_count`` gives them, from texts (lang, text)."""
    words = _count(spark, texts, least, {1: None}, "words")
    held, parts = {}, None
    for length in range(2, longest + 1):
        parts = held[length] = _frequent(spark, texts, length, least, parts)
        if length == 2:
            texts = stored(spark, _stretches(texts, parts), "phrase-stretches")
    return words, _count(spark, texts, least, held, "phrases")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut into two parts that explains it best, as (score, k, l, r)."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "n", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr(
        "(1000 * CAST(n AS DECIMAL(20)) * CAST(total AS DECIMAL(20))) DIV (CAST(l AS DECIMAL(20)) * CAST(r AS DECIMAL(20)))"
    )
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.join(totals, "lang").groupBy("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n")).agg(weakest.alias("cut"))


def collocations(
    spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang",
    longest: int = 5, least: int = 100, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is how often the phrase occurs, ``n`` counts all words of the language. A phrase is cut in
    two where its parts, which occur ``l`` and ``r`` times, predict it best; the score says how
    many thousandths of the expected number were found. A phrase that occurs only within one longer
    phrase is left out for that one. Phrases have two to ``longest`` words and occur ``least`` times
    or more. Ties go to the more frequent phrase, then to the first in code-point order. A null text
    is empty, a null language is ``und``, repeated rows count each, no rows give no phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words, phrases = frequent_phrases(spark, texts, longest, least)
    counts = words.unionByName(phrases)
    # Stored, the short list of totals has a known size, so that it can be sent to the phrases.
    totals = stored(spark, words.where("phrase = ''").select("lang", F.col("n").alias("total")), "language-totals")
    longer = phrases.select(
        "lang", "n", F.explode(F.array("prefix", F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))).alias("phrase")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    whole = phrases.join(longer, ["lang", "phrase"], "left").where("most IS NULL OR most < n").select("lang", "phrase", "n")
    scored = _weakest_cuts(whole, counts, totals).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each of many parts first, so that no task ranks a whole language.
    order = "ORDER BY score DESC, a DESC, phrase"
    parts = scored.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), 64) {order})"))
    best = parts.where(F.col("rank") <= top).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})"))
    return best.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
