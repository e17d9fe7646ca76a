"""Language identification with one unigram model of word pieces per language.

The pieces come from a fixed public vocabulary. A word can be put together from them in many ways,
and its probability in a language is the sum over all of them, which the forward algorithm adds up
from left to right. Piece probabilities are learned by expectation maximisation on counted words:
each round shares every word's count among its pieces by their part in that sum. A text goes to the
language in which its words are most probable.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.storage import slices, stored

#: Bytes of a stretch without a place to cut it; only unbroken runs of letters get this long.
LONGEST_STRETCH = 4096
#: Places of words that are worked on at once, times languages.
CELLS = 1 << 20
#: Words that a worker remembers with their scores.
KNOWN = 400_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Follows a word's last byte.
END = 256


def vocabulary_pieces(tokens: list[bytes]) -> list[bytes]:
    """The pieces to build words from: every single byte and every entry that can occur in a word.

    Words are lower-cased and begin with their only space.
    """
    words = (t for t in tokens if t and b" " not in t[1:] and t == t.lower())
    return sorted({*words, *(bytes([b]) for b in range(256))})


def words_of(text: str) -> list[str]:
    return text.lower().split()


class KeyTable:
    """The places of many integers in a list of distinct ones.

    They lie in a hash table. Those displaced by another one lie in a second table with another
    multiplier, and so on; usually two or three hold them all.
    """

    BITS = 20

    def __init__(self, keys: list[int]):
        self._keys = np.array([*keys, (1 << 64) - 1], np.uint64)
        self._tables: list[tuple[np.uint64, np.ndarray]] = []
        left, multipliers = np.arange(len(keys)), np.random.default_rng(1)
        while len(left):
            multiplier = np.uint64(int(multipliers.integers(1 << 62, 1 << 63)) | 1)
            table = np.full(1 << self.BITS, len(keys), np.int32)
            places = self._places(self._keys[left], multiplier)
            table[places] = left
            self._tables.append((multiplier, table))
            left = left[table[places] != left]

    def _places(self, keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return (keys * multiplier) >> np.uint64(64 - self.BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or the number of keys where there is none."""
        found = np.full(keys.shape, len(self._keys) - 1, np.int32)
        for multiplier, table in self._tables:
            place = table[self._places(keys, multiplier)]
            np.copyto(found, place, where=self._keys[place] == keys)
        return found


class Cutter:
    """Cuts words wherever no piece holds both of the bytes that meet there.

    No way to build a word crosses such a place, so the sums of the stretches multiply to the word's.
    """

    def __init__(self, pieces: list[bytes]):
        self._joined = np.zeros((256, 256), bool)
        for piece in pieces:
            data = np.frombuffer(piece, np.uint8)
            self._joined[data[:-1], data[1:]] = True

    def cut(self, words: list[str]) -> tuple[np.ndarray, list[bytes]]:
        """All words' stretches in order, and the number of each word's first one."""
        encoded = [b" " + word.encode("utf-8", "replace") for word in words]
        data = b"".join(encoded)
        text = np.frombuffer(data, np.uint8)
        begins = np.cumsum([0, *map(len, encoded)])
        apart = np.ones(len(text) + 1, bool)
        apart[1:-1] = ~self._joined[text[:-1], text[1:]]
        apart[begins] = True
        cuts = np.flatnonzero(apart)
        for long in np.flatnonzero(np.diff(cuts) > LONGEST_STRETCH):
            apart[cuts[long] : cuts[long + 1] : LONGEST_STRETCH] = True
        cuts = np.flatnonzero(apart)
        places = cuts.tolist()
        return np.searchsorted(cuts, begins[:-1]), [data[a:b] for a, b in zip(places, places[1:])]


@dataclass
class Block:
    """Stretches of similar length with the pieces found in them, as steps from place to place.

    A step is (start, end, rows, pieces): in the stretches ``rows``, these pieces lie between two places.
    """

    numbers: np.ndarray
    lengths: np.ndarray
    steps: Iterator[tuple[int, int, np.ndarray, np.ndarray]]

    def sums(self, log_chance: Callable[[np.ndarray, np.ndarray], np.ndarray], *shape: int) -> np.ndarray:
        """Logarithms of the sums over all ways to reach each place, as [place, stretch, ...]."""
        reached = np.full((self.lengths[0] + 1, len(self.lengths), *shape), -np.inf)
        reached[0] = 0
        for start, end, rows, pieces in self.steps:
            reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + log_chance(rows, pieces))
        return reached


class Lattice:
    """Finds all pieces at all places of many stretches, by walking down a trie from each place."""

    def __init__(self, pieces: list[bytes]):
        nodes = list(dict.fromkeys(piece[:size] for piece in pieces for size in range(1, len(piece) + 1)))
        self._none, self._root = len(nodes), len(nodes) + 1
        number = {b"": self._root} | {node: i for i, node in enumerate(nodes)}
        self._next = KeyTable([number[node[:-1]] << 9 | node[-1] for node in nodes])
        self._piece = np.full(len(nodes), -1, np.int32)
        self._piece[[number[piece] for piece in pieces]] = np.arange(len(pieces))

    def blocks(self, stretches: list[bytes], cells: int) -> Iterator[Block]:
        """The stretches in blocks of at most ``cells`` places, or one stretch, the longest first."""
        order = sorted(range(len(stretches)), key=lambda i: -len(stretches[i]))
        while order:
            longest = len(stretches[order[0]])
            size = max(1, cells // longest)
            part, order = order[:size], order[size:]
            lengths = np.array([len(stretches[i]) for i in part])
            text = np.full((len(part), longest), END, np.uint64)
            text[np.arange(longest) < lengths[:, None]] = np.frombuffer(b"".join(stretches[i] for i in part), np.uint8)
            yield Block(np.array(part), lengths, self._steps(np.ascontiguousarray(text.T), lengths))

    def _steps(self, text: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for start in range(len(text)):
            rows = np.arange(np.count_nonzero(lengths > start))
            nodes = np.full(len(rows), self._root)
            for end in range(start + 1, len(text) + 1):
                nodes = self._next.find(nodes.astype(np.uint64) << np.uint64(9) | text[end - 1, rows])
                on = nodes != self._none
                rows, nodes = rows[on], nodes[on]
                if not len(rows):
                    break
                pieces = self._piece[nodes]
                whole = pieces >= 0
                yield start, end, rows[whole], pieces[whole]


@dataclass
class LanguageModel:
    """Languages and the probability of every piece in each of them, as chances[piece, language]."""

    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray

    def logs(self) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(self.chances)


def _shares(model: LanguageModel):
    """One round's expected piece counts over rows (language number, stretch, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, lattice = model.logs(), Lattice(model.pieces)
        total = np.zeros(logs.shape)
        for batch in batches:
            languages, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for block in lattice.blocks(batch.column(1).to_pylist(), CELLS):
                own, n = languages[block.numbers], times[block.numbers]
                block.steps = list(block.steps)
                reached = block.sums(lambda rows, pieces: logs[pieces, own[rows]])
                rest = np.full(reached.shape, -np.inf)
                whole = reached[block.lengths, np.arange(len(own))]
                rest[block.lengths, np.arange(len(own))] = 0
                for start, end, rows, pieces in reversed(block.steps):
                    onward = logs[pieces, own[rows]] + rest[end, rows]
                    rest[start, rows] = np.logaddexp(rest[start, rows], onward)
                    share = np.exp(reached[start, rows] + onward - whole[rows]) * n[rows]
                    np.add.at(total.reshape(-1), pieces * np.int64(total.shape[1]) + own[rows], share)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(piece), pa.array(total[piece, language])], ["language", "piece", "n"]
        )

    return run


def _even_part(sizes: list[int], limit: int) -> int:
    """How much each group may keep so that all together keep about ``limit``; small groups stay whole."""
    for done, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - done) > limit:
            return max(1, limit // (len(sizes) - done))
        limit -= size
    return max(sizes, default=0)


def _sampled(spark: SparkSession, labelled: DataFrame, max_documents: int) -> tuple[list[str], DataFrame]:
    """All languages of the rows (lang, text, mark), and about ``max_documents`` of these rows.

    Every language keeps the rows with its smallest marks, one at least.
    """
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("mark").alias("first")).collect()
    languages = sorted(row.lang for row in found)
    if sum(row.n for row in found) > max_documents:
        part = _even_part([row.n for row in found], max_documents)
        last = [(row.lang, max(row.first, (min(part, row.n) << 64) // row.n - (1 << 63) - 1)) for row in found]
        # No larger than the list of languages, which every task needs anyway.
        last = F.broadcast(spark.createDataFrame(last, "lang string, last long"))
        labelled = labelled.join(last, "lang").where("mark <= last")
    return languages, labelled.select("lang", "text")


def fit(
    spark: SparkSession, labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang",
    max_documents: int = 50_000, rounds: int = 2,
) -> LanguageModel:
    """Learn a model from labelled texts; rows without a text or label teach nothing.

    From more than ``max_documents`` rows, about so many are taken, chosen within each language by a
    hash of the whole row. A language with less than its part of them keeps all its rows, so none is
    lost. The model's size depends on the vocabulary and the number of languages alone.
    """
    mark = F.xxhash64(*labelled.columns).alias("mark")
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), mark).dropna(subset=["lang", "text"])
    languages, labelled = _sampled(spark, labelled, max_documents)
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    if not languages:
        return model
    numbers = {name: i for i, name in enumerate(languages)}

    def count_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(pieces)
        for batch in batches:
            for part in slices(batch, 1):
                words = defaultdict(Counter)
                for name, of_text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words[numbers[name]].update(words_of(of_text))
                for language, counts in words.items():
                    firsts, stretches = cutter.cut(list(counts))
                    times = np.repeat(list(counts.values()), np.diff(firsts, append=len(stretches)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(times), language)), pa.array(stretches, pa.binary()), pa.array(times, pa.int64())],
                        ["language", "stretch", "n"],
                    )

    words = labelled.mapInArrow(count_stretches, "language long, stretch binary, n long")
    words = stored(spark, words.groupBy("language", "stretch").agg(F.sum("n").alias("n")), "language-words")
    for _ in range(rounds):
        shares = words.mapInArrow(_shares(model), "language long, piece long, n double")
        found = shares.groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full((len(pieces), len(languages)), 0.01)
        counts[found["piece"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
        model = LanguageModel(languages, pieces, counts / counts.sum(axis=0))
    return model


class Scorer:
    """Predicts the language of texts; remembers the scores of words it has seen."""

    def __init__(self, model: LanguageModel):
        self._model, self._logs = model, model.logs()
        self._cutter, self._lattice = Cutter(model.pieces), Lattice(model.pieces)
        self._known: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def log_chances(self, words: list[str]) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        firsts, stretches = self._cutter.cut(words)
        distinct: dict[bytes, int] = {}
        numbers = [distinct.setdefault(stretch, len(distinct)) for stretch in stretches]
        scores = np.zeros((len(distinct), len(self._model.languages)))
        for block in self._lattice.blocks(list(distinct), CELLS // max(1, scores.shape[1])):
            reached = block.sums(lambda rows, pieces: self._logs[pieces], scores.shape[1])
            scores[block.numbers] = reached[block.lengths, np.arange(len(block.lengths))]
        return np.add.reduceat(scores[numbers], firsts) if words else scores

    def _learn(self, words: list[str]) -> None:
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._scores = np.concatenate((self._scores, self.log_chances(words)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, its share of the probability) of each text."""
        split = [words_of(text) if text and LETTER.search(text) else [] for text in texts]
        if len(self._known) > KNOWN:
            self._known.clear()
            self._scores = self._scores[:0]
        self._learn(list({word for words in split for word in words}.difference(self._known)))
        out = []
        for words in split:
            if not words or not self._model.languages:
                out.append((UNKNOWN, 0.0))
                continue
            score = self._scores[[self._known[word] for word in words]].sum(axis=0)
            best = int(np.argmax(score))
            out.append((self._model.languages[best], float(1 / np.exp(score - score[best]).sum())))
        return out


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``.

    Only the text is looked at. One that is null or has no letters gets ``und`` and score 0.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for part in slices(batch, len(keep)):
                found = scorer.predict(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([name for name, _ in found], pa.string()),
                     pa.array([score for _, score in found], pa.float64())], [*keep, "lang_pred", "score"],
                )

    return rows.mapInArrow(run, rows.select(*keep).schema.add("lang_pred", "string").add("score", "double"))
