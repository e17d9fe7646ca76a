"""Near-duplicate documents by SimHash fingerprints compared on bit planes.

A fingerprint takes the majority of its shingles' hash bits. Fingerprints within a few bits of each
other are found exactly: cut into radius + 2 pieces, two such fingerprints agree in at least two
pieces, so every pair of pieces is one key under which they meet. Rows that share a key are
compared by shifting the sorted block against itself, all rows at once: plane b holds bit b of every
fingerprint, packed 64 rows to a word, and the differing planes are added up in carry-save counters
of three bits. A block is abandoned as soon as every row in it has exceeded the radius.

Only links that join two groups within a block are passed on, so a group of n fingerprints gives at
most n - 1 links per key, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.storage import as_bytes, slices, stored
from placekit.operators.components import connected_components

BITS = 64
#: Rows of one key that a task compares at once; larger keys are dealt out in pairs of parts.
BLOCK_ROWS = 8192


def _shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > words_per_shingle:
        starts, ends = starts[: 1 - words_per_shingle or None], ends[words_per_shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())]
    return np.array(hashes, np.uint64)


def fingerprints_of(texts: list[bytes], words_per_shingle: int = 3) -> np.ndarray:
    """One 64-bit fingerprint per text; a text without words has fingerprint 0."""
    hashes = [_shingle_hashes(text, words_per_shingle) for text in texts]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    all_hashes = np.concatenate(hashes)
    starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
    for bit in range(BITS):
        set_bits = (all_hashes >> np.uint64(bit)) & np.uint64(1)
        ones = np.add.reduceat(set_bits, starts).astype(np.int64)
        out[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(bit)
    return out


def document_fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3
) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed long; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                found = fingerprints_of(as_bytes(part.column(1)), words_per_shingle)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], [doc_id, "fp"])

    rows = docs.select(doc_id, text)
    return rows.mapInArrow(run, rows.drop(text).schema.add("fp", "long"))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints: row b holds bit b of all of them, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64 + 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _within(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """A packed mask of the wanted rows i whose distance to row i + shift is at most ``radius``."""
    words, bits = divmod(shift, 64)
    n = len(wanted) - words
    low, high = np.uint64(bits), np.uint64(64 - bits)
    one, two, four, over = (np.zeros(n, np.uint64) for _ in range(4))
    for count, plane in enumerate(planes, 1):
        other = plane[words : words + n]
        if bits:
            other = (other >> low) | (plane[words + 1 : words + n + 1] << high)
        carry = plane[:n] ^ other
        one, carry = one ^ carry, one & carry
        two, carry = two ^ carry, two & carry
        four, carry = four ^ carry, four & carry
        over |= carry
        if count > radius and count % 4 == 0:
            beyond = over | _exceeds(one, two, four, radius)
            if not (wanted[:n] & ~beyond).any():
                return np.zeros(len(wanted), np.uint64)
    found = np.zeros(len(wanted), np.uint64)
    found[:n] = wanted[:n] & ~(over | _exceeds(one, two, four, radius))
    return found


def _exceeds(one: np.ndarray, two: np.ndarray, four: np.ndarray, radius: int) -> np.ndarray:
    """Where the three-bit counters hold more than ``radius`` (at most 7)."""
    greater, equal = np.zeros_like(one), ~np.zeros_like(one)
    for value, counter in ((4, four), (2, two), (1, one)):
        if radius & value:
            equal &= counter
        else:
            greater |= equal & counter
            equal &= ~counter
    return greater


def _pack(mask: np.ndarray, size: int) -> np.ndarray:
    padded = np.zeros(size * 64, bool)
    padded[: len(mask)] = mask
    return np.packbits(padded, bitorder="little").view(np.uint64)


def block_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Row pairs that join the fingerprints within ``radius`` of each other in every group.

    ``groups`` is sorted. The pairs form a forest with the same components as all such pairs.
    """
    links: list[tuple[int, int]] = []
    root = np.arange(len(prints))
    rows, planes, shift = np.arange(len(prints)), None, 1
    while shift < len(rows):
        together = groups[rows[:-shift]] == groups[rows[shift:]]
        if not together.any():
            break
        if planes is None or 2 * np.count_nonzero(together) < len(rows):
            # Go on with the groups that have rows this far apart.
            rows = rows[np.isin(groups[rows], groups[rows[:-shift]][together])]
            planes = _planes(prints[rows])
            together = groups[rows[:-shift]] == groups[rows[shift:]]
        size = planes.shape[1] - 1
        found = _within(planes, shift, _pack(together, size), radius)
        near = np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))
        a, b = rows[near], rows[near + shift]
        new = root[a] != root[b]
        for i, j in zip(a[new].tolist(), b[new].tolist()):
            x, y = i, j
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, j))
        if new.any():
            while not np.array_equal(root, root[root]):
                root = root[root]
        shift += 1
    return links


def _keyed_links(radius: int):
    """A mapInArrow function over rows (key, part, fp) sorted by key and part; gives links (a, b)."""

    def emit(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        pairs = np.array(block_links(keys, prints.view(np.uint64), radius), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole >= BLOCK_ROWS:  # the last key may go on in the next batch
                yield emit(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield emit(keys, prints)

    return run


def fingerprint_links(spark: SparkSession, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` within ``radius`` bits."""
    pieces = radius + 2
    cuts = [round(BITS * i / pieces) for i in range(pieces + 1)]
    piece = [
        F.expr(f"shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1}L") for a, b in zip(cuts, cuts[1:])
    ]
    keys = F.array(
        *(F.xxhash64(F.lit(i), F.lit(j), piece[i], piece[j]) for i, j in combinations(range(pieces), 2))
    )
    keyed = prints.select(F.explode(keys).alias("key"), "fp")
    # A key with very many fingerprints is dealt out: its rows fall into parts, and each pair of
    # parts is a key of its own, so that no task holds more than about two parts.
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
    parts = F.ceil(F.col("n") / (BLOCK_ROWS // 2))
    dealt = keyed.join(large, "key", "left").withColumn("part", F.pmod(F.xxhash64("fp", "key"), parts))
    with_others = F.transform(
        F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), F.col("part")),
        lambda other: F.xxhash64("key", F.least("part", other), F.greatest("part", other)),
    )
    spread = dealt.select(
        F.explode(F.when(F.col("n").isNull(), F.array("key")).otherwise(with_others)).alias("key"), "fp"
    )
    return spread.repartition("key").sortWithinPartitions("key").mapInArrow(_keyed_links(radius), "a long, b long")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    radius: int = 3,
) -> DataFrame:
    """(doc_id, fp, component_id): every document with the smallest doc_id it is linked to.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and links
    chain. Null and blank texts share fingerprint 0. A null doc_id takes part but names a component
    only where nothing else can. Repeated rows and an empty table need no special care.
    """
    prints = stored(spark, document_fingerprints(docs, doc_id, text, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min(doc_id).alias("first_id"))
    found = connected_components(spark, fingerprint_links(spark, distinct.select("fp"), radius))
    classes = distinct.join(found, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("class"), "first_id", F.coalesce("component", "fp").alias("component")
    )
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(first, "component").select("class", "component_id")
    return prints.join(named, F.col("fp") == F.col("class")).select(doc_id, "fp", "component_id")
