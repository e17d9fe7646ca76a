"""Near-duplicate embeddings by counting collisions on random lines.

All vectors of a label are projected on many random lines. On each line the values are sorted, and
a vector collides with those in a window around its own value. Two vectors of high cosine lie close
together on nearly every line, so only pairs with enough collisions are verified with the exact
cosine. The count asked for follows from the binomial distribution, so that even a pair right at
the threshold is missed with a chance of at most one in a million.

Equal vectors are compared once. A label's vectors are dealt into parts, and every pair of parts
is a task's unit of work, so memory is bounded while the work of a large label, which grows with
the square of its distinct vectors, spreads over the cluster. Tasks return counts and a spanning
forest of the links, never the pairs.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.storage import stored
from placekit.operators.components import connected_components

LINES = 32
PART_VECTORS = 2048
#: Half the window's width, in standard deviations of the difference at the threshold.
WINDOW = 2.0
MISSES = 1e-6
VERIFIED_AT_ONCE = 32768


def collisions_needed(lines: int = LINES, window: float = WINDOW, misses: float = MISSES) -> int:
    """The greatest count that a pair at the threshold reaches but for a chance of ``misses``."""
    p, below, count = erf(window / sqrt(2)), 0.0, 0
    while (below := below + comb(lines, count) * p**count * (1 - p) ** (lines - count)) <= misses:
        count += 1
    return count


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (i, j) of the unit vectors ``a`` and ``b`` with at least this cosine."""
    directions = np.random.default_rng(7).standard_normal((a.shape[1], LINES))
    half = WINDOW * sqrt(max(2 - 2 * cosine, 1e-12))
    on_a, on_b = a @ directions, b @ directions
    counts = np.zeros((len(a), len(b)), np.uint8)
    for line in range(LINES):
        order = np.argsort(on_b[:, line])
        values = on_b[order, line]
        starts = np.searchsorted(values, on_a[:, line] - half, "left").tolist()
        ends = np.searchsorted(values, on_a[:, line] + half, "right").tolist()
        for query, (start, end) in enumerate(zip(starts, ends)):
            counts[query, order[start:end]] += 1
    i, j = np.nonzero(counts >= collisions_needed())
    near = np.zeros(len(i), bool)
    for start in range(0, len(i), VERIFIED_AT_ONCE):
        part = slice(start, start + VERIFIED_AT_ONCE)
        near[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= cosine
    return i[near], j[near]


def _compare(cosine: float):
    """For one pair of parts: (item, other, links), with counts per item and forest links."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        items, copies, part = (table[c].to_numpy() for c in ("item", "copies", "part"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(items), -1)
        # Scaling by the largest component first keeps the squares of very small or large ones exact.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        first = np.flatnonzero(part == part.min())
        second = np.flatnonzero(part == part.max())
        own = len(first) == len(items)
        if own and not table["alone"][0].as_py():
            return pa.table({"item": [], "other": [], "links": []}, schema=LINKS)
        links = np.zeros(len(items), np.int64)
        root, joined = np.arange(len(items)), []
        i, j = near_pairs(vectors[first], vectors[second], cosine)
        i, j = first[i], second[j]
        if own:
            i, j = i[i != j], j[i != j]
        else:
            np.add.at(links, j, copies[i])
        np.add.at(links, i, copies[j])
        for query, near in zip(*_grouped(i, j)):
            others = np.unique(root[near])
            others = others[others != root[query]]
            if len(others):
                joined += [(query, other) for other in others.tolist()]
                root[np.isin(root, others)] = root[query]
        counted = np.flatnonzero(links)
        pairs = np.array(joined, np.int64).reshape(-1, 2)
        return pa.table(
            {
                "item": np.concatenate((items[counted], items[pairs[:, 0]])),
                "other": pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(items[pairs[:, 1]])]),
                "links": np.concatenate((links[counted], np.zeros(len(pairs), np.int64))),
            },
            schema=LINKS,
        )

    return run


LINKS = pa.schema([("item", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])


def _grouped(i: np.ndarray, j: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct values of the sorted ``i`` and the ``j`` of each."""
    if not len(i):
        return [], []
    starts = np.flatnonzero(np.concatenate(([True], i[1:] != i[:-1])))
    return i[starts].tolist(), np.split(j, starts[1:])


def embedding_groups(
    spark: SparkSession, vectors: DataFrame, cosine: float = 0.93,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors of one label and dimension are linked if their cosine is at least ``cosine``. One that
    is null or zero, or holds a null or non-finite component, links with nothing, nor does one
    without a label. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable, and the vector with that id is kept.
    """
    values = F.col(embedding)
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    usable = F.col(label).isNotNull() & finite & F.exists(values, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"), F.when(usable, F.struct(F.col(label).alias("label"), values.alias("vector"))).alias("key")
    )
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(spark, distinct.withColumn("item", F.monotonically_increasing_id()), "distinct-vectors")
    dealt = distinct.select("item", "copies", "key.label", "key.vector", F.size("key.vector").alias("dimension"))
    sizes = dealt.groupBy("label", "dimension").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("item"), F.col("parts"))
    meeting = dealt.join(sizes, ["label", "dimension"]).withColumn("part", part).withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    units = meeting.select(
        "label", "dimension", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        "item", "copies", "part", (F.col("part") == F.col("with")).alias("alone"), "vector",
    )
    found = units.groupBy("label", "dimension", "low", "high").applyInArrow(
        _compare(cosine), "item long, other long, links long"
    )
    found = stored(spark, found, "embedding-links")
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    classes = connected_components(spark, found.where("other IS NOT NULL").select("item", "other"))
    known = (
        distinct.join(links, "item", "left")
        .join(classes, F.col("item") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "item"))
        .select("key", "first_id", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "component").select("key", "n_links", "component_id")
    result = rows.join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
