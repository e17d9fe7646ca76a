"""Connected components of a distributed edge list.

Edges are rewired towards the smallest node they can see, in alternating steps: first every node
hands its larger neighbours over to the smallest node of its neighbourhood, then every node hands
over its smaller ones. Components keep their nodes while their paths shorten, so a chain of n
links becomes a star after about log(n) rounds, and the edge list never grows. Each step is one
minimum per node (combined before the shuffle) and one equi-join, whose hot nodes adaptive
execution can split; nothing is gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.sources.versioned import materialize, new_run_folder


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """One rewiring round over edges (node, other) with node > other."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    raised = (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        .distinct()
    )
    least = raised.groupBy("node").agg(F.min("other").alias("least"))
    lowered = raised.join(least, "node").where(F.col("other") > F.col("least"))
    return (
        lowered.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .union(least.select("node", F.col("least").alias("other")))
        .distinct()
    )


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``edges`` holds two columns of one orderable type, in any direction and with repeats; edges
    with a NULL end or from a node to itself link nothing. ``component`` is the smallest node
    that can be reached.
    """
    folder = new_run_folder(spark, "components")
    left, right = edges.columns
    a, b = F.col(left), F.col(right)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges = materialize(spark, edges.distinct(), f"{folder}/edges0")
    print_of = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("hash"))
    state = edges.agg(print_of.alias("s")).first().s
    rounds = 0
    while state.n:
        rounds += 1
        edges = materialize(spark, _towards_minimum(edges), f"{folder}/edges{rounds}")
        before, state = state, edges.agg(print_of.alias("s")).first().s
        if state == before:
            break
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
