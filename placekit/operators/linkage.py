"""Grouping addresses that denote the same building (connected components).

Two addresses are linked when they share a building key (street, house and normalised
postfix) or an identical stored position. Links chain, so groups are the connected components
of the addresses that share a key. Each address is linked to the smallest address of each of
its keys, so a key shared by n addresses gives n - 1 links, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.functions.names import normalized_postfix
from placekit.operators.components import connected_components


def building_links(address: DataFrame, coords: DataFrame) -> DataFrame:
    """(address_code, first_code) links from each address to the smallest one with its key."""
    by_building = address.where(
        F.col("street_code").isNotNull() & F.col("house").isNotNull()
    ).select(
        "address_code",
        F.struct(
            F.lit("b").alias("kind"),
            F.col("street_code").alias("street_code"),
            F.col("house").alias("house"),
            normalized_postfix(F.col("house_postfix")).alias("postfix"),
            F.lit(None).cast("double").alias("longitude"),
            F.lit(None).cast("double").alias("latitude"),
        ).alias("key"),
    )
    by_position = (
        coords.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .join(address.select("address_code"), "address_code", "left_semi")
        .select(
            "address_code",
            F.struct(
                F.lit("p").alias("kind"),
                F.lit(None).cast("bigint").alias("street_code"),
                F.lit(None).cast("int").alias("house"),
                F.lit(None).cast("string").alias("postfix"),
                F.col("longitude"),
                F.col("latitude"),
            ).alias("key"),
        )
    )
    edges = by_building.unionByName(by_position).distinct()
    first = edges.groupBy("key").agg(F.min("address_code").alias("first_code"))
    return edges.join(first, "key").where("address_code != first_code").select("address_code", "first_code")


def address_duplicate_groups(spark: SparkSession, address: DataFrame, coords: DataFrame) -> DataFrame:
    """Addresses in groups of two or more, with the group's smallest code and its size."""
    labels = connected_components(spark, building_links(address, coords))
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("address_code"), F.col("component").alias("group_id"), "group_size"
    )


def merge_into_survivors(address: DataFrame, removed: DataFrame) -> DataFrame:
    """The addresses without those in ``removed`` (address_code, survivor).

    A survivor without a postal code takes that of the smallest removed address with one.
    ``merged`` counts the addresses removed in its favour. Only removed rows are aggregated.
    """
    known = F.when(F.col("post_index").isNotNull(), F.struct("address_code", "post_index"))
    gains = (
        address.join(removed, "address_code")
        .groupBy(F.col("survivor").alias("address_code"))
        .agg(F.min(known)["post_index"].alias("gained"), F.count("*").alias("merged"))
    )
    kept = address.join(removed, "address_code", "left_anti").join(gains, "address_code", "left")
    return kept.select(
        *[F.coalesce(c, "gained").alias(c) if c == "post_index" else c for c in address.columns],
        F.coalesce("merged", F.lit(0)).cast("long").alias("merged"),
    )


def point_at_survivors(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` with every removed ``address_code`` replaced by its survivor, all else unchanged."""
    joined = rows.join(removed, "address_code", "left")
    return joined.select(
        *[F.coalesce("survivor", c).alias(c) if c == "address_code" else c for c in rows.columns]
    )
