"""Progress and work-list reports over the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekit.functions.names import canonical_street_name, is_retired_name, is_valid_postal_code
from placekit.operators import hierarchy
from placekit.sources.registry import Registry


LEVELS = ("country_code", "country_region_code", "area_region_code")


def with_subtotals(per_district: DataFrame) -> DataFrame:
    """Counts per district with those of provinces and countries and a grand total."""
    counts = ("addresses", "geocoded", "with_postal")
    return per_district.rollup(*LEVELS).agg(*(F.sum(c).cast("bigint").alias(c) for c in counts))


def district_enrichment_status(reg: Registry) -> DataFrame:
    """Addresses, geocoded and with a known code per country, province and district, with
    subtotals and a grand total.

    Counting happens once at district level; the rollup then runs over that small table, so
    the address table is never expanded into four grouping levels.
    """
    geocoded = reg.address_coords.select("address_code").distinct().withColumn("_geo", F.lit(1))
    df = hierarchy.strict_addresses(reg).join(geocoded, "address_code", "left")
    per_district = df.groupBy(*LEVELS).agg(
        F.count("*").alias("addresses"),
        F.count("_geo").alias("geocoded"),
        F.count("post_index").alias("with_postal"),
    )
    return with_subtotals(per_district)


def top_towns_missing_postal(reg: Registry, k: int = 20) -> DataFrame:
    """The k towns with most addresses lacking a postal code (ties: smaller town_code)."""
    per_street = (
        reg.address.where(F.col("post_index").isNull())
        .groupBy("street_code")
        .agg(F.count("*").alias("n"))
    )
    per_town = (
        per_street.join(reg.streets.select("street_code", "town_code"), "street_code")
        .join(reg.towns.select("town_code"), "town_code", "left_semi")
        .groupBy("town_code")
        .agg(F.sum("n").cast("bigint").alias("missing_postal"))
    )
    top = per_town.orderBy(F.desc("missing_postal"), "town_code").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("missing_postal"), "town_code")).cast("int")
    )
    names = reg.towns.select("town_code", F.rtrim("town_name").alias("town_name"))
    return ranked.join(names, "town_code").select("rank", "town_code", "town_name", "missing_postal")


def street_postal_consensus(address: DataFrame) -> DataFrame:
    """Propose the single most common valid code of a street to its addresses without one."""
    counts = (
        address.where(F.col("street_code").isNotNull() & is_valid_postal_code(F.col("post_index")))
        .groupBy("street_code", "post_index")
        .agg(F.count("*").alias("n"))
    )
    per_street = counts.groupBy("street_code").agg(
        F.max("n").alias("support"), F.sum("n").cast("bigint").alias("street_known")
    )
    winners = (
        counts.join(per_street, "street_code")
        .where(F.col("n") == F.col("support"))
        .groupBy("street_code", "support", "street_known")
        .agg(F.count("*").alias("_tied"), F.max("post_index").alias("proposed_post_index"))
        .where(F.col("_tied") == 1)
    )
    targets = address.where(F.col("post_index").isNull() & F.col("street_code").isNotNull())
    return targets.join(winners, "street_code").select(
        "address_code", "street_code", "proposed_post_index", "support", "street_known"
    )


def normalized_street_names(streets: DataFrame) -> DataFrame:
    """A canonical matching name per street and whether the street is retired."""
    return streets.select(
        "street_code",
        "town_code",
        canonical_street_name(F.col("street_name")).alias("canonical_name"),
        is_retired_name(F.col("street_name")).alias("is_retired"),
    )


def duplicate_street_names(streets: DataFrame) -> DataFrame:
    """Streets of one town that share a canonical name under different codes."""
    names = normalized_street_names(streets).where(
        F.col("town_code").isNotNull()
        & F.col("canonical_name").isNotNull()
        & (F.col("canonical_name") != "")
    )
    groups = (
        names.groupBy("town_code", "canonical_name")
        .agg(F.min("street_code").alias("group_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return names.join(groups, ["town_code", "canonical_name"]).select(
        "street_code", "town_code", "canonical_name", "group_id", "group_size"
    )


def approx_distinct_geocode_texts(reg: Registry, lg_k: int = 16) -> DataFrame:
    """Exact address count and an HLL sketch estimate of distinct texts per district.

    DataSketches HLL with 2**16 buckets has a relative standard error of about 0.4%, and is
    exact-or-nearly for small districts, whose sketches stay in compact list mode; the
    sketches are merged map-side, so no district's texts are ever gathered in one place.
    """
    texts = hierarchy.address_catalog_texts(reg)
    return texts.groupBy("area_region_code").agg(
        F.count("*").alias("addresses"),
        F.hll_sketch_estimate(F.hll_sketch_agg("query", lg_k)).alias("est_texts"),
    )
