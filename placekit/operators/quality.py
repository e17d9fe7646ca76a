"""Validation of the registry: malformed fields, load statistics and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.functions.names import is_valid_postal_code
from placekit.sources.registry import Registry
from placekit.sources.schemas import KEYS, REGISTRY

# Foreign keys of the registry: (table, column, parent table, parent key).
REFERENCES = (
    ("country_regions", "country_code", "countries", "country_code"),
    ("area_regions", "country_region_code", "country_regions", "country_region_code"),
    ("towns", "area_region_code", "area_regions", "area_region_code"),
    ("towns", "country_region_code", "country_regions", "country_region_code"),
    ("towns", "country_code", "countries", "country_code"),
    ("streets", "town_code", "towns", "town_code"),
    ("address", "street_code", "streets", "street_code"),
    ("address_coords", "address_code", "address", "address_code"),
    ("address_export", "address_code", "address", "address_code"),
    ("postal_misses", "address_code", "address", "address_code"),
    ("address_changes", "street_code", "streets", "street_code"),
)


def address_field_validation(address: DataFrame, streets: DataFrame) -> DataFrame:
    """Addresses failing at least one field check, with every failing check in order."""
    known = streets.select("street_code", F.lit(True).alias("_street_found"))
    df = address.join(known, "street_code", "left")
    p = F.col("post_index")
    checks = [
        ("no_street", F.col("_street_found").isNull()),
        ("no_house", F.col("house").isNull()),
        ("house_range", (F.col("house") < 1) | (F.col("house") > 9998)),
        ("postal_empty", p == ""),
        ("postal_format", p.isNotNull() & (p != "") & ~is_valid_postal_code(p)),
    ]
    problems = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return (
        df.select("address_code", "street_code", "house", "post_index", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def _parent_keys(reg: Registry, parent: str, key: str) -> DataFrame:
    return reg.table(parent).select(F.col(key).alias("_parent")).distinct()


def orphan_references(reg: Registry) -> DataFrame:
    """Every referenced parent key that does not exist, with how many rows point to it.

    Values are counted per column first, so the anti join sees one row per distinct value.
    """
    parts = []
    for table, column, parent, key in REFERENCES:
        counts = (
            reg.table(table)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_value"))
            .agg(F.count("*").alias("rows"))
        )
        missing = counts.join(
            _parent_keys(reg, parent, key),
            F.col("missing_value") == F.col("_parent"),
            "left_anti",
        )
        parts.append(
            missing.select(F.lit(f"{table}.{column}").alias("ref_column"), "missing_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def registry_load_report(reg: Registry) -> DataFrame:
    """Per table: rows read, NULL keys, rows with a repeated key and rows with broken refs."""
    reports = []
    for table in REGISTRY:
        df = reg.table(table)
        key = KEYS[table]
        refs = [r for r in REFERENCES if r[0] == table]
        flagged = df
        broken = F.lit(False)
        for i, (_, column, parent, pkey) in enumerate(refs):
            parent_keys = _parent_keys(reg, parent, pkey).withColumn(f"_ok{i}", F.lit(True))
            flagged = flagged.join(
                parent_keys, F.col(column) == F.col("_parent"), "left"
            ).drop("_parent")
            broken = broken | (F.col(column).isNotNull() & F.col(f"_ok{i}").isNull())
        # One pass: count rows and broken rows per key value, then fold the per-key counts.
        per_key = flagged.groupBy(F.col(key).alias("_k")).agg(
            F.count("*").alias("_n"), F.count(F.when(broken, 1)).alias("_b")
        )
        n = F.col("_n")
        reports.append(
            per_key.agg(
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), n)), F.lit(0)).cast("bigint").alias("null_keys"),
                F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & (n > 1), n)), F.lit(0))
                .cast("bigint")
                .alias("repeated_key_rows"),
                F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("broken_refs"),
            ).select(
                F.lit(table).alias("table_name"), "rows", "null_keys", "repeated_key_rows", "broken_refs"
            )
        )
    return reduce(DataFrame.unionByName, reports)
