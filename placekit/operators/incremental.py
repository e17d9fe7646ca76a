"""Incremental logic: what is already done, what is pending, and set-based write-backs.

Membership tests are semi and anti joins on keys, never driver-side lists; write-backs are
left joins producing the next version of a table, so every write is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.functions import text
from placekit.operators import hierarchy
from placekit.operators.hierarchy import DEFAULT_SCOPE, Scope
from placekit.sources.registry import Registry


def geocoded_keys(coords: DataFrame) -> DataFrame:
    """Distinct address codes with at least one coordinate row (gone addresses included)."""
    return coords.select("address_code").distinct()


def pending_geocode(scoped: DataFrame, coords: DataFrame) -> DataFrame:
    """In-scope rows without any coordinate row; compares keys only, never the text."""
    return scoped.join(coords.select("address_code"), "address_code", "left_anti")


def already_geocoded(scoped: DataFrame, coords: DataFrame) -> DataFrame:
    """In-scope addresses with at least one coordinate row."""
    return scoped.select("address_code").join(
        coords.select("address_code"), "address_code", "left_semi"
    )


def pending_geocode_texts(reg: Registry, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Geocoding text of every in-scope address without coordinates (no order)."""
    pending = pending_geocode(hierarchy.geocode_scope(reg, scope), reg.address_coords)
    return pending.select("address_code", text.geocode_query().alias("query"))


def pending_geocode_queries(reg: Registry, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Geocoding text of every in-scope address without coordinates, in key order."""
    return pending_geocode_texts(reg, scope).orderBy("address_code")


def without_known_misses(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates minus those whose exact text already failed for the same address."""
    return candidates.join(
        ledger.select("address_code", "query"), ["address_code", "query"], "left_anti"
    )


def pending_postal_lookups(reg: Registry, address: DataFrame | None = None) -> DataFrame:
    return without_known_misses(hierarchy.postal_candidates(reg, address), reg.postal_misses)


def known_postal_codes(address: DataFrame) -> DataFrame:
    """Addresses with a non-NULL postal code, value as stored ('' and malformed included)."""
    return address.where(F.col("post_index").isNotNull()).select("address_code", "post_index")


def backfill_export(export: DataFrame, address: DataFrame) -> DataFrame:
    """Fill NULL export codes from the addresses' known codes; never overwrite a value.

    A left join on the address key keeps the row count; address keys are unique, so the join
    cannot multiply rows. Several export rows of one building all receive the same value.
    """
    known = known_postal_codes(address).withColumnRenamed("post_index", "known_post_index")
    joined = export.join(known, "address_code", "left")
    return joined.select(
        *[
            F.coalesce(F.col("post_index"), F.col("known_post_index")).alias("post_index")
            if c == "post_index"
            else F.col(c)
            for c in export.columns
        ]
    )


def export_backfill_audit(export: DataFrame, address: DataFrame) -> DataFrame:
    """For each export row with a NULL code: filled, no_address or address_without_code."""
    addr = address.select(
        "address_code", F.col("post_index").alias("address_post_index"), F.lit(True).alias("found")
    )
    df = export.where(F.col("post_index").isNull()).join(addr, "address_code", "left")
    outcome = (
        F.when(F.col("address_post_index").isNotNull(), "filled")
        .when(F.col("found").isNull(), "no_address")
        .otherwise("address_without_code")
    )
    return df.select(
        "row_id",
        "address_code",
        outcome.alias("outcome"),
        F.col("address_post_index").alias("new_post_index"),
    )


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def export_code_conflicts(export: DataFrame, address: DataFrame) -> DataFrame:
    """Export rows whose non-empty code differs from their building's non-empty code."""
    e = export.select(
        "row_id", "address_code", F.col("post_index").alias("export_post_index")
    ).where(_present("export_post_index"))
    a = address.select(
        "address_code", F.col("post_index").alias("address_post_index")
    ).where(_present("address_post_index"))
    return e.join(a, "address_code").where(
        F.col("export_post_index") != F.col("address_post_index")
    ).select("row_id", "address_code", "export_post_index", "address_post_index")


def update_postal_codes(address: DataFrame, found: DataFrame) -> DataFrame:
    """Set ``post_index`` by key from ``found`` (address_code, post_index); never inserts.

    ``found`` holds at most one row per address (one lookup outcome per address).
    """
    codes = found.select("address_code", F.col("post_index").alias("found_post_index"))
    joined = address.join(codes, "address_code", "left")
    return joined.select(
        *[
            F.coalesce(F.col("found_post_index"), F.col("post_index")).alias("post_index")
            if c == "post_index"
            else F.col(c)
            for c in address.columns
        ]
    )


def upsert_miss_ledger(ledger: DataFrame, misses: DataFrame) -> DataFrame:
    """Keyed union: a new miss replaces the text for its address; other entries stay."""
    misses = misses.select("address_code", "query")
    return ledger.select("address_code", "query").join(
        misses.select("address_code"), "address_code", "left_anti"
    ).unionByName(misses)


def append_new_coordinates(coords: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``found`` (address_code, longitude, latitude) for addresses not yet in
    ``coords``: what an append may add so that a replayed batch adds nothing."""
    return found.select("address_code", "longitude", "latitude").join(
        coords.select("address_code"), "address_code", "left_anti"
    )


def miss_ledger_cleanup(reg: Registry) -> DataFrame:
    """Ledger entries that serve no purpose any more, with the first reason that applies."""
    ledger = reg.postal_misses.select("address_code", F.col("query").alias("ledger_query"))
    addr = reg.address.select(
        "address_code", F.lit(True).alias("exists"), F.col("post_index").alias("current_code")
    )
    # Only the addresses in the ledger need their text.
    listed = reg.address.join(ledger.select("address_code"), "address_code", "left_semi")
    cand = hierarchy.postal_candidates(reg, listed).select(
        "address_code", F.col("query").alias("candidate_query")
    )
    df = ledger.join(addr, "address_code", "left").join(cand, "address_code", "left")
    reason = (
        F.when(F.col("exists").isNull(), "gone")
        .when(F.col("current_code").isNotNull(), "has_code")
        .when(F.col("candidate_query").isNull(), "no_text")
        .when(F.col("candidate_query") != F.col("ledger_query"), "text_changed")
    )
    return df.select("address_code", reason.alias("reason")).where(F.col("reason").isNotNull())


def one_query_per_address(pending: DataFrame) -> DataFrame:
    """One text per address key, the greatest when a key carries several texts.

    Registry keys are unique, so this only guards the write-backs of a cycle, which must see
    one outcome per address; it is a partially aggregated group-by on the pending rows.
    """
    return pending.groupBy("address_code").agg(F.max("query").alias("query"))


def ledger_savings(reg: Registry) -> DataFrame:
    """Per district of the lenient walk (NULL when unresolved): postal candidates, how many the
    miss ledger suppresses because their exact text already failed, and how many are left to
    look up - the provider calls the ledger saves each cycle."""
    unknown = hierarchy.lenient_addresses(reg, reg.address.where(F.col("post_index").isNull()))
    cand = unknown.select(
        "address_code", F.col("ar_code").alias("area_region_code"), hierarchy.postal_query(unknown).alias("query")
    )
    ledger = reg.postal_misses.select("address_code", "query", F.lit(1).alias("_known"))
    df = cand.join(ledger, ["address_code", "query"], "left")
    return df.groupBy("area_region_code").agg(
        F.count("*").alias("candidates"),
        F.count("_known").alias("suppressed"),
        (F.count("*") - F.count("_known")).alias("pending"),
    )
