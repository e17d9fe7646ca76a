"""The enrichment cycle: geocoding, postal completion and export backfill, as Spark jobs.

State lives in a :class:`Workspace`: the registry folder supplies each table's starting data and
a state folder holds the versions the cycles write. Each lookup step runs in three stages:

1. one lazy plan from the scans to the pending texts, which are answered once per distinct text;
2. the outcomes are stored under the cycle id before anything uses them, so the provider is
   asked once even though several writes and counters read the answers, and a rerun of the
   same cycle reuses them instead of asking again;
3. sinks, the ledger and the counters read the stored outcomes.

Writes happen in a fixed order - coordinates, addresses, ledger, export - and each is tagged
with the cycle id and skipped when already committed, so rerunning a failed cycle converges to
the tables an uninterrupted cycle would have written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.functions.text import geocode_query
from placekit.operators import hierarchy, incremental
from placekit.operators.hierarchy import DEFAULT_SCOPE, Scope
from placekit.plans import lookup
from placekit.sources.registry import Registry
from placekit.sources.schemas import (
    ADDRESS,
    ADDRESS_COORDS,
    ADDRESS_EXPORT,
    FAILED_STATUSES,
    GEOCODE_COUNTERS,
    GEOCODE_MISSES,
    GEOCODE_OUTCOMES,
    LOOKUP_BACKLOG,
    LOOKUP_FAILURES,
    NOT_FOUND,
    OK,
    POSTAL_COUNTERS,
    POSTAL_MISSES,
    POSTAL_OUTCOMES,
    STREETS,
)
from placekit.sources.versioned import AppendOnlyTable, VersionedTable, _FS


def _with_cycle(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("cycle_id", T.StringType(), True), *schema.fields])


QUARANTINED_EDITS = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("address_code", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


@dataclass
class Workspace:
    """The registry folder (read-only inputs) plus the state folder the cycles write to."""

    spark: SparkSession
    data_dir: str
    state_dir: str
    _tables: dict = field(default_factory=dict, repr=False)

    def _base(self, name: str) -> str | None:
        path = f"{self.data_dir.rstrip('/')}/{name}.parquet"
        return path if _FS(self.spark, path).exists(path) else None

    def _versioned(self, name: str, schema: T.StructType) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(
                self.spark, f"{self.state_dir}/{name}", schema, self._base(name)
            )
        return self._tables[name]

    def _append_only(self, name: str, schema: T.StructType, base: bool) -> AppendOnlyTable:
        if name not in self._tables:
            self._tables[name] = AppendOnlyTable(
                self.spark, f"{self.state_dir}/{name}", schema, self._base(name) if base else None
            )
        return self._tables[name]

    @property
    def address(self) -> VersionedTable:
        return self._versioned("address", ADDRESS)

    @property
    def streets(self) -> VersionedTable:
        return self._versioned("streets", STREETS)

    @property
    def ledger(self) -> VersionedTable:
        return self._versioned("postal_misses", POSTAL_MISSES)

    @property
    def geocode_ledger(self) -> VersionedTable:
        """The geocoding texts that found nothing, for cycles that remember them."""
        return self._versioned("geocode_misses", GEOCODE_MISSES)

    @property
    def backlog(self) -> VersionedTable:
        """Since when addresses wait for a lookup."""
        return self._versioned("lookup_backlog", LOOKUP_BACKLOG)

    @property
    def export(self) -> VersionedTable:
        return self._versioned("address_export", ADDRESS_EXPORT)

    @property
    def coords(self) -> AppendOnlyTable:
        return self._append_only("address_coords", ADDRESS_COORDS, base=True)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Edits set aside by a merge of the change feed, with the reason."""
        return self._append_only("quarantined_edits", QUARANTINED_EDITS, base=False)

    @property
    def geocode_outcomes(self) -> AppendOnlyTable:
        return self._append_only("geocode_outcomes", GEOCODE_OUTCOMES, base=False)

    @property
    def postal_outcomes(self) -> AppendOnlyTable:
        return self._append_only("postal_outcomes", POSTAL_OUTCOMES, base=False)

    @property
    def failures(self) -> AppendOnlyTable:
        return self._append_only("lookup_failures", _with_cycle(LOOKUP_FAILURES), base=False)

    @property
    def geocode_counters(self) -> AppendOnlyTable:
        return self._append_only("geocode_counters", _with_cycle(GEOCODE_COUNTERS), base=False)

    @property
    def postal_counters(self) -> AppendOnlyTable:
        return self._append_only("postal_counters", _with_cycle(POSTAL_COUNTERS), base=False)

    def registry(self) -> Registry:
        """The registry as it stands: current versions of the mutable tables."""
        return Registry(self.spark, self.data_dir).with_tables(
            address=self.address.read(),
            streets=self.streets.read(),
            address_coords=self.coords.read(),
            postal_misses=self.ledger.read(),
            address_export=self.export.read(),
        )


def _store_once(table: AppendOnlyTable, df: DataFrame, cycle_id: str) -> DataFrame:
    """Store ``df`` as this cycle's batch unless stored already; return the stored rows."""
    table.append(df, cycle_id)
    return table.read_batch(cycle_id)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def geocode_counters(existing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: existing, added, not_found, failed and the old job's skipped figure.

    Both inputs feed a single aggregation over a tagged union, so no join is needed.
    """
    rows = existing.select(F.lit("existing").alias("status")).unionByName(
        outcomes.select("status")
    )
    s = F.col("status")
    agg = rows.agg(
        _count_if(s == "existing").alias("existing"),
        _count_if(s == OK).alias("added"),
        _count_if(s == NOT_FOUND).alias("not_found"),
        _count_if(s.isin(*FAILED_STATUSES)).alias("failed"),
    )
    return agg.withColumn("skipped_as_logged", F.col("existing") - F.col("not_found"))


def postal_counters(outcomes: DataFrame, updated: DataFrame) -> DataFrame:
    """One row: pending, found, not_found, failed, and updated (rows of ``updated``)."""
    rows = outcomes.select("status").unionByName(updated.select(F.lit("updated").alias("status")))
    s = F.col("status")
    return rows.agg(
        _count_if(s != "updated").alias("pending"),
        _count_if(s == OK).alias("found"),
        _count_if(s == NOT_FOUND).alias("not_found"),
        _count_if(s.isin(*FAILED_STATUSES)).alias("failed"),
        _count_if(s == "updated").alias("updated"),
    )


def geocode_step(
    ws: Workspace, cycle_id: str, backend, scope: Scope = DEFAULT_SCOPE, remember_misses: bool = False
) -> DataFrame:
    """Incremental geocoding: ask for in-scope addresses without coordinates, append hits.

    With ``remember_misses``, texts that found nothing go to the geocoding ledger and are not
    asked again until they change. Otherwise the next cycle asks for them again, as it always
    does for failures.
    """
    # The coordinates as they were before this cycle, even when a rerun finds its batch written.
    coords = ws.coords.read(exclude_batch=cycle_id)
    reg = ws.registry().with_tables(address_coords=coords)
    scoped = hierarchy.geocode_scope(reg, scope)
    pending = incremental.one_query_per_address(
        incremental.pending_geocode(scoped, coords).select(
            "address_code", geocode_query().alias("query")
        )
    )
    if remember_misses:
        # As it was before this cycle, for the same reason.
        ledger = ws.geocode_ledger.read(exclude_tag=cycle_id)
        pending = incremental.without_known_misses(pending, ledger)
    outcomes = _store_once(
        ws.geocode_outcomes, lookup.geocode_addresses(pending, backend), cycle_id
    )
    ok = outcomes.where(F.col("status") == OK)
    ws.coords.append(incremental.append_new_coordinates(coords, ok), cycle_id)
    if remember_misses and cycle_id not in ws.geocode_ledger.committed_tags():
        misses = outcomes.where(F.col("status") == NOT_FOUND)
        ws.geocode_ledger.write_changes(misses.select("address_code", "query"), cycle_id)
    ws.failures.append(
        lookup.failures(outcomes, "geocode").select(F.lit(cycle_id).alias("cycle_id"), "*"),
        f"{cycle_id}_geocode",
    )
    counters = geocode_counters(incremental.already_geocoded(scoped, coords), outcomes)
    ws.geocode_counters.append(
        counters.select(F.lit(cycle_id).alias("cycle_id"), "*"), cycle_id
    )
    return outcomes


def postal_step(ws: Workspace, cycle_id: str, backend) -> DataFrame:
    """Incremental postal completion: look up unknown codes, write hits, remember misses."""
    reg = ws.registry()
    address = reg.address
    ledger = reg.postal_misses
    pending = incremental.one_query_per_address(
        incremental.without_known_misses(hierarchy.postal_candidates(reg, address), ledger)
    )
    outcomes = _store_once(
        ws.postal_outcomes, lookup.lookup_postal_codes(pending, backend), cycle_id
    )
    ok = outcomes.where(F.col("status") == OK)
    misses = outcomes.where(F.col("status") == NOT_FOUND)
    if cycle_id not in ws.address.committed_tags():
        answered = address.join(ok.select("address_code"), "address_code", "left_semi")
        ws.address.write_changes(incremental.update_postal_codes(answered, ok), cycle_id)
    if cycle_id not in ws.ledger.committed_tags():
        ws.ledger.write_changes(misses.select("address_code", "query"), cycle_id)
    ws.failures.append(
        lookup.failures(outcomes, "postal").select(F.lit(cycle_id).alias("cycle_id"), "*"),
        f"{cycle_id}_postal",
    )
    updated = ok.select("address_code").join(
        ws.address.read().select("address_code"), "address_code", "left_semi"
    )
    ws.postal_counters.append(
        postal_counters(outcomes, updated).select(F.lit(cycle_id).alias("cycle_id"), "*"),
        cycle_id,
    )
    return outcomes


def backfill_step(ws: Workspace, cycle_id: str) -> None:
    """Fill empty export codes from the addresses as the postal step left them; store only the rows that are filled."""
    if cycle_id not in ws.export.committed_tags():
        empty = ws.export.read().where("post_index IS NULL")
        filled = incremental.backfill_export(empty, ws.address.read()).where("post_index IS NOT NULL")
        ws.export.write_changes(filled, cycle_id)


def enrichment_cycle(
    ws: Workspace, cycle_id: str, backend=None, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Geocoding, then postal completion, then export backfill; returns the new export."""
    backend = backend or lookup.StandInBackend()
    geocode_step(ws, cycle_id, backend, scope)
    postal_step(ws, cycle_id, backend)
    backfill_step(ws, cycle_id)
    return ws.export.read()

