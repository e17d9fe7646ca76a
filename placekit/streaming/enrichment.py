"""Continuous enrichment: keep addresses, coordinates, ledger and export current as edits arrive.

Each micro-batch of the edit feed is handled by ``foreachBatch``:

1. the batch's latest applicable edit per building is compared with the edit already applied to
   that building (kept in the ``applied_edits`` table); only newer edits are merged into the
   address table, so a late edit never overwrites a newer state and the final table equals
   the batch merge of the whole feed;
2. a full enrichment cycle runs on the updated state (geocoding, postal completion, export
   backfill), which also retries earlier misses whose text changed.

Every write is tagged with the batch id and skipped when already committed, so a restart from
the streaming checkpoint replays the unfinished batch into the same tables. All state lives in
the workspace tables; the stream itself keeps no state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.operators import changes
from placekit.operators.hierarchy import DEFAULT_SCOPE, Scope
from placekit.plans import cycles, lookup
from placekit.sources.schemas import ADDRESS_CHANGES
from placekit.sources.versioned import VersionedTable

APPLIED_EDITS = T.StructType(
    [
        T.StructField("address_code", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("change_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        *[f for f in ADDRESS_CHANGES.fields if f.name in changes.ATTRIBUTES],
    ]
)


def applied_edits(ws: cycles.Workspace) -> VersionedTable:
    return VersionedTable(ws.spark, f"{ws.state_dir}/applied_edits", APPLIED_EDITS)


def merge_batch(ws: cycles.Workspace, batch: DataFrame, batch_id: str) -> None:
    """Merge one batch of edits into the address table, newest edit per building winning.

    Newer edits are judged against the applied edits as they stood before this batch. They are stored
    there first and merged from there, so they are found once, and a rerun that finds part of the
    batch written merges the same edits.
    """
    applied = applied_edits(ws)
    if batch_id not in applied.committed_tags():
        incoming = changes.latest_edits(changes.applicable_edits(batch)).select(*APPLIED_EDITS.names)
        stamp = F.struct("changed_at", "change_id")
        prior = applied.read().select("address_code", stamp.alias("_prior"))
        newer = (
            incoming.join(prior, "address_code", "left")
            .where(F.col("_prior").isNull() | (stamp > F.col("_prior")))
            .drop("_prior")
        )
        applied.write_changes(newer, batch_id)
    if f"{batch_id}m" not in ws.address.committed_tags():
        newer = applied.read_changes(batch_id)
        standing = newer.where(F.col("op") != "D").select(*ws.address.schema.names)
        ws.address.write_changes(standing, f"{batch_id}m", removed=newer.where(F.col("op") == "D"))
    # A replay that arrives in a later batch is in the quarantine already.
    rejected = changes.change_feed_quarantine(batch).join(
        ws.quarantine.read(exclude_batch=batch_id), "change_id", "left_anti"
    )
    ws.quarantine.append(rejected, batch_id)


def process_batch(
    ws: cycles.Workspace, batch: DataFrame, epoch: int, backend, scope: Scope
) -> None:
    batch_id = f"b{epoch:09d}"
    merge_batch(ws, batch, batch_id)
    cycles.enrichment_cycle(ws, batch_id, backend, scope)


def start(
    spark: SparkSession,
    ws: cycles.Workspace,
    stream: DataFrame,
    checkpoint: str,
    backend=None,
    scope: Scope = DEFAULT_SCOPE,
    available_now: bool = False,
    interval: str = "1 hour",
):
    """Start continuous enrichment; with ``available_now`` run what has arrived and stop."""
    backend = backend or lookup.StandInBackend()

    def handle(batch: DataFrame, epoch: int) -> None:
        process_batch(ws, batch, epoch, backend, scope)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def run_log(ws: cycles.Workspace) -> DataFrame:
    """One row per processed batch with both counter rows side by side."""
    g = ws.geocode_counters.read().select(
        "cycle_id",
        F.col("existing").alias("geocode_existing"),
        F.col("added").alias("geocode_added"),
        F.col("not_found").alias("geocode_not_found"),
        F.col("failed").alias("geocode_failed"),
    )
    p = ws.postal_counters.read().select(
        "cycle_id",
        F.col("pending").alias("postal_pending"),
        F.col("found").alias("postal_found"),
        F.col("not_found").alias("postal_not_found"),
        F.col("failed").alias("postal_failed"),
        F.col("updated").alias("postal_updated"),
    )
    return g.join(p, "cycle_id", "full_outer")
