"""Job entry points: each takes a Spark session and a registry folder and returns a DataFrame.

These are the functions a scheduler (or ``spark-submit`` through :mod:`placekit.cli`) calls.
Jobs that write state (cycles, write-backs, compaction) write new table versions into a fresh
run folder under the session's shared state root (``spark.checkpoint.dir``) and return the
written result read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.operators import (
    activity,
    changes,
    clusters,
    coords,
    hierarchy,
    incremental,
    linkage,
    model,
    nearest,
    outlines,
    quality,
    quota,
    reports,
    similar,
)
from placekit.plans import cycles, lookup, map_layout, upkeep
from placekit.sources.registry import Registry, load_registry, read_declared
from placekit.sources.schemas import ADDRESS_COORDS, GEOCODE_MISSES, LOOKUP_BACKLOG
from placekit.sources.versioned import VersionedTable, new_run_folder
from placekit.streaming import deletes, enrichment, feed, status


def scope_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.scope_districts(load_registry(spark, data_dir))


def geocode_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.geocode_scope(load_registry(spark, data_dir))


def retired_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.retired_street_addresses(load_registry(spark, data_dir))


def address_catalog_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.address_catalog_texts(load_registry(spark, data_dir))


def postal_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.postal_hierarchy(load_registry(spark, data_dir))


def postal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.postal_candidates(load_registry(spark, data_dir))


def town_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.town_hierarchy_conflicts(load_registry(spark, data_dir))


def geocoded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.geocoded_keys(load_registry(spark, data_dir).address_coords)


def pending_geocode_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.pending_geocode_queries(load_registry(spark, data_dir))


def already_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return incremental.already_geocoded(hierarchy.geocode_scope(reg), reg.address_coords)


def pending_postal_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.pending_postal_lookups(load_registry(spark, data_dir))


def known_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.known_postal_codes(load_registry(spark, data_dir).address)


def export_backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return incremental.export_backfill_audit(reg.address_export, reg.address)


def export_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return incremental.export_code_conflicts(reg.address_export, reg.address)


def miss_ledger_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.miss_ledger_cleanup(load_registry(spark, data_dir))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    pending = incremental.pending_geocode_texts(reg)
    return lookup.geocode_addresses(pending, lookup.StandInBackend())


def postal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    pending = incremental.pending_postal_lookups(reg)
    return lookup.lookup_postal_codes(pending, lookup.StandInBackend())


def _changes(spark: SparkSession, data_dir: str):
    return load_registry(spark, data_dir).address_changes


def change_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.distinct_changes(_changes(spark, data_dir))


def change_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.change_feed_quarantine(_changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_change_report(_changes(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.address_history(_changes(spark, data_dir))


def address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.address_as_of(_changes(spark, data_dir))


def stale_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return changes.stale_coordinates(reg.address_coords, reg.address, reg.address_changes)


def _feed_stream(spark: SparkSession, data_dir: str, job: str):
    reg = load_registry(spark, data_dir)
    reg.address_changes  # validates the stored schema before streaming starts
    stream = feed.read_change_stream(spark, reg.path("address_changes"))
    return stream, new_run_folder(spark, job)


def daily_edits_per_editor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed: edits and distinct addresses per editor and UTC day."""
    stream, folder = _feed_stream(spark, data_dir, "daily_edits_per_editor")
    return feed.daily_edits_per_editor(spark, stream, folder)


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed: edits per UTC hour of edit time and operation."""
    stream, folder = _feed_stream(spark, data_dir, "hourly_change_counts")
    return feed.hourly_change_counts(spark, stream, folder)


def sliding_hourly_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed: edits and addresses in one-hour windows sliding every 15 minutes."""
    stream, folder = _feed_stream(spark, data_dir, "sliding_hourly_edits")
    return feed.sliding_hourly_edits(spark, stream, folder)


def approx_addresses_edited_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.approx_addresses_edited_per_day(_changes(spark, data_dir))


def approx_edit_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.approx_edit_delay_quantiles(_changes(spark, data_dir))


def approx_top_edited_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.approx_top_edited_streets(_changes(spark, data_dir))


def first_seen_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return changes.first_seen_buildings(reg.address_changes, reg.address)


def delete_cascade_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return changes.delete_cascade_targets(
        reg.address_changes, reg.address_coords, reg.address_export, reg.postal_misses
    )


def conflicting_simultaneous_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.conflicting_simultaneous_edits(_changes(spark, data_dir))


def resurrected_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.resurrected_addresses(_changes(spark, data_dir))


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.editor_sessions(_changes(spark, data_dir))


def _workspace(spark: SparkSession, data_dir: str, job: str) -> cycles.Workspace:
    return cycles.Workspace(spark, data_dir, new_run_folder(spark, job))


def apply_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit feed into a new version of the address table.

    Edits that cannot be applied as they are go to the workspace's quarantine.
    """
    ws = _workspace(spark, data_dir, "apply_address_changes")
    feed = ws.registry().address_changes
    ws.address.write(changes.apply_address_changes(ws.address.read(), feed), "changes")
    ws.quarantine.append(changes.change_feed_quarantine(feed), "changes")
    return ws.address.read()


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "export_backfill")
    cycles.backfill_step(ws, "backfill")
    return ws.export.read()


def update_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "update_postal_codes")
    found = postal_lookup(spark, data_dir).where("status = 'ok'")
    ws.address.write(incremental.update_postal_codes(ws.address.read(), found), "update")
    return ws.address.read()


def upsert_miss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "upsert_miss_ledger")
    misses = postal_lookup(spark, data_dir).where("status = 'not_found'")
    ws.ledger.write(incremental.upsert_miss_ledger(ws.ledger.read(), misses), "upsert")
    return ws.ledger.read()


def append_geocoded_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "append_geocoded_coordinates")
    found = geocode_lookup(spark, data_dir).where("status = 'ok'")
    ws.coords.append(incremental.append_new_coordinates(ws.coords.read(), found), "append")
    return ws.coords.read()


def geocode_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    existing = incremental.already_geocoded(hierarchy.geocode_scope(reg), reg.address_coords)
    return cycles.geocode_counters(existing, geocode_lookup(spark, data_dir))


def postal_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    outcomes = postal_lookup(spark, data_dir)
    updated = outcomes.where("status = 'ok'").select("address_code").join(
        reg.address.select("address_code"), "address_code", "left_semi"
    )
    return cycles.postal_counters(outcomes, updated)


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.failures(geocode_lookup(spark, data_dir), "geocode").unionByName(
        lookup.failures(postal_lookup(spark, data_dir), "postal")
    )


def geocode_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "geocode_cycle")
    cycles.geocode_step(ws, "c1", lookup.StandInBackend())
    return ws.coords.read()


def geocode_miss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode without asking for known misses; return the ledger and what became of each entry."""
    ws = _workspace(spark, data_dir, "geocode_miss_ledger")
    before = ws.geocode_ledger.read()
    known = incremental.pending_geocode_texts(ws.registry()).join(before, ["address_code", "query"], "left_semi")
    asked = cycles.geocode_step(ws, "c1", lookup.StandInBackend(), remember_misses=True)
    marks = known.select("address_code", F.lit("skipped").alias("outcome")).unionByName(
        asked.where("status = 'not_found'").select("address_code", F.lit("new").alias("outcome"))
    )
    return ws.geocode_ledger.read().join(marks, "address_code", "left").fillna("kept", ["outcome"])


def address_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the edit feed changes in the address table."""
    reg = load_registry(spark, data_dir)
    return changes.version_diff(reg.address, changes.apply_address_changes(reg.address, reg.address_changes))


def merge_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge addresses of one building and point the other tables at the survivor."""
    return upkeep.merge_duplicates(_workspace(spark, data_dir, "merge_duplicate_addresses"), "merge")


def refresh_moved_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the positions of buildings whose address text the edit feed changed."""
    ws = _workspace(spark, data_dir, "refresh_moved_coordinates")
    return upkeep.refresh_moved_positions(ws, "refresh", lookup.StandInBackend())


def address_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every geocoded building with its address as a GeoJSON layer."""
    return upkeep.export_map(_workspace(spark, data_dir, "address_map_export"), "layer")


def postal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "postal_cycle")
    cycles.postal_step(ws, "c1", lookup.StandInBackend())
    return ws.address.read()


def enrichment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _workspace(spark, data_dir, "enrichment_cycle")
    return cycles.enrichment_cycle(ws, "c1", lookup.StandInBackend())


def provider_call_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    geo = incremental.pending_geocode_texts(reg).select(F.lit("geocode").alias("step"), "query")
    post = incremental.pending_postal_lookups(reg).select(F.lit("postal").alias("step"), "query")
    return geo.unionByName(post).groupBy("step", "query").agg(F.count("*").alias("addresses"))


def _pending_calls(reg: Registry) -> DataFrame:
    geo = incremental.pending_geocode_texts(reg).withColumn("step", F.lit("geocode"))
    return geo.unionByName(incremental.pending_postal_lookups(reg).withColumn("step", F.lit("postal")))


def provider_quota_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread one cycle's provider calls over days of 500 calls, longest waiting first."""
    reg = load_registry(spark, data_dir)
    backlog = read_declared(spark, reg.path("lookup_backlog"), LOOKUP_BACKLOG, "lookup_backlog")
    return quota.quota_plan(spark, _pending_calls(reg), backlog, quota=500)


def _changed_registry(spark: SparkSession, data_dir: str):
    reg = load_registry(spark, data_dir)
    merged = changes.apply_address_changes(reg.address, reg.address_changes)
    return reg.with_tables(address=merged)


def geocode_pending_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.pending_geocode_queries(_changed_registry(spark, data_dir))


def postal_pending_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.pending_postal_lookups(_changed_registry(spark, data_dir))


def coords_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted coordinate table as a new version and return it."""
    reg = load_registry(spark, data_dir)
    table = VersionedTable(
        spark, f"{new_run_folder(spark, 'coords_compaction')}/address_coords", ADDRESS_COORDS
    )
    table.write(coords.compact_coordinates(reg.address_coords, reg.address), "compaction")
    return table.read()


def coords_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coords.coords_conflicts(load_registry(spark, data_dir).address_coords)


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return coords.coordinate_outliers(reg.address_coords, reg.address, reg.streets, reg.towns)


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return coords.geo_grid_density(reg.address_coords, reg.address)


def estimate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return coords.estimate_missing_coordinates(reg.address_coords, reg.address)


def nearby_duplicate_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return coords.nearby_duplicate_buildings(reg.address_coords, reg.address)


def address_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return linkage.address_duplicate_groups(spark, reg.address, reg.address_coords)


def address_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load_registry(spark, data_dir)
    return quality.address_field_validation(reg.address, reg.streets)


def registry_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a newly loaded registry: every file's schema, then keys and references."""
    reg = load_registry(spark, data_dir)
    reg.check_files()
    return quality.registry_load_report(reg)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_references(load_registry(spark, data_dir))


def district_enrichment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_enrichment_status(load_registry(spark, data_dir))


def top_towns_missing_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_towns_missing_postal(load_registry(spark, data_dir))


def street_postal_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.street_postal_consensus(load_registry(spark, data_dir).address)


def normalized_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.normalized_street_names(load_registry(spark, data_dir).streets)


def duplicate_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_street_names(load_registry(spark, data_dir).streets)


def approx_distinct_geocode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_geocode_texts(load_registry(spark, data_dir))


def continuous_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edit feed through merge-and-enrich micro-batches; returns the run log."""
    stream, folder = _feed_stream(spark, data_dir, "continuous_enrichment")
    ws = cycles.Workspace(spark, data_dir, f"{folder}/state")
    enrichment.start(spark, ws, stream, f"{folder}/checkpoint", available_now=True)
    return enrichment.run_log(ws)


def postal_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted postal codes for addresses without one (street, town, district vote)."""
    return model.postal_code_model(load_registry(spark, data_dir))


def postal_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the postal code model, per level and overall."""
    return model.evaluate(load_registry(spark, data_dir))


def ledger_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider calls the miss ledger saves per district."""
    return incremental.ledger_savings(load_registry(spark, data_dir))


def nearest_geocoded_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the postal code of a geocoded building could be read from its neighbours."""
    reg = load_registry(spark, data_dir)
    return nearest.nearest_geocoded_buildings(reg.address_coords, reg.address)


def misspelled_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets that a town may have entered twice, once with a typo."""
    return similar.misspelled_streets(load_registry(spark, data_dir).streets)


def similar_address_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which known addresses the texts may mean that no provider could find."""
    reg = load_registry(spark, data_dir)
    misses = read_declared(spark, reg.path("geocode_misses"), GEOCODE_MISSES, "geocode_misses").select("query")
    return similar.similar_address_texts(reg.postal_misses.select("query").unionByName(misses), hierarchy.address_catalog_texts(reg))


def overlapping_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors who were at work on one street at the same time."""
    return activity.overlapping_edit_sessions(_changes(spark, data_dir))


def edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a town suddenly got far more edits than it usually does."""
    reg = load_registry(spark, data_dir)
    return activity.edit_bursts(reg.address_changes, reg.streets)


def live_district_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed: the enrichment report of every district, kept current with each batch of edits."""
    stream, folder = _feed_stream(spark, data_dir, "live_district_status")
    live = status.LiveStatus(spark, load_registry(spark, data_dir), f"{folder}/state")
    status.run(live, stream, f"{folder}/checkpoint")
    return live.report()


def unrevived_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed: buildings that were deleted and not entered again within a day."""
    reg = load_registry(spark, data_dir)
    reg.address_changes  # validates the stored schema before streaming starts
    report = deletes.DeleteReport(spark, reg.path("address_changes"), new_run_folder(spark, "unrevived_deletes"))
    report.run()
    report.close()
    return report.reported()


def coords_by_map_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out the coordinates for maps and fetch those of one town from there."""
    layout = map_layout.MapLayout(spark, new_run_folder(spark, "coords_by_map_window"))
    layout.write(load_registry(spark, data_dir).address_coords)
    return layout.window(west=44.1, south=56.1, east=44.2, north=56.15)


def district_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corners of every district's outline on a map."""
    return outlines.district_outlines(load_registry(spark, data_dir))


def update_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write down since when each lookup of the cycle that starts in 2027 has been waiting."""
    ws = _workspace(spark, data_dir, "update_lookup_backlog")
    log, start = ws.backlog, datetime(2027, 1, 1, tzinfo=timezone.utc)
    waiting = upkeep.update_lookup_backlog(_pending_calls(ws.registry()), log.read(), start)
    log.write(waiting.select(*LOOKUP_BACKLOG.names), "start")
    return log.read().select("step", "address_code", "pending_since")


def undo_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take back the bulk import of June 2026."""
    june, july = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (6, 7))
    return upkeep.undo_edits(_workspace(spark, data_dir, "undo_import"), "undo", "bulk_import", june, july)


def merge_duplicate_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the buildings of streets with several codes to the code that stays."""
    return upkeep.merge_streets(_workspace(spark, data_dir, "merge_duplicate_streets"), "merge")


def building_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-up areas with at least five buildings around each of their cores."""
    reg = load_registry(spark, data_dir)
    return clusters.building_clusters(spark, reg.address_coords, reg.address)
