"""Occasional upkeep of the registry: merging duplicates, refreshing moved positions, map export.

Each step stores what it decides before it writes any table, tags every write with its run id and
reads its inputs as they were before that run, so a rerun after a stop ends in the same tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.functions.text import geocode_query
from placekit.operators import changes, hierarchy, linkage, reports
from placekit.operators.hierarchy import DEFAULT_SCOPE, Scope
from placekit.plans import lookup
from placekit.plans.cycles import Workspace
from placekit.sources.schemas import ADDRESS, ADDRESS_CHANGES, ADDRESS_COORDS, GEOCODE_OUTCOMES, OK
from placekit.sources.versioned import AppendOnlyTable, VersionedTable, _FS

REMOVED_ADDRESSES = T.StructType(
    [T.StructField("address_code", T.LongType(), True), T.StructField("survivor", T.LongType(), True)]
)
REMOVED_STREETS = T.StructType(
    [T.StructField("street_code", T.LongType(), True), T.StructField("survivor", T.LongType(), True)]
)
MAP_POINTS = T.StructType(
    [
        *ADDRESS_COORDS.fields,
        T.StructField("full_address", T.StringType(), True),
        T.StructField("post_index", T.StringType(), True),
    ]
)


def _stored(ws: Workspace, name: str, schema: T.StructType, df: DataFrame, run_id: str) -> DataFrame:
    table = AppendOnlyTable(ws.spark, f"{ws.state_dir}/{name}", schema)
    table.append(df, run_id)
    return table.read_batch(run_id)


def _write_once(table: VersionedTable, df: DataFrame, run_id: str) -> None:
    if run_id not in table.committed_tags():
        table.write(df, run_id)


def merge_duplicates(ws: Workspace, run_id: str) -> DataFrame:
    """Merge each group of duplicate addresses into its smallest code, in every table.

    Returns the remaining addresses with the number of addresses merged into each.
    """
    address = ws.address.read(exclude_tag=run_id)
    coords = ws.coords.read(exclude_batch=run_id)
    groups = linkage.address_duplicate_groups(ws.spark, address, coords)
    removed = _stored(
        ws,
        "removed_addresses",
        REMOVED_ADDRESSES,
        groups.where("address_code <> group_id").select("address_code", F.col("group_id").alias("survivor")),
        run_id,
    )
    merged = linkage.merge_into_survivors(address, removed)
    _write_once(ws.address, merged.drop("merged"), run_id)
    ws.coords.replace(linkage.point_at_survivors(coords, removed), run_id)
    _write_once(ws.export, linkage.point_at_survivors(ws.export.read(exclude_tag=run_id), removed), run_id)
    for ledger in (ws.ledger, ws.geocode_ledger):
        _write_once(ledger, ledger.read(exclude_tag=run_id).join(removed, "address_code", "left_anti"), run_id)
    counts = removed.groupBy(F.col("survivor").alias("address_code")).agg(F.count("*").alias("merged"))
    return ws.address.read().join(counts, "address_code", "left").fillna(0, ["merged"])


def refresh_moved_positions(ws: Workspace, run_id: str, backend, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Geocode again the buildings whose text the edit feed changed; return all coordinates.

    A new position replaces all rows of its building. Buildings asked without success keep theirs
    and are listed in the workspace's ``unrefreshed_positions``.
    """
    coords = ws.coords.read(exclude_batch=run_id)
    reg = ws.registry().with_tables(address_coords=coords)
    # Only an edited building can have another text, and only a stored position can be outdated.
    edited = reg.address.join(reg.address_changes.select("address_code"), "address_code", "left_semi").join(
        coords.select("address_code"), "address_code", "left_semi"
    )
    before = reg.with_tables(address=edited)
    after = reg.with_tables(
        address=changes.apply_address_changes(edited, reg.address_changes).join(
            edited.select("address_code"), "address_code", "left_semi"
        )
    )
    old = hierarchy.address_catalog_texts(before).select("address_code", "query")
    new = hierarchy.geocode_scope(after, scope).select("address_code", geocode_query().alias("query"))
    moved = new.join(old, ["address_code", "query"], "left_anti")
    answers = _stored(
        ws, "refreshed_positions", GEOCODE_OUTCOMES, lookup.geocode_addresses(moved, backend), run_id
    )
    found = answers.where(F.col("status") == OK).select("address_code", "longitude", "latitude")
    ws.coords.replace(coords.join(found, "address_code", "left_anti").unionByName(found), run_id)
    _stored(
        ws,
        "unrefreshed_positions",
        T.StructType(GEOCODE_OUTCOMES.fields[:3]),
        answers.where(F.col("status") != OK).select("address_code", "query", "status"),
        run_id,
    )
    return ws.coords.read()


def update_lookup_backlog(waiting: DataFrame, backlog: DataFrame, cycle_start: datetime) -> DataFrame:
    """(step, address_code, pending_since) of all lookups in ``waiting`` (step, address_code).

    A lookup keeps the earliest known start of its wait; one that is new to ``backlog`` starts now.
    Lookups that no longer wait are gone, so that they start anew if they come back.
    """
    since = backlog.groupBy("step", "address_code").agg(F.min("pending_since").alias("pending_since"))
    return waiting.select("step", "address_code").distinct().join(since, ["step", "address_code"], "left").select(
        "step", "address_code", F.coalesce("pending_since", F.lit(cycle_start)).alias("pending_since")
    )


def undo_edits(ws: Workspace, run_id: str, editor: str, start: datetime, end: datetime) -> DataFrame:
    """Take back what one editor did from ``start`` up to ``end``; return what that changes in the addresses.

    The corrected addresses become a new version. The withdrawn edits are listed in the workspace's
    ``withdrawn_edits``, for later merges of the feed to leave them out.
    """
    feed = ws.registry().address_changes
    own = F.coalesce((F.col("editor") == editor) & (F.col("changed_at") >= start) & (F.col("changed_at") < end), F.lit(False))
    withdrawn = _stored(ws, "withdrawn_edits", ADDRESS_CHANGES, changes.distinct_changes(feed.where(own)), run_id)
    address = ws.address.read(exclude_tag=run_id)
    _write_once(ws.address, changes.apply_address_changes(address, feed.where(~own)), run_id)
    # Only buildings with withdrawn edits can differ.
    touched = withdrawn.select("address_code").distinct()
    address, feed = (df.join(touched, "address_code", "left_semi") for df in (address, feed))
    return changes.version_diff(
        changes.apply_address_changes(address, feed), changes.apply_address_changes(address, feed.where(~own))
    )


def merge_streets(ws: Workspace, run_id: str) -> DataFrame:
    """Merge streets that a town holds under several codes; return the addresses with the surviving codes.

    The street with the smallest code that is not retired survives. The removed ones and their
    survivors are listed in the workspace's ``removed_streets``, for edits that still name them.
    """
    streets = ws.streets.read(exclude_tag=run_id)
    prefix = F.coalesce(F.trim("street_prefix"), F.lit("")).alias("prefix")
    same = ["town_code", "canonical_name", "prefix"]
    names = reports.normalized_street_names(streets).join(streets.select("street_code", prefix), "street_code")
    names = names.where("town_code IS NOT NULL AND canonical_name != ''")
    first = F.min(F.struct("is_retired", "street_code")).alias("first")
    survivors = names.groupBy(*same).agg(first, F.count("*").alias("n")).where("n > 1").select(*same, F.col("first.street_code").alias("survivor"))
    removed = names.join(survivors, same).where("street_code != survivor").select("street_code", "survivor")
    removed = _stored(ws, "removed_streets", REMOVED_STREETS, removed, run_id)
    moved = ws.address.read(exclude_tag=run_id).join(removed, "street_code", "left")
    _write_once(ws.address, moved.withColumn("street_code", F.coalesce("survivor", "street_code")).select(*ADDRESS.names), run_id)
    _write_once(ws.streets, streets.join(removed, "street_code", "left_anti"), run_id)
    return ws.address.read()


def geojson_features(points: DataFrame) -> DataFrame:
    """One GeoJSON feature per point, as text in the column ``value``."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates")).alias(
            "geometry"
        ),
        F.struct("address_code", "full_address", "post_index").alias("properties"),
    )
    return points.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def export_map(ws: Workspace, run_id: str) -> DataFrame:
    """Publish every geocoded building as a GeoJSON text sequence, one feature a line.

    The layer goes to a new folder under ``map_layer/<run_id>`` in the workspace. Positions of existing buildings that
    lie outside the coordinate range are set aside in ``invalid_positions``.
    """
    reg = ws.registry()
    coords = reg.address_coords.distinct()
    address = reg.address.join(reg.address_coords.select("address_code"), "address_code", "left_semi")
    # NaN ranks above every number, so the upper bounds exclude it.
    valid = F.coalesce(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90), F.lit(False))
    _stored(
        ws,
        "invalid_positions",
        ADDRESS_COORDS,
        coords.where(~valid).join(address.select("address_code"), "address_code", "left_semi"),
        run_id,
    )
    texts = hierarchy.address_catalog_texts(reg.with_tables(address=address))
    points = _stored(
        ws,
        "map_points",
        MAP_POINTS,
        coords.where(valid)
        .join(address.select("address_code", "post_index"), "address_code")
        .join(texts.select("address_code", F.col("query").alias("full_address")), "address_code", "left")
        .select(*MAP_POINTS.names),
        run_id,
    )
    folder = f"{ws.state_dir}/map_layer/{run_id}"
    files = _FS(ws.spark, folder)
    if not any(files.exists(f"{folder}/{attempt}/_SUCCESS") for attempt in files.children(folder)):
        geojson_features(points).write.text(f"{folder}/{uuid.uuid4().hex[:8]}")
    return points
