"""Merging duplicates, remembered misses, version differences and the map layer."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from placekit.operators.changes import apply_address_changes, version_diff
from placekit.plans import cycles, lookup, upkeep
from placekit.sources import versioned
from placekit.sources.schemas import ADDRESS, FAILED_STATUSES, LOOKUP_BACKLOG, POSTAL_MISSES
from tests.sqlcheck import rows_of


def codes(df) -> set:
    return {r[0] for r in df.select("address_code").collect()}


def test_second_cycle_asks_only_what_failed(spark, sf0001, tmp_path):
    ws = cycles.Workspace(spark, sf0001, str(tmp_path))
    backend = lookup.StandInBackend()
    first = cycles.geocode_step(ws, "c1", backend, remember_misses=True)
    ledger = ws.geocode_ledger.read().count()
    second = cycles.geocode_step(ws, "c2", backend, remember_misses=True)
    assert codes(second) == codes(first.where(F.col("status").isin(*FAILED_STATUSES)))
    cycles.geocode_step(ws, "c1", backend, remember_misses=True)
    assert ws.geocode_ledger.read().count() == ledger


def test_merge_leaves_no_removed_address_and_a_rerun_changes_nothing(spark, sf0001, tmp_path):
    ws = cycles.Workspace(spark, sf0001, str(tmp_path))
    before = ws.address.read().count()
    exported = ws.export.read().count()
    merged = upkeep.merge_duplicates(ws, "m1")
    assert merged.count() + merged.agg(F.sum("merged")).first()[0] == before
    removed = codes(spark.read.parquet(f"{tmp_path}/removed_addresses/appends/*"))
    assert removed
    for table in (ws.address, ws.export, ws.ledger, ws.geocode_ledger, ws.coords):
        assert not removed & codes(table.read())
    assert ws.export.read().count() == exported
    upkeep.merge_duplicates(ws, "m1")
    assert ws.address.version_count() == 1
    assert upkeep.merge_duplicates(ws, "m2").agg(F.sum("merged")).first()[0] == 0


@pytest.mark.parametrize("order", ["mrc", "cmr", "rcm", "rmc"])
def test_upkeep_and_cycles_share_their_coordinates(spark, sf0001, tmp_path, order):
    """No step names an address that was merged away or brings back a position that was replaced."""
    ws, backend = cycles.Workspace(spark, sf0001, str(tmp_path)), lookup.StandInBackend()
    steps = {
        "m": lambda: upkeep.merge_duplicates(ws, "m1"),
        "r": lambda: upkeep.refresh_moved_positions(ws, "r1", backend),
        "c": lambda: cycles.geocode_step(ws, "c1", backend),
    }
    before = ws.coords.read().distinct()
    for step in order + order[::-1]:  # again: steps that are done change nothing
        steps[step]()
    removed = codes(spark.read.parquet(f"{tmp_path}/removed_addresses/appends/*"))
    after = ws.coords.read()
    assert removed and not removed & codes(after)
    answers = spark.read.parquet(f"{tmp_path}/refreshed_positions/appends/*").where("status = 'ok'")
    survivors = spark.read.parquet(f"{tmp_path}/removed_addresses/appends/*")
    moved = answers.join(survivors.select("address_code"), "address_code", "left_anti").join(survivors.selectExpr("survivor AS address_code"), "address_code", "left_anti")
    old = before.join(moved.select("address_code"), "address_code", "left_semi").join(moved, ["address_code", "longitude", "latitude"], "left_anti")
    assert moved.count() and not after.join(old, ["address_code", "longitude", "latitude"], "left_semi").count()
    assert codes(ws.geocode_outcomes.read().where("status = 'ok'")) - removed <= codes(after)


def test_version_diff_compares_exactly(spark):
    before = spark.createDataFrame(
        [(1, 5, 7, None, "1"), (2, 5, 8, "", None), (3, None, None, None, None), (4, 5, 1, "a", "2")], ADDRESS
    )
    after = spark.createDataFrame(
        [(1, 5, 7, None, "1"), (2, 5, 9, None, None), (4, 5, 1, "A", "2"), (5, None, None, None, None)], ADDRESS
    )
    assert {r[0]: tuple(r[1:]) for r in version_diff(before, after).collect()} == {
        2: ("update", 5, 9, None, None, ["house", "house_postfix"]),
        3: ("delete", None, None, None, None, []),
        4: ("update", 5, 1, "A", "2", ["house_postfix"]),
        5: ("insert", None, None, None, None, []),
    }
    assert version_diff(before, before).count() == 0


def test_map_features_survive_reading_back(spark):
    # Texts made up for the test: quotes, a line break and a control character.
    rows = [(1, 44.25, 56.5, 'ул. "Мира"\n\x01, 5', None), (2, -180.0, 90.0, None, "603000")]
    points = spark.createDataFrame(rows, upkeep.MAP_POINTS)
    features = [json.loads(r.value) for r in upkeep.geojson_features(points).collect()]
    assert {f["type"] for f in features} == {"Feature"}
    found = {
        (f["properties"]["address_code"], *f["geometry"]["coordinates"], f["properties"]["full_address"], f["properties"]["post_index"])
        for f in features
    }
    assert found == set(rows)


def test_map_layer_is_written_once(spark, sf0001, tmp_path):
    ws = cycles.Workspace(spark, sf0001, str(tmp_path))
    count = upkeep.export_map(ws, "m1").count()
    upkeep.export_map(ws, "m1")
    lines = spark.read.text(f"{tmp_path}/map_layer/m1/*")
    assert lines.count() == count
    assert lines.where(F.get_json_object("value", "$.geometry.type") == "Point").count() == count


def test_changed_rows_read_like_whole_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "CHANGES_BETWEEN_WHOLE_VERSIONS", 2)
    table = versioned.VersionedTable(spark, str(tmp_path / "ledger"), POSTAL_MISSES)
    expected = {1: "a", 2: "b", 3: "c"}
    table.write(spark.createDataFrame(list(expected.items()), POSTAL_MISSES), "t0")
    for i, (changed, removed) in enumerate([({2: "B", 4: "d"}, [1]), ({1: "again"}, [4]), ({5: None}, [2]), ({3: "C"}, [])]):
        before = dict(expected)
        expected = {k: v for k, v in expected.items() if k not in removed} | changed
        table.write_changes(
            spark.createDataFrame(list(changed.items()), POSTAL_MISSES),
            f"t{i + 1}",
            removed=spark.createDataFrame([(k, "") for k in removed], POSTAL_MISSES),
        )
        assert dict(map(tuple, table.read().collect())) == expected
        assert dict(map(tuple, table.read(exclude_tag=f"t{i + 1}").collect())) == before
    assert any(p.name.startswith("v000004") for p in (tmp_path / "ledger").iterdir())


def test_merged_streets_are_gone_and_listed(spark, sf0001, tmp_path):
    ws = cycles.Workspace(spark, sf0001, str(tmp_path))
    before = ws.address.read().count(), ws.streets.read().count()
    merged = upkeep.merge_streets(ws, "s1")
    removed = spark.read.parquet(f"{tmp_path}/removed_streets/appends/*")
    gone = {r.street_code for r in removed.collect()}
    assert gone and merged.count() == before[0]
    assert ws.streets.read().count() == before[1] - len(gone)
    for table in (merged, ws.streets.read(), ws.registry().streets, removed.selectExpr("survivor AS street_code")):
        assert not gone & {r.street_code for r in table.select("street_code").collect()}
    upkeep.merge_streets(ws, "s1")
    assert ws.address.version_count() == ws.streets.version_count() == 1
    upkeep.merge_streets(ws, "s2")
    assert ws.streets.read().count() == before[1] - len(gone)


def test_undone_edits_leave_everyone_elses(spark, sf0001, tmp_path):
    ws = cycles.Workspace(spark, sf0001, str(tmp_path))
    address, feed = ws.address.read(), ws.registry().address_changes
    start, end = datetime(2026, 6, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)
    corrections = upkeep.undo_edits(ws, "u1", "bulk_import", start, end)
    withdrawn = spark.read.parquet(f"{tmp_path}/withdrawn_edits/appends/*")
    assert withdrawn.count() == withdrawn.select("change_id").distinct().count() > 0
    before = apply_address_changes(address, feed)
    after = apply_address_changes(address, feed.join(withdrawn, "change_id", "left_anti"))
    corrected = before.join(corrections, "address_code", "left_anti").unionByName(
        corrections.where("change != 'delete'").select(*before.columns)
    )
    assert rows_of(corrected) == rows_of(after) == rows_of(ws.address.read())


def test_backlog_starts_empty_and_keeps_what_it_knows(spark):
    day = lambda n: datetime(2026, 1, n, tzinfo=timezone.utc)
    waiting = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("a", 2)], "step string, address_code long")
    none = spark.createDataFrame([], LOOKUP_BACKLOG)
    first = upkeep.update_lookup_backlog(waiting, none, day(5))
    assert {r.pending_since.astimezone(timezone.utc) for r in first.collect()} == {day(5)} and first.count() == 3
    known = spark.createDataFrame([(1, "a", day(3)), (1, "a", day(2)), (1, "a", None), (1, "b", None), (9, "a", day(1))], LOOKUP_BACKLOG)
    second = upkeep.update_lookup_backlog(waiting, known, day(5))
    found = {(r.step, r.address_code): r.pending_since.astimezone(timezone.utc).day for r in second.collect()}
    assert found == {("a", 1): 2, ("b", 1): 5, ("a", 2): 5}
    assert rows_of(upkeep.update_lookup_backlog(waiting, second.select(*LOOKUP_BACKLOG.names), day(9))) == rows_of(second)
