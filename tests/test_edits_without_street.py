"""Inserts and updates that name no street are set aside, in batch and streamed. All edits are invented."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from placekit.operators import changes
from placekit.plans import cycles, jobs
from placekit.sources import schemas, versioned
from placekit.streaming import enrichment

DAY = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def registry(spark):
    """Building 1 is updated and then edited without a street, 2 is deleted, 3 only has such an edit."""
    def edit(change_id, code, op, street):
        at = DAY + timedelta(hours=change_id)
        return (change_id, code, op, street, 7, None, None, at, at, "me", None)

    feed_rows = [edit(1, 1, "U", 20), edit(2, 1, "u", None), edit(3, 2, "D", None), edit(4, 3, "I", None), edit(5, 4, "I", 20)]
    rows = {"address": [(1, 10, 1, None, None), (2, 10, 2, None, None)], "address_changes": feed_rows}
    folder = tempfile.mkdtemp(prefix="placekit-edits-")
    for name, schema in schemas.REGISTRY.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


AFTER = {(1, 20, 7), (4, 20, 7)}


def _state(df):
    return {(r.address_code, r.street_code, r.house) for r in df.collect()}


def test_batch_jobs(spark, registry):
    assert _state(jobs.apply_address_changes(spark, registry)) == AFTER
    assert _state(jobs.address_as_of(spark, registry)) == AFTER
    assert sorted(r.change_id for r in jobs.address_history(spark, registry).collect()) == [1, 3, 5]
    diff = {r.address_code: r.change for r in jobs.address_version_diff(spark, registry).collect()}
    assert diff == {1: "update", 2: "delete", 4: "insert"}
    assert {r.change_id for r in jobs.change_feed_quarantine(spark, registry).collect()} == {2, 4}


@pytest.mark.parametrize("between", [0, 24])
def test_interrupted_merge_goes_on_from_stored_edits(spark, registry, monkeypatch, between):
    """What a batch changes is found once: after a stop between two tables, its edits are not read again."""
    monkeypatch.setattr(versioned, "CHANGES_BETWEEN_WHOLE_VERSIONS", between)
    edits = changes.distinct_changes(spark.read.parquet(os.path.join(registry, "address_changes.parquet")))
    ws = cycles.Workspace(spark, registry, tempfile.mkdtemp(prefix="placekit-state-"))
    with monkeypatch.context() as stop:
        stop.setattr(ws.address, "write_changes", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            enrichment.merge_batch(ws, edits, "b1")
    enrichment.merge_batch(ws, edits.limit(0), "b1")
    assert _state(ws.address.read()) == AFTER
