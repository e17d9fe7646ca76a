"""Streamed results equal the batch results, across micro-batches, replays and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from placekit.operators import changes
from placekit.sources.registry import load_registry
from tests.sqlcheck import rows_of


@pytest.fixture(scope="module")
def split_feed(spark, sf001):
    """The sf0.01 feed cut into five files in arrival order, so that replays and late edits
    land in later micro-batches than the edits they copy or precede."""
    reg = load_registry(spark, sf001)
    folder = tempfile.mkdtemp(prefix="placekit-feed-")
    ordered = reg.address_changes.withColumn(
        "_part", F.ntile(5).over(Window.orderBy("received_at", "change_id"))
    )
    parts = []
    for i in range(1, 6):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return reg, parts


def _stream_folder(spark, parts, upto):
    """A feed folder holding the first ``upto`` files, as a stream source would see them."""
    root = tempfile.mkdtemp(prefix="placekit-stream-")
    for p in parts[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(root, f"{os.path.basename(p)}-{name}"))
    return root


def test_live_status_equals_a_fresh_count_after_each_batch(spark, split_feed, sf001):
    """Batches come out of order, one of them twice, and one is repeated after a stop between two writes."""
    from placekit.operators import reports
    from placekit.streaming.status import LiveStatus

    reg, parts = split_feed
    live = LiveStatus(spark, reg, tempfile.mkdtemp(prefix="placekit-live-"))
    live.start()
    live.start()
    assert rows_of(live.report()) == rows_of(reports.district_enrichment_status(reg))
    seen = []
    for number in (4, 1, 4, 0):
        seen.append(parts[number])
        batch = spark.read.parquet(parts[number])
        write, live._edited.write_changes = live._edited.write_changes, None
        with pytest.raises(TypeError):  # stops before the edits are written
            live.merge(batch, f"b{len(seen)}")
        live._edited.write_changes = write
        for _ in range(2):
            live.merge(batch, f"b{len(seen)}")
        after = changes.apply_address_changes(reg.address, spark.read.parquet(*seen))
        fresh = reports.district_enrichment_status(reg.with_tables(address=after))
        assert rows_of(live.report()) == rows_of(fresh)


def test_live_status_without_addresses_left(spark):
    from placekit.sources import schemas
    from placekit.sources.registry import Registry
    from placekit.streaming.status import LiveStatus

    rows = {"countries": [(1, "A")], "country_regions": [(1, 1, "B")], "area_regions": [(1, 1, "C")],
            "towns": [(1, 1, 1, 1, None, "D")], "streets": [(1, 1, None, "E")], "address": [(1, 1, 1, None, "012345")]}
    tables = {n: spark.createDataFrame(rows.get(n, []), schema) for n, schema in schemas.REGISTRY.items()}
    live = LiveStatus(spark, Registry(spark, "unused").with_tables(**tables), tempfile.mkdtemp(prefix="placekit-live-"))
    live.start()
    assert sorted(tuple(r)[3:] for r in live.report().collect()) == [(1, 0, 1)] * 4
    gone = spark.sql("SELECT 1L AS change_id, 1L AS address_code, 'd' AS op, NULL AS street_code, NULL AS house, "
                     "NULL AS house_postfix, NULL AS post_index, TIMESTAMP '2026-01-01' AS changed_at")
    live.merge(gone, "b1")
    assert live.report().count() == 0
