"""Building blocks checked against brute force on small invented rows, including hot keys that
span several partitions or time blocks, and points near the antimeridian and the poles."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from placekit.functions.geo import EARTH_RADIUS_M
from placekit.operators import changes, coords


def _stamp(minutes: float) -> datetime:
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def _haversine(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def test_nearby_pairs_equal_brute_force(spark):
    rng = random.Random(11)
    centers = [(37.6, 55.7), (179.99995, 10.0), (-179.99996, 10.0), (12.0, 89.99995), (0.0, -89.9999), (44.0, 56.3)]
    pts = []
    code = 0
    for lon, lat in centers:
        for _ in range(40):
            code += 1
            dlon = rng.uniform(-0.0003, 0.0003)
            dlat = rng.uniform(-0.0001, 0.0001)
            x = ((lon + dlon + 180) % 360) - 180
            pts.append((code, x, max(-90.0, min(90.0, lat + dlat))))
    pts.append((pts[0][0] + 1000, pts[0][1], pts[0][2]))  # an identical position
    pts.append((pts[1][0], pts[1][1] + 0.00001, pts[1][2]))  # a second position for one code
    coords_df = spark.createDataFrame(pts, "address_code long, longitude double, latitude double")
    address = coords_df.select("address_code").distinct().withColumn("street_code", F.lit(1))
    got = {(r.address_a, r.address_b): r.distance_m for r in coords.nearby_duplicate_buildings(coords_df, address).collect()}
    expected: dict = {}
    for a in pts:
        for b in pts:
            if a[0] < b[0]:
                d = _haversine(a[1:], b[1:])
                if d <= 10.0:
                    key = (a[0], b[0])
                    expected[key] = min(d, expected.get(key, d))
    assert set(got) == set(expected)
    for k, d in expected.items():
        assert math.isclose(got[k], d, abs_tol=1e-6)


def test_parameterized_query_binds_values(spark, sf001):
    from placekit.sources.registry import load_registry, parameterized_query

    reg = load_registry(spark, sf001)
    df = parameterized_query(
        reg, "SELECT count(*) AS n FROM streets WHERE street_name LIKE ? AND town_code > ?", "%'%", 0
    )
    assert df.collect()[0].n == reg.streets.where(F.col("street_name").contains("'")).count()


def test_a_table_with_another_schema_is_rejected(spark, sf001):
    import os
    import shutil
    import tempfile

    import pytest

    from placekit.sources.registry import SchemaMismatch, load_registry

    folder = tempfile.mkdtemp(prefix="placekit-schema-")
    for name in ("countries", "country_regions", "area_regions", "towns", "streets"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    # The house number written as text instead of an integer: made up for the test.
    spark.createDataFrame([(1, 1, "7", None, None)], "address_code long, street_code long, house string, house_postfix string, post_index string").write.parquet(
        os.path.join(folder, "address.parquet")
    )
    reg = load_registry(spark, folder)
    with pytest.raises(SchemaMismatch):
        reg.address
    assert reg.streets.count() > 0


def test_conflict_spread_with_many_positions(spark):
    rng = random.Random(2)
    pts = [(1, rng.uniform(30, 31), rng.uniform(50, 51)) for _ in range(700)]  # three blocks
    pts += [(2, 10.0, 10.0), (2, 10.0, 10.001), (2, 10.0, 10.0), (3, 5.0, 5.0)]
    df = spark.createDataFrame(pts, "address_code long, longitude double, latitude double")
    got = {r.address_code: (r.positions, r.spread_m) for r in coords.coords_conflicts(df, block_size=256).collect()}
    assert set(got) == {1, 2}
    for code in (1, 2):
        ps = sorted({(lon, lat) for c, lon, lat in pts if c == code})
        best = max(_haversine(a, b) for a in ps for b in ps)
        assert got[code][0] == len(ps)
        assert math.isclose(got[code][1], best, rel_tol=1e-12)


def test_scope_filters_compose_to_the_scope(spark, sf001):
    from placekit.operators import hierarchy
    from placekit.sources.registry import load_registry

    reg = load_registry(spark, sf001)
    flat = hierarchy.strict_addresses(reg)
    composed = hierarchy.exclude_retired_streets(
        hierarchy.filter_region_area(hierarchy.filter_country(flat, "Россия"), "Нижегородская", "Кстовский")
    ).select("address_code")
    scoped = hierarchy.geocode_scope(reg).select("address_code")
    assert composed.exceptAll(scoped).count() == 0 and scoped.exceptAll(composed).count() == 0


def test_conflicting_edits_equal_brute_force(spark):
    from itertools import combinations

    from placekit.operators import changes
    from placekit.sources.schemas import ADDRESS_CHANGES

    # Made-up edits: one instant of building 1 holds 600 identical edits, two NULL-valued
    # states and a lower-case op; building 2 has agreeing edits only; change 5 is replayed.
    t0, t1 = _stamp(0), _stamp(1)
    rows = [(i, 1, "U", 10, 3, None, "603000", t0) for i in range(1, 601)]
    rows += [(700, 1, "u", 10, 3, None, None, t0), (701, 1, "D", None, None, None, None, t0)]
    rows += [(702, 1, "D", None, None, None, None, t0), (703, 1, "X", 11, 3, None, None, t0)]
    rows += [(800, 2, "I", 12, 1, "A", None, t1), (801, 2, "i", 12, 1, "A", None, t1)]
    rows += [(5, 1, "U", 10, 3, None, "603000", t0)]
    full = [(c, a, op, s, h, pf, pi, ts, ts, "ed", None) for c, a, op, s, h, pf, pi, ts in rows]
    df = spark.createDataFrame(full, ADDRESS_CHANGES)
    got = {(r.change_a, r.change_b, r.address_code, r.winner) for r in changes.conflicting_simultaneous_edits(df).collect()}
    edits = {}
    for c, a, op, s, h, pf, pi, ts in rows:
        if op.upper() in ("I", "U", "D"):
            edits[c] = (a, ts, (op.upper(), s, h, pf, pi))
    expected = set()
    for x, y in combinations(sorted(edits), 2):
        (ax, tx, sx), (ay, ty, sy) = edits[x], edits[y]
        if ax == ay and tx == ty and sx != sy:
            expected.add((x, y, ax, y))
    assert got == expected
    assert len(expected) == 600 * 3 + 2


def test_conflict_spread_skips_unknown_coordinates(spark):
    nan = float("nan")
    pts = [(1, 0.0, 0.0), (1, 180.0, 0.0), (1, None, 1.0), (2, 5.0, 5.0), (2, nan, 5.0), (3, 0.0, 0.0), (3, 0.0, 1.0), (3, nan, nan)]
    df = spark.createDataFrame(pts, "address_code long, longitude double, latitude double")
    got = {r.address_code: (r.positions, r.spread_m) for r in coords.coords_conflicts(df).collect()}
    assert got[1][0] == 3 and math.isclose(got[1][1], math.pi * 6371008.8, rel_tol=1e-9)
    assert got[2] == (2, None)
    assert got[3][0] == 3 and math.isclose(got[3][1], math.pi / 180 * 6371008.8, rel_tol=1e-9)


def _registry_without(folder, source, missing):
    for name in os.listdir(source):
        if name != f"{missing}.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    return str(folder)


def test_only_the_ledger_may_be_missing(spark, sf0001, tmp_path):
    from pyspark.errors import AnalysisException

    from placekit.plans import jobs

    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    fresh = _registry_without(tmp_path / "a", sf0001, "postal_misses")
    assert jobs.pending_postal_lookups(spark, fresh).count() == jobs.postal_candidates(spark, fresh).count()
    misses = jobs.postal_lookup(spark, fresh).where("status = 'not_found'").count()
    assert jobs.upsert_miss_ledger(spark, fresh).count() == misses
    with pytest.raises(AnalysisException):
        jobs.postal_candidates(spark, _registry_without(tmp_path / "b", sf0001, "address")).count()


def test_street_names_collapse_all_white_space(spark):
    from placekit.functions.names import canonical_street_name

    df = spark.createDataFrame([("A\u2003\u202f B\u00a0\tC ",)], "name string")
    assert df.select(canonical_street_name(df.name)).first()[0] == "a b c"


def test_a_long_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    from placekit.operators import components

    rounds, store = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda *a: rounds.append(1) or store(*a))
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = components.connected_components(spark, links)
    assert found.count() == 1001 and found.select("component").distinct().collect() == [(0,)]
    assert len(rounds) <= 20


def test_buildings_stacked_on_one_position_all_pair(spark):
    n = 1500
    address = spark.range(n).select(F.col("id").alias("address_code"))
    stacked = address.select("address_code", F.lit(44.0).alias("longitude"), F.lit(56.0).alias("latitude"))
    pairs = coords.nearby_duplicate_buildings(stacked, address, block_size=100)
    assert pairs.count() == n * (n - 1) // 2


def test_edits_stamped_with_one_instant_all_pair(spark):
    # Five states, dealt over many pieces and blocks; a pair needs two different states.
    n = 1500
    edits = spark.range(n).select(
        F.col("id").alias("change_id"),
        F.lit(1).cast("long").alias("address_code"),
        F.lit("U").alias("op"),
        F.lit(7).cast("long").alias("street_code"),
        (F.col("id") % 5).cast("int").alias("house"),
        F.lit(None).cast("string").alias("house_postfix"),
        F.lit(None).cast("string").alias("post_index"),
        F.lit("2026-03-01 12:00:00").cast("timestamp").alias("changed_at"),
    )
    pairs = changes.conflicting_simultaneous_edits(edits.unionByName(edits), block_size=10)
    within = 5 * (n // 5) * (n // 5 - 1) // 2
    assert pairs.count() == pairs.distinct().count() == n * (n - 1) // 2 - within


@pytest.mark.parametrize("first_is_whole", [True, False])
@pytest.mark.parametrize("other", ["address_code long, query int", "address_code long"])
def test_load_rejects_any_file_with_another_schema(spark, tmp_path, first_is_whole, other):
    from placekit.sources.registry import SchemaMismatch, check_every_file
    from placekit.sources.schemas import POSTAL_MISSES

    path = str(tmp_path / "postal misses.parquet")
    whole = spark.createDataFrame([(1, "a")], POSTAL_MISSES).coalesce(1)
    whole.write.parquet(path)
    check_every_file(spark.read.schema(POSTAL_MISSES).parquet(path), POSTAL_MISSES, "postal_misses")
    # File names decide the order in which a dataset's files are read.
    odd = str(tmp_path / "odd")
    spark.createDataFrame([(2, 3)[: other.count(",") + 1]], other).coalesce(1).write.parquet(odd)
    (part,) = (tmp_path / "odd").glob("part-*.parquet")
    part.rename(tmp_path / "postal misses.parquet" / ("z.parquet" if first_is_whole else "a.parquet"))
    with pytest.raises(SchemaMismatch):
        check_every_file(spark.read.schema(POSTAL_MISSES).parquet(path), POSTAL_MISSES, "postal_misses")


def test_broadcast_is_bounded_by_bytes(spark):
    from placekit.operators.joins import broadcast_if_small

    texts = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    plan = lambda df: df._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan(broadcast_if_small(texts, 20_000))
    assert "broadcast" not in plan(broadcast_if_small(texts, 5_000))
    assert "broadcast" not in plan(broadcast_if_small(texts.select("id"), 79))
