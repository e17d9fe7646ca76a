"""Nearest buildings against a comparison of all pairs, on invented positions all over the globe."""

from __future__ import annotations

import math
import random

import pytest

from placekit.functions.geo import EARTH_RADIUS_M
from placekit.operators import nearest


def _distance(a, b):
    (lon1, lat1), (lon2, lat2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def _expected(seekers, found, k):
    out = {}
    for code in {c for c, *_ in seekers}:
        closest = {}
        for c, *place in seekers:
            if c == code:
                for other, *there in found:
                    closest[other] = min(closest.get(other, math.inf), _distance(place, there))
        out[code] = sorted(((round(d, 4), other) for other, d in closest.items()))[:k]
    return out


def _layout(name):
    rnd = random.Random(name)
    around = lambda lon, lat, width, n, first: [(first + i, lon + rnd.uniform(-width, width), lat + rnd.uniform(-width, width)) for i in range(n)]
    if name == "scattered":
        return around(0, 0, 80, 60, 0), around(0, 0, 80, 200, 1000)
    if name == "far from a dense town":
        return around(20, -40, 3, 25, 0), around(44, 56, 0.01, 600, 1000)
    if name == "across the 180th meridian and at the poles":
        wrapped = [(i, (lon + 360) % 360 - 180, lat) for i, lon, lat in around(0, 60, 1, 80, 1000)]
        poles = [(2000 + i, rnd.uniform(-180, 180), rnd.choice([90.0, -90.0, 89.999])) for i in range(30)]
        return [(1, 180.0, 60.0), (2, -180.0, 60.0), (3, 12.0, 90.0), (4, 179.9, 59.7), (5, 0.0, -89.9)], wrapped + poles
    if name == "hundreds at one position":
        return [(i, 10.0, 10.0) for i in range(300)], [(1000 + i, 10.0, 10.0) for i in range(300)] + [(10, 10.0, 10.0001)]
    if name == "buildings with several positions":
        return [(i % 5, *p) for i, *p in around(5, 5, 1, 12, 0)], [(1000 + i % 6, *p) for i, *p in around(5, 5, 1, 40, 0)]
    return around(0, 0, 1, 3, 0), around(3, 3, 1, 2, 1000)  # fewer than asked for


LAYOUTS = ["scattered", "far from a dense town", "across the 180th meridian and at the poles",
           "hundreds at one position", "buildings with several positions", "too few"]


@pytest.mark.parametrize("name", LAYOUTS)
def test_nearest_equals_all_pairs(spark, name):
    seekers, found = _layout(name)
    schema = "address_code long, longitude double, latitude double"
    result = {}
    for r in nearest.nearest(spark, spark.createDataFrame(seekers, schema), spark.createDataFrame(found, schema), 5).collect():
        result.setdefault(r.address_code, {})[r["rank"]] = (round(r.distance_m, 4), r.neighbour_code)
    expected = _expected(seekers, found, 5)
    assert {c: [ranks[i] for i in sorted(ranks)] for c, ranks in result.items()} == expected
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in result.values())


def test_nobody_to_find(spark):
    none = spark.createDataFrame([], "address_code long, longitude double, latitude double")
    some = spark.createDataFrame([(1, 1.0, 1.0)], none.schema)
    assert nearest.nearest(spark, some, none, 5).count() == 0
    assert nearest.nearest(spark, none, some, 5).count() == 0


def test_distance_from_a_cube_is_never_too_long(spark):
    """Only what lies beyond a cube's reach may be left out of its comparisons."""
    places = [(i, lon, lat) for i, lon, lat in _layout("across the 180th meridian and at the poles")[1]]
    points = nearest._on_sphere(spark.createDataFrame(places, "id long, longitude double, latitude double"))
    for level in (1, 4, 10):
        cubes = points.select(nearest._cube(level).alias("a"), *[points[axis].alias(f"in_{axis}") for axis in nearest.AXES])
        apart = " + ".join(f"pow({axis} - in_{axis}, 2)" for axis in nearest.AXES)
        both = cubes.crossJoin(points).withColumn("least", nearest._from_cube(level))
        assert both.where(f"least > {apart} + 1e-13").count() == 0
        assert both.where("least > 0").count() > 0


def test_pairs_are_ranked_as_they_come(spark):
    """Grouping all compared pairs by building would keep every one of them in memory."""
    seekers, found = (spark.createDataFrame(x, "address_code long, longitude double, latitude double") for x in _layout("scattered"))
    plan = nearest.nearest(spark, seekers, found, 5)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    compared = [i for i, line in enumerate(plan) if "Generate explode(codes" in line]
    assert compared
    for i in compared:
        above = next(line for line in reversed(plan[:i]) if "Window" in line or "Aggregate" in line)
        assert "Window" in above


def test_a_building_with_more_positions_than_are_asked_for(spark):
    """Many positions of one building nearby, one of them stored twice, don't crowd out the others."""
    found = [(1000, 5 + i / 1000, 5.0) for i in range(20)] + [(1000, 5.0, 5.0)] + [(1001 + i, 6.0 + i, 5.0) for i in range(4)]
    schema = "address_code long, longitude double, latitude double"
    rows = nearest.nearest(spark, spark.createDataFrame([(1, 5.0, 5.0)], schema), spark.createDataFrame(found, schema), 3).collect()
    assert [r.neighbour_code for r in sorted(rows, key=lambda r: r["rank"])] == [1000, 1001, 1002]
