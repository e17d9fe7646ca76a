"""Map layers: outlines against a plain search for corners, windows against a filter. All positions are invented."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from placekit.operators.outlines import outlines
from placekit.plans import jobs, map_layout
from placekit.sources.registry import load_registry
from placekit.sources.schemas import ADDRESS_COORDS
from tests.conftest import data_root
from tests.sqlcheck import rows_of


def _wrapped(points) -> list:
    """Corners by walking around the points: the next corner has all others on its left."""
    points = sorted(set(points))
    out = [points[0]]
    while len(points) > 1:
        x, y = out[-1]
        best = None
        for p in points:
            if p != (x, y):
                turn = best and (best[0] - x) * (p[1] - y) - (best[1] - y) * (p[0] - x)
                if best is None or turn < 0 or (turn == 0 and math.dist(p, (x, y)) > math.dist(best, (x, y))):
                    best = p
        if best == out[0]:
            break
        out.append(best)
    return out


def _check(found, points):
    result = defaultdict(dict)
    for group, corner, x, y in found:
        result[group][corner] = (x, y)
    assert {g: [c[i] for i in range(1, len(c) + 1)] for g, c in result.items()} == {g: _wrapped(p) for g, p in points.items()}


def test_outlines_whatever_the_partitioning(spark):
    rnd = random.Random(4)
    points = {
        1: [(rnd.randrange(9), rnd.randrange(9)) for _ in range(80)], 2: [(5, 5)] * 3, 3: [(i, 2 * i) for i in range(-4, 9)],
        4: [(7, i) for i in range(20)], 5: [(round(1e8 * math.cos(i)), round(1e8 * math.sin(i))) for i in range(500)],
    }
    rows = spark.createDataFrame([(g, *p) for g, found in points.items() for p in found], "g long, x long, y long")
    for parts in (1, 7):
        _check(map(tuple, outlines(rows.repartition(parts), "g").collect()), points)
    assert outlines(rows.limit(0), "g").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_district_outlines(spark, folder):
    folder, points = os.path.join(data_root(), folder), defaultdict(list)
    reg = load_registry(spark, folder)
    districts = {r.address_code: r.area_region_code for r in jobs.postal_hierarchy(spark, folder).collect()}
    for code, lon, lat in map(tuple, reg.address_coords.collect()):
        if districts.get(code) is not None and lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90:
            points[districts[code]].append((round(lon * 1e6), round(lat * 1e6)))
    found = jobs.district_outlines(spark, folder).collect()
    _check(((r[0], r[1], round(r[2] * 1e6), round(r[3] * 1e6)) for r in found), points)


def test_windows_read_only_files_that_overlap(spark, tmp_path):
    rnd = random.Random(6)
    rows = [(i, rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(3000)] + [(1, 180.0, 90.0), (2, -180.0, -90.0)]
    rows += [(7, 12.0, 12.0)] * 500 + [(8, None, 1.0), (9, 1.0, float("nan")), (9, float("nan"), 1.0), (10, 200.0, 1.0), (None, 12.0, 12.0)]
    coords = spark.createDataFrame(rows, ADDRESS_COORDS)
    layout = map_layout.MapLayout(spark, str(tmp_path))
    layout.write(coords, rows_per_file=100)
    assert rows_of(spark.read.parquet(str(tmp_path / "rows"))) == rows_of(coords)
    assert len(layout.files(30, 30, 31, 31)) < 6 < 30 < len(layout.files(-180, -90, 180, 90))
    for west, south, east, north in [(11, 11, 13, 13), (170, -90, -170, 90), (-180, -90, 180, 90), (12, 12, 12, 12), (0.1, 0.1, 0.1, 0.1)]:
        around = "longitude BETWEEN {0} AND {2}" if west <= east else "(longitude >= {0} OR longitude <= {2}) AND NOT isnan(longitude)"
        expected = coords.where(f"{around} AND latitude BETWEEN {{1}} AND {{3}}".format(west, south, east, north))
        assert rows_of(layout.window(west, south, east, north)) == rows_of(expected)
