"""Density clusters against a search over all pairs. The positions of the first test are invented."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from placekit.operators import clusters
from placekit.operators.clusters import building_clusters
from placekit.operators.coords import nearby_duplicate_buildings
from placekit.plans import jobs
from placekit.sources.registry import load_registry
from placekit.sources.schemas import ADDRESS, ADDRESS_COORDS
from tests.conftest import data_root


def _expected(pairs, min_buildings=5) -> set:
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    cores = {b for b, others in near.items() if len(others) + 1 >= min_buildings}
    cluster = {}
    for start in sorted(cores):
        reached = [] if start in cluster else [start]
        while reached:
            b = reached.pop()
            if b not in cluster:
                cluster[b] = start
                reached += near[b] & cores
    for b in set(near) - cores:
        if near[b] & cores:
            cluster[b] = min(cluster[c] for c in near[b] & cores)
    sizes = Counter(cluster.values())
    return {(b, c, b in cores, sizes[c]) for b, c in cluster.items()}


def _pairs(coords, address):
    return [(r.address_a, r.address_b) for r in nearby_duplicate_buildings(coords, address, 100.0).collect()]


def test_clusters_equal_all_pairs(spark):
    rnd = random.Random(8)
    step = 0.0005  # about 55 metres
    rows = [(rnd.randrange(400), rnd.randrange(40) * step, rnd.randrange(40) * step) for _ in range(500)]  # some with several positions
    rows += [(1000 + i, 10.0, 10.0) for i in range(300)] + [(1400, 10.0, 10.0 + step), (1401, 10.0, 10.0 + 2 * step)]
    rows += [(2000 + i % 4, 20.0, 20.0 + i * step / 9) for i in range(9)]  # four buildings that look like nine
    coords = spark.createDataFrame(rows, ADDRESS_COORDS)
    address = spark.createDataFrame([(c, None, None, None, None) for c in {r[0] for r in rows} - {7}], ADDRESS)
    found = [tuple(r) for r in building_clusters(spark, coords, address).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(_pairs(coords, address))
    assert building_clusters(spark, coords.limit(0), address).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_of_a_registry(spark, folder):
    folder = os.path.join(data_root(), folder)
    reg = load_registry(spark, folder)
    found = {tuple(r) for r in jobs.building_clusters(spark, folder).collect()}
    assert found == _expected(_pairs(reg.address_coords, reg.address))


def test_dense_clusters_compare_few_positions(spark, monkeypatch):
    """Of buildings that stand close together, pairs are neither listed nor needed."""
    rnd, met = random.Random(3), []
    near = clusters._near
    monkeypatch.setattr(clusters, "_near", lambda *a: met.append(near(*a).count()) or near(*a))
    # Two dense fields beside the antimeridian and in the far north, each with a building just outside.
    rows = [(i, 179.9998 + rnd.random() * 0.0004, rnd.random() * 0.0004) for i in range(1000)] + [(1000, -179.9990, 0.0002)]
    rows = [(c, lon - 360 if lon > 180 else lon, lat) for c, lon, lat in rows]
    rows += [(2000 + i, rnd.random() * 0.02, 89.0 + rnd.random() * 0.0004) for i in range(1000)] + [(3000, 0.0, 89.001)]
    coords = spark.createDataFrame(rows, ADDRESS_COORDS)
    address = spark.createDataFrame([(r[0], None, None, None, None) for r in rows], ADDRESS)
    found = {tuple(r) for r in building_clusters(spark, coords, address).collect()}
    assert sum(met) < 20 * len(rows)
    assert found == _expected(_pairs(coords, address)) and {r[1] for r in found} == {0, 2000}


def test_cells_are_linked_by_inner_positions(spark):
    """Two fields whose outermost positions are too far apart, but not those in between."""
    step = 0.0001  # about 11 metres
    left = [(0, 0), (0, 4), (-1, 0), (-1, 4), (1, 2)]
    for gap in (9, 10, 11, 12):
        rows = [(i, x * step, y * step) for i, (x, y) in enumerate(left)]
        rows += [(10 + i, (1 + gap - x) * step, (y + 0.1) * step) for i, (x, y) in enumerate(left)]
        coords = spark.createDataFrame(rows, ADDRESS_COORDS)
        address = spark.createDataFrame([(r[0], None, None, None, None) for r in rows], ADDRESS)
        assert {tuple(r) for r in building_clusters(spark, coords, address).collect()} == _expected(_pairs(coords, address))
