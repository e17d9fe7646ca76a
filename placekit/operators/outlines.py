"""Convex outlines of groups of points, from partial outlines.

Only corners matter for an outline, and the outline of many outlines' corners is that of all points.
So every task reduces its points to corners before anything is shuffled, large groups are divided
once more, and what meets in the end are a few corners from each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.operators import hierarchy
from placekit.operators.nearest import on_globe
from placekit.sources.registry import Registry

#: Positions are compared as whole millionths of a degree, so that straight lines are exact.
MILLIONTHS = 1_000_000
PARTS = 32


def corners(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the smallest convex polygon, counter-clockwise from the smallest x, then y."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(order) -> list[tuple[int, int]]:
        out: list[tuple[int, int]] = []
        for x, y in order:
            while len(out) > 1 and (out[-1][0] - out[-2][0]) * (y - out[-2][1]) <= (out[-1][1] - out[-2][1]) * (x - out[-2][0]):
                out.pop()
            out.append((x, y))
        return out[:-1]

    return chain(points) + chain(reversed(points))


def outlines(points: DataFrame, group: str) -> DataFrame:
    """(group, corner, x, y) from points (group, x, y) in whole numbers."""
    # Of the points with one x only the lowest and the highest can be corners.
    ends = points.groupBy(group, "x").agg(F.array_distinct(F.array(F.min("y"), F.max("y"))).alias("ends"))
    points = ends.select(group, "x", F.explode("ends").alias("y"))
    schema = points.schema

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(group):
                yield pd.DataFrame([(key, *c) for c in corners(list(zip(rows["x"].tolist(), rows["y"].tolist())))], columns=[group, "x", "y"])

    def number(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = corners(list(zip(rows["x"].tolist(), rows["y"].tolist())))
        return pd.DataFrame([(key[0], i, *c) for i, c in enumerate(found, 1)], columns=[group, "corner", "x", "y"])

    parts = points.mapInPandas(reduce, schema).repartition(group, F.pmod(F.xxhash64("x", "y"), F.lit(PARTS)))
    numbered = f"{group} {schema[group].dataType.simpleString()}, corner int, x long, y long"
    return parts.mapInPandas(reduce, schema).groupBy(group).applyInPandas(number, numbered)


def district_outlines(reg: Registry) -> DataFrame:
    """The outline of every district around its geocoded buildings: (area_region_code, corner, longitude, latitude)."""
    places = hierarchy.postal_hierarchy(reg).where("area_region_code IS NOT NULL").select("address_code", "area_region_code")
    x, y = (F.round(F.round(axis, 6) * MILLIONTHS).cast("long") for axis in ("longitude", "latitude"))
    points = on_globe(reg.address_coords, reg.address).join(places, "address_code")
    found = outlines(points.select("area_region_code", x.alias("x"), y.alias("y")), "area_region_code")
    return found.select("area_region_code", "corner", (F.col("x") / MILLIONTHS).alias("longitude"), (F.col("y") / MILLIONTHS).alias("latitude"))
