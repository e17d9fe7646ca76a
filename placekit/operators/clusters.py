"""Built-up areas: buildings grouped by density.

The map is divided into cells so small that any two positions in one lie within the radius of each
other. A cell with enough buildings thus makes all of them cores, and all cores of one cell share a
cluster, without comparing any two of them. What is left to compare are the few buildings of thinly
built cells with those around, and neighbouring cells with each other. So the work grows with the
number of buildings, however densely they stand.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placekit.functions.geo import EARTH_RADIUS_M, haversine
from placekit.operators.components import connected_components
from placekit.operators.coords import positions
from placekit.sources.versioned import new_run_folder

CELL = ["band", "cell"]
PLACE = ["longitude", "latitude"]
#: Stores a table under a name and reads it back.
Keep = Callable[[DataFrame, str], DataFrame]


def _east() -> Column:
    """The longitude counted from 0."""
    return F.pmod(F.col("longitude") + 180.0, F.lit(360.0))


def _cells(band: Column, side: float) -> Column:
    """The number of cells in a band of latitude, by an upper bound of its length."""
    length = F.abs(F.cos(F.radians((band + 0.5) * side))) + math.radians(side) / 2
    return F.ceil(length * 360.0 / side)


def _located(df: DataFrame, side_m: float) -> DataFrame:
    """Adds the ``band`` and ``cell`` of each position; cells are at most ``side_m`` high and wide."""
    side = math.degrees(side_m / EARTH_RADIUS_M)
    df = df.withColumn("band", F.floor(F.col("latitude") / side))
    cells = _cells(F.col("band"), side)
    return df.withColumn("cell", F.pmod(F.floor(_east() * cells / 360.0), cells))


def _around(df: DataFrame, radius_m: float, side_m: float) -> DataFrame:
    """Each position once for every cell that may hold another one within the radius."""
    angle, side = radius_m / EARTH_RADIUS_M, math.degrees(side_m / EARTH_RADIUS_M)
    reach, share = math.degrees(angle) * 1.001, math.sin(angle) * 1.001
    south, north = (F.floor((F.col("latitude") + r) / side) for r in (-reach, reach))
    df = df.withColumn("band", F.explode(F.sequence(south, north)))
    cells, thin = _cells(F.col("band"), side), F.abs(F.cos(F.radians("latitude")))
    width = F.when(thin > share, F.degrees(F.asin(share / thin))).otherwise(180.0) * 1.001
    west, east = (F.floor((_east() + w) * cells / 360.0) for w in (-width, width))
    df = df.withColumn("cell", F.explode(F.sequence(west, F.least(east, west + cells - 1))))
    return df.withColumn("cell", F.pmod("cell", _cells(F.col("band"), side)))


def _distance(p: Column, q: Column) -> Column:
    return haversine(p["longitude"], p["latitude"], q["longitude"], q["latitude"], EARTH_RADIUS_M)


def _near(a: DataFrame, b: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of a row of ``a`` and a row of ``b`` whose positions lie within the radius.

    They meet in cells of three times the radius, so that few rows of ``a`` are needed in several.
    """
    side_m = 3 * radius_m
    a = _around(a, radius_m, side_m).withColumn("p", F.struct(*PLACE)).drop(*PLACE)
    b = _located(b, side_m).withColumn("q", F.struct(*PLACE)).drop(*PLACE)
    return a.join(b, CELL).where(_distance(F.col("p"), F.col("q")) <= radius_m).drop(*CELL)


def _core_buildings(at: DataFrame, radius_m: float, min_buildings: int, keep: Keep) -> DataFrame:
    """(address_code) of buildings with enough others around.

    Sums over positions tell for most buildings outside of crowded cells. Only where some building has
    several positions may a sum count it twice; the few buildings for which that decides are counted exactly.
    """
    crowded = at.groupBy(*CELL).agg(F.count_distinct("address_code").alias("n")).where(F.col("n") >= min_buildings)
    crowded = keep(at.join(crowded, CELL, "left_semi").select("address_code").distinct(), "crowded")
    others = at.join(crowded, "address_code", "left_anti").select("address_code", *PLACE)
    spots = at.groupBy(*PLACE).agg(F.count("*").alias("all"), F.sum(F.col("main").cast("long")).alias("once"))
    around = _near(others, spots, radius_m).groupBy("address_code", "p").agg(F.sum("all").alias("most"), F.sum("once").alias("least"))
    bounds = around.groupBy("address_code").agg(F.sum("most").alias("most"), F.max("least").alias("least"))
    bounds = keep(bounds.where(F.col("most") >= min_buildings), "bounds")
    unsure = others.join(bounds.where(F.col("least") < min_buildings), "address_code", "left_semi")
    neighbours = _near(unsure, at.select(F.col("address_code").alias("neighbour"), *PLACE), radius_m)
    counted = neighbours.groupBy("address_code").agg(F.count_distinct("neighbour").alias("n")).where(F.col("n") >= min_buildings)
    sure = bounds.where(F.col("least") >= min_buildings)
    return crowded.unionByName(sure.select("address_code")).unionByName(counted.select("address_code"))


def _linked_cells(
    spark: SparkSession, spots: DataFrame, cells: DataFrame, links: DataFrame, radius_m: float, keep: Keep
) -> DataFrame:
    """(node, component) of cells whose cores share a cluster; ``links`` are those known already.

    The outermost positions of two cells mostly tell that they are linked. All positions are compared
    only where they don't, and where no other way leads from one cell to the other.
    """
    outer = cells.select("first", F.explode("corners").alias("at")).select("first", "at.*")
    met = _near(outer, outer.withColumnRenamed("first", "to"), radius_m).where("first < to").select("first", "to")
    components = keep(connected_components(spark, links.union(met)), "components")

    of = components.select(F.col("node").alias("first"), "component")
    more = (F.col("n") > F.size("corners")).alias("more")
    cells = cells.join(of, "first", "left").select("first", F.coalesce("component", "first").alias("of"), more, *PLACE)
    others = cells.withColumnsRenamed({c: f"to_{c}" for c in ("first", "of", "more")})
    # Positions of one cell are less than the radius apart, so linked cells have all theirs within three.
    apart = _near(cells, others, 3 * radius_m).where("of < to_of AND (more OR to_more)").select("first", "of", "to_first", "to_of")
    here, there = (spots.select(F.col("first").alias(end), F.struct(*PLACE).alias(p)) for end, p in (("first", "p"), ("to_first", "q")))
    found = keep(apart, "apart").join(here, "first").join(there, "to_first")
    found = found.where(_distance(F.col("p"), F.col("q")) <= radius_m).select("of", "to_of").distinct()
    found = keep(found, "found")
    return components if found.isEmpty() else connected_components(spark, components.union(found))


def building_clusters(
    spark: SparkSession, coords: DataFrame, address: DataFrame, radius_m: float = 100.0, min_buildings: int = 5
) -> DataFrame:
    """(address_code, cluster_id, is_core, cluster_size) of the buildings in a cluster.

    A building is a core of its cluster if it and those within ``radius_m`` are at least
    ``min_buildings``. Cores within that distance share a cluster, named after its smallest core; other
    buildings join the smallest cluster with a core that near.
    """
    folder = new_run_folder(spark, "clusters")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    finite = positions(coords, address).where(F.greatest(*(F.abs(c) for c in PLACE)) < float("inf"))
    own = Window.partitionBy("address_code")
    at = finite.withColumns({"main": F.row_number().over(own.orderBy(*PLACE)) == 1, "several": F.count("*").over(own) > 1})
    at = keep(_located(at, 0.7 * radius_m), "at")  # the diagonal is 0.99 times the radius
    cores = keep(_core_buildings(at, radius_m, min_buildings, keep), "cores")
    core_at = keep(at.join(cores, "address_code", "left_semi"), "core-at")

    # A cell is known by its first core.
    outer = [f(F.struct(*order)) for f in (F.min, F.max) for order in (PLACE, PLACE[::-1])]
    corners = F.array_distinct(F.array(*(F.struct(*(p[c].alias(c) for c in PLACE)) for p in outer)))
    spots = core_at.groupBy(*CELL, *PLACE).agg(F.min("address_code").alias("first"))
    cells = spots.groupBy(*CELL).agg(F.min("first").alias("first"), F.count("*").alias("n"), corners.alias("corners"))
    cells = keep(cells.select("*", *(F.col("corners")[0][c].alias(c) for c in PLACE)), "cells")
    firsts = cells.select(*CELL, "first")
    links = core_at.where("several").join(firsts, CELL).select("first", "address_code")
    components = _linked_cells(spark, spots.drop("first").join(firsts, CELL), cells, links, radius_m, keep)
    named = firsts.join(components, F.col("first") == F.col("node"), "left")
    named = keep(named.select(*CELL, F.coalesce("component", "first").alias("cluster_id")), "named")

    members = core_at.where("main").join(named, CELL).select("address_code", "cluster_id", F.lit(True).alias("is_core"))
    others = at.join(cores, "address_code", "left_anti").select("address_code", *PLACE)
    edge = _near(others, core_at.select(*CELL, *PLACE).distinct().join(named, CELL).drop(*CELL), radius_m)
    edge = edge.groupBy("address_code").agg(F.min("cluster_id").alias("cluster_id")).withColumn("is_core", F.lit(False))
    members = keep(members.unionByName(edge), "members")
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("address_code", "cluster_id", "is_core", "cluster_size")
