"""Nearest neighbours on the globe, for every building at once.

Positions are taken as points on a unit sphere, where neither the 180th meridian nor a pole is a
border and the straight distance orders points like the great-circle distance. Both sides are
grouped into nested cubes. From the largest cubes down, each cube of searching buildings keeps the
cubes of found ones that may hold one of its nearest: those no farther away than the farthest
corner within which enough buildings are known to lie. A search over an empty region or next to a
dense town therefore looks at few cubes, whatever the distance. Small cubes are then compared
building by building.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placekit.functions.geo import EARTH_RADIUS_M, haversine
from placekit.functions.names import is_valid_postal_code
from placekit.operators.coords import positions
from placekit.sources.versioned import materialize, new_run_folder

#: Each level has cubes of a quarter of the width; the last ones are 12 metres wide.
LEVELS = 10
AXES = ("x", "y", "z")
#: Pairs of cubes with at most this many pairs of positions are not divided further.
COMPARED_AT_ONCE = 256
#: Rounding of positions on the unit sphere, far below a millimetre.
ROUNDING = 1e-13


def on_globe(coords: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct positions of existing buildings within the valid degrees."""
    return positions(coords, address).where("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")


def _cube(level: int) -> Column:
    """The number of the cube of ``level`` that holds a position; level 0 has a single one."""
    places = [F.shiftright(F.least(F.floor((F.col(a) + 1) / 2 * (1 << 20)), F.lit((1 << 20) - 1)), 2 * (LEVELS - level)) for a in AXES]
    return F.shiftleft(places[0], 40) + F.shiftleft(places[1], 20) + places[2]


def _on_sphere(points: DataFrame) -> DataFrame:
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cubes(points: DataFrame, level: int, name: str) -> DataFrame:
    """Cubes of one level with the extent of their positions, how many there are and their weight."""
    edges = [f(a).alias(f"{name}_{f.__name__}_{a}") for a in AXES for f in (F.min, F.max)]
    return points.groupBy(_cube(level - 1).alias(f"{name}_parent"), _cube(level).alias(f"{name}_cube")).agg(
        *edges, F.count("*").alias(f"{name}_n"), F.sum("weight").alias(f"{name}_weight")
    )


def _between(farthest: bool) -> Column:
    """Square of the least or greatest straight distance between two cubes' positions."""
    total = F.lit(0.0)
    for a in AXES:
        ahead, behind = F.col(f"b_min_{a}") - F.col(f"a_max_{a}"), F.col(f"a_min_{a}") - F.col(f"b_max_{a}")
        apart = F.greatest(-ahead, -behind) if farthest else F.greatest(ahead, behind, F.lit(0.0))
        total = total + apart * apart
    return total


def _from_cube(level: int) -> Column:
    """Square of the straight distance from a position to the cube ``a`` of ``level``."""
    width, total = 2.0 / (1 << 2 * level), F.lit(0.0)
    for shift, axis in zip((40, 20, 0), AXES):
        low = F.shiftright("a", shift).bitwiseAND((1 << 20) - 1) * width - 1
        apart = F.greatest(low - F.col(axis), F.col(axis) - low - width, F.lit(0.0))
        total = total + apart * apart
    return total


def _on_ground(reach: str) -> Column:
    """Metres along the ground between positions whose straight distance has the square ``reach``."""
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(F.col(reach) + ROUNDING) / 2, F.lit(1.0)))


def _ranked(pairs: DataFrame, seeker: list[str], k: int) -> DataFrame:
    """The ``k`` first of each seeker's ``pairs``, nearest first, and their rank."""
    # Equal distances may differ in their last bits, as those to points that share a pole.
    nearest_first = Window.partitionBy(*seeker).orderBy(F.round("distance_m", 6), "neighbour_code")
    return pairs.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)


def _first(pairs: DataFrame, seeker: list[str], k: int) -> DataFrame:
    """The ``k`` nearest neighbours of each seeker among ``pairs``, by the smallest distance of any of their positions."""
    closest = pairs.groupBy(*seeker, "neighbour_code").agg(F.min("distance_m").alias("distance_m"))
    return _ranked(closest, seeker, k)


def _near_cubes(spark: SparkSession, seekers: DataFrame, found: DataFrame, k: int) -> list[tuple[int, DataFrame]]:
    """(level, pairs of cubes a and b) that together hold all of the ``k`` nearest, none of them farther than ``reach``."""
    folder, out = new_run_folder(spark, "near-cubes"), []
    pairs = spark.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(13.0).alias("reach"))
    for level in range(1, LEVELS + 1):
        both = pairs.join(_cubes(seekers, level, "a"), F.col("a") == F.col("a_parent"))
        both = both.join(_cubes(found, level, "b"), F.col("b") == F.col("b_parent")).select(
            "a_cube", "b_cube", "reach", "b_weight", (F.col("a_n") * F.col("b_n")).alias("n"),
            _between(False).alias("least"), _between(True).alias("most"),
        ).where(F.col("least") <= F.col("reach") + ROUNDING)
        ascending = Window.partitionBy("a_cube").orderBy("most", "b_cube").rowsBetween(Window.unboundedPreceding, 0)
        both = both.withColumn("enough", F.when(F.sum("b_weight").over(ascending) >= k, F.col("most")))
        reach = F.least("reach", F.min("enough").over(Window.partitionBy("a_cube")))
        both = both.withColumn("reach", reach).where(F.col("least") <= F.col("reach") + ROUNDING)
        whole = (F.col("n") <= COMPARED_AT_ONCE) | F.lit(level == LEVELS)
        both = materialize(
            spark, both.select(F.col("a_cube").alias("a"), F.col("b_cube").alias("b"), "reach", whole.alias("whole")), f"{folder}/{level}"
        )
        out.append((level, both.where("whole").drop("whole")))
        pairs = both.where("NOT whole").drop("whole")
        if pairs.isEmpty():
            break
    return out


def nearest(spark: SparkSession, seekers: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """(address_code, rank, neighbour_code, distance_m): the ``k`` buildings of ``found`` nearest to each of ``seekers``.

    Both hold (address_code, longitude, latitude), several rows for a building with several
    positions, of which the closest counts. Ties go to the smaller code.
    """
    place = ["longitude", "latitude"]
    seekers = seekers.select("address_code", *place)
    # Of the buildings at one position only the k first can be among the k nearest of anyone.
    first = Window.partitionBy(*place).orderBy("address_code")
    found = found.select("address_code", *place).withColumn("at", F.row_number().over(first)).where(F.col("at") <= k)
    # A building counts at its first position only, so that weights add up to buildings.
    nth = F.row_number().over(Window.partitionBy("address_code").orderBy(*place))
    found = found.withColumn("nth", nth).groupBy(*place, "nth").agg(
        F.count_if(F.col("nth") == 1).alias("weight"), F.collect_list("address_code").alias("codes")
    )
    folder = new_run_folder(spark, "nearest")
    found = materialize(spark, _on_sphere(found), f"{folder}/found")
    spots = materialize(spark, _on_sphere(seekers.select(*place).distinct().withColumn("weight", F.lit(0))), f"{folder}/spots")
    distance = haversine(F.col("lon"), F.col("lat"), F.col("longitude"), F.col("latitude"), EARTH_RADIUS_M)
    candidates = []
    for level, pairs in _near_cubes(spark, spots, found, k):
        ours = spots.select(_cube(level).alias("a"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
        theirs = found.select(_cube(level).alias("b"), *place, "nth", "codes", *AXES)
        # Each cube of seekers gets what is near it, and sends on only the nearest of each seeker.
        around = pairs.join(theirs, "b").where(_from_cube(level) <= F.col("reach") + ROUNDING)
        around = around.select("a", _on_ground("reach").alias("within"), *place, "nth", "codes")
        compared = around.join(ours, "a").withColumn("distance_m", distance).where("distance_m <= within")
        compared = compared.select("a", "lon", "lat", "nth", "distance_m", F.explode("codes").alias("neighbour_code"))
        # A building has one n-th position, so the k first of these are k buildings and need no grouping.
        candidates.append(_ranked(compared, ["a", "lon", "lat", "nth"], k).drop("a", "nth", "rank"))
    closest = _first(reduce(DataFrame.unionByName, candidates), ["lon", "lat"], k)
    closest = closest.select(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), "distance_m", "neighbour_code")
    return _first(seekers.join(closest, place), ["address_code"], k).select("address_code", "rank", "neighbour_code", "distance_m")


def nearest_geocoded_buildings(coords: DataFrame, address: DataFrame, k: int = 5) -> DataFrame:
    """For every geocoded building without a postal code, the ``k`` nearest ones that have a valid one."""
    spark = coords.sparkSession
    points = on_globe(coords, address).join(address.select("address_code", "post_index"), "address_code")
    known = address.where(is_valid_postal_code(F.col("post_index"))).select(F.col("address_code").alias("neighbour_code"), "post_index")
    found = nearest(
        spark, points.where("post_index IS NULL"), points.where(is_valid_postal_code(F.col("post_index"))), k
    )
    return found.join(known, "neighbour_code").select("address_code", "rank", "neighbour_code", "distance_m", "post_index")
