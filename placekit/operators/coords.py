"""Quality of the stored coordinates: repeats, conflicts, outliers, near duplicates, coverage.

The coordinate table is append-only and may hold exact repeats (replayed inserts), a second
position for one building, and rows of buildings that no longer exist. Most checks start from
the *positions*: distinct (address_code, longitude, latitude) rows of existing buildings with
finite coordinates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_M, haversine, is_finite
from placekit.operators.joins import broadcast_if_small
from placekit.operators.ordered import lower_medians


def finite_positions(coords: DataFrame) -> DataFrame:
    """Distinct finite positions, of buildings gone since included."""
    return (
        coords.where(is_finite(F.col("longitude")) & is_finite(F.col("latitude")))
        .select("address_code", "longitude", "latitude")
        .distinct()
    )


def positions(coords: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct finite positions of buildings that exist."""
    return finite_positions(coords).join(address.select("address_code"), "address_code", "left_semi")


def compact_coordinates(coords: DataFrame, address: DataFrame) -> DataFrame:
    """Distinct coordinate rows of existing buildings (a building may keep two positions)."""
    return (
        coords.select("address_code", "longitude", "latitude")
        .distinct()
        .join(address.select("address_code"), "address_code", "left_semi")
    )


def coords_conflicts(coords: DataFrame, block_size: int = 256) -> DataFrame:
    """Buildings with two or more distinct stored positions, and how far apart they lie.

    The greatest distance is found blockwise, so no building's positions are gathered into one
    task: a building's distinct positions are hashed into ``ceil(n / block_size)`` blocks, every
    position is sent to each pair of blocks it takes part in, and each block pair evaluates its
    (at most about ``2 * block_size``) positions with JVM higher-order functions, keeping only
    the maximum. A building with two or three positions, the usual case, is one block pair.
    A position with an unknown coordinate counts but has no distance to others; the distance is
    NULL where fewer than two positions are known.
    """
    distinct = coords.select("address_code", "longitude", "latitude").distinct()
    multi = (
        distinct.groupBy("address_code")
        .agg(F.count("*").alias("positions"))
        .where(F.col("positions") >= 2)
        .withColumn("_blocks", F.ceil(F.col("positions") / F.lit(block_size)).cast("int"))
    )
    pts = distinct.join(multi, "address_code").withColumn(
        "_block", F.pmod(F.xxhash64("longitude", "latitude"), F.col("_blocks")).cast("int")
    )
    paired = pts.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "address_code",
        "positions",
        F.least("_block", "_other").alias("_lo"),
        F.greatest("_block", "_other").alias("_hi"),
        F.struct("longitude", "latitude").alias("p"),
    )
    groups = paired.groupBy("address_code", "positions", "_lo", "_hi").agg(
        F.collect_list("p").alias("pts")
    )

    def dist(p: Column, q: Column) -> Column:
        apart = haversine(p["longitude"], p["latitude"], q["longitude"], q["latitude"], EARTH_RADIUS_M)
        return F.when(~p.eqNullSafe(q), apart)

    spread = F.array_max(
        F.transform("pts", lambda p: F.array_max(F.transform("pts", lambda q: dist(p, q))))
    )
    return groups.groupBy("address_code", "positions").agg(F.max(spread).alias("spread_m"))


def town_positions(coords: DataFrame, address: DataFrame, streets: DataFrame, towns: DataFrame) -> DataFrame:
    """Positions with the town of their building's street (street and town must exist)."""
    a = address.select("address_code", "street_code")
    s = streets.select("street_code", "town_code").join(
        towns.select("town_code"), "town_code", "left_semi"
    )
    return finite_positions(coords).join(a, "address_code").join(s, "street_code")


def town_centers(spark: SparkSession, p: DataFrame) -> DataFrame:
    """(town_code, center_longitude, center_latitude): per town, the lower medians of its
    positions' longitudes and latitudes. Both axes are stacked into one selection, so the
    positions are range partitioned and materialized once."""
    axis = "_axis"
    stacked = p.select(
        F.struct("town_code", F.lit(0).alias(axis)).alias("_g"), F.col("longitude").alias("_v")
    ).unionByName(
        p.select(F.struct("town_code", F.lit(1).alias(axis)).alias("_g"), F.col("latitude").alias("_v"))
    )
    med = lower_medians(spark, stacked, "_g", "_v", "_m")
    return med.groupBy(F.col("_g.town_code").alias("town_code")).agg(
        F.max(F.when(F.col(f"_g.{axis}") == 0, F.col("_m"))).alias("center_longitude"),
        F.max(F.when(F.col(f"_g.{axis}") == 1, F.col("_m"))).alias("center_latitude"),
    )


def coordinate_outliers(
    coords: DataFrame,
    address: DataFrame,
    streets: DataFrame,
    towns: DataFrame,
    max_km: float = 50.0,
) -> DataFrame:
    """Positions farther than ``max_km`` from their town's center.

    The center is the lower median of the town's longitudes and, separately, latitudes,
    found by a distributed selection (:func:`placekit.operators.ordered.lower_medians`), so a
    town with a large share of all buildings is never gathered into one task.
    """
    spark = coords.sparkSession
    p = town_positions(coords, address, streets, towns)
    centers = town_centers(spark, p)
    d = haversine(
        F.col("longitude"), F.col("latitude"),
        F.col("center_longitude"), F.col("center_latitude"),
        EARTH_RADIUS_KM,
    )
    return (
        p.join(centers, "town_code")
        .withColumn("distance_km", d)
        .where(F.col("distance_km") > F.lit(max_km))
        .select(
            "address_code", "town_code", "longitude", "latitude",
            "center_longitude", "center_latitude", "distance_km",
        )
    )


def geo_grid_density(coords: DataFrame, address: DataFrame) -> DataFrame:
    """Buildings and positions per 0.01-degree cell."""
    p = positions(coords, address)
    return (
        p.groupBy(
            F.floor(F.col("longitude") * 100.0).cast("bigint").alias("cell_x"),
            F.floor(F.col("latitude") * 100.0).cast("bigint").alias("cell_y"),
        )
        .agg(F.countDistinct("address_code").alias("buildings"), F.count("*").alias("positions"))
    )


def estimate_missing_coordinates(coords: DataFrame, address: DataFrame) -> DataFrame:
    """A position for buildings without any coordinate row: the mean of the own positions of
    the geocoded buildings on the same street.

    Everything is a per-street aggregate (sums and counts), so a very long street is combined
    map-side and never gathered into one task.
    """
    own = finite_positions(coords).groupBy("address_code").agg(
        F.avg("longitude").alias("lon"), F.avg("latitude").alias("lat")
    )
    streets = (
        own.join(address.select("address_code", "street_code"), "address_code")
        .where(F.col("street_code").isNotNull())
        .groupBy("street_code")
        .agg(
            F.avg("lon").alias("longitude"),
            F.avg("lat").alias("latitude"),
            F.count("*").alias("neighbours"),
        )
    )
    targets = address.where(F.col("street_code").isNotNull()).select(
        "address_code", "street_code"
    ).join(coords.select("address_code"), "address_code", "left_anti")
    return targets.join(streets, "street_code").select(
        "address_code", "street_code", "longitude", "latitude", "neighbours"
    )


def _cell_geometry(max_m: float) -> tuple[float, float]:
    """Latitude band height in degrees (a little over ``max_m``) and sin(max_m / 2R)."""
    band = math.degrees(max_m / EARTH_RADIUS_M) * 1.01
    return band, math.sin(max_m / (2 * EARTH_RADIUS_M))


def _cells_in_band(band_col: Column, band_deg: float, half_chord: float) -> Column:
    """Number of longitude cells in a latitude band, chosen so that two points within
    ``max_m`` whose latitudes lie in the band or its two neighbours are at most one cell apart
    in longitude: |dlon| <= 2 asin(sin(max_m / 2R) / cos(lat_max))."""
    lo = band_col - 1
    lat_edge = F.greatest(
        F.abs(lo * F.lit(band_deg) - 90.0), F.abs((band_col + 2) * F.lit(band_deg) - 90.0)
    )
    cos_min = F.cos(F.radians(F.least(F.lit(90.0), lat_edge)))
    ratio = F.lit(half_chord) / cos_min
    width = F.when(ratio >= 1.0, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)) * 1.01)
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) / width).cast("bigint"))


def nearby_duplicate_buildings(
    coords: DataFrame, address: DataFrame, max_m: float = 10.0, block_size: int = 1000
) -> DataFrame:
    """Pairs of different buildings with positions at most ``max_m`` metres apart.

    A grid join: latitude bands slightly taller than ``max_m`` and, per band, longitude cells
    wide enough for that band's latitudes (cells wrap at the antimeridian). Each position is
    stored in its own cell and probes the up to nine cells around it, so the equi-join on the
    cell only pairs positions that can be close; the exact haversine test then decides.

    A cell with more than ``block_size`` positions (say, a geocoder's fallback point) is split into
    hashed blocks that its probes all visit, so that many tasks share its pairs.
    """
    band_deg, half_chord = _cell_geometry(max_m)
    shifts = (-1, 0, 1)
    band = F.floor((F.col("latitude") + 90.0) / band_deg).cast("bigint")
    p = positions(coords, address).withColumn("band", band)
    # Cell counts and cells of the row's band and its two neighbours, computed once per row.
    p = p.select(
        "*", *[_cells_in_band(F.col("band") + db, band_deg, half_chord).alias(f"_n{i}") for i, db in enumerate(shifts)]
    )
    p = p.select(
        "*",
        *[
            F.pmod(F.floor((F.col("longitude") + 180.0) * F.col(f"_n{i}") / 360.0).cast("bigint"), F.col(f"_n{i}")).alias(f"_c{i}")
            for i in range(len(shifts))
        ],
    )
    home = p.select(
        F.col("address_code").alias("address_b"),
        F.col("longitude").alias("lon_b"),
        F.col("latitude").alias("lat_b"),
        "band",
        F.col("_c1").alias("cell"),
    )
    probes = F.array_distinct(
        F.array(
            *[
                F.struct(
                    (F.col("band") + db).alias("band"),
                    F.pmod(F.col(f"_c{i}") + dc, F.col(f"_n{i}")).alias("cell"),
                )
                for i, db in enumerate(shifts)
                for dc in shifts
            ]
        )
    )
    probe = p.select(
        F.col("address_code").alias("address_a"),
        F.col("longitude").alias("lon_a"),
        F.col("latitude").alias("lat_a"),
        F.explode(probes).alias("k"),
    ).select("address_a", "lon_a", "lat_a", "k.band", "k.cell")
    crowded = broadcast_if_small(
        home.groupBy("band", "cell")
        .agg(F.ceil(F.count("*") / F.lit(block_size)).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    blocks = F.coalesce("blocks", F.lit(1))
    home = home.join(crowded, ["band", "cell"], "left").withColumn(
        "block", F.pmod(F.xxhash64("address_b", "lon_b", "lat_b"), blocks).cast("int")
    )
    probe = probe.join(crowded, ["band", "cell"], "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    d = haversine(F.col("lon_a"), F.col("lat_a"), F.col("lon_b"), F.col("lat_b"), EARTH_RADIUS_M)
    return (
        probe.drop("blocks").join(home.drop("blocks"), ["band", "cell", "block"])
        .where(F.col("address_a") < F.col("address_b"))
        .withColumn("distance_m", d)
        .where(F.col("distance_m") <= F.lit(max_m))
        .groupBy("address_a", "address_b")
        .agg(F.min("distance_m").alias("distance_m"))
    )
