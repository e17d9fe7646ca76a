"""Coordinates laid out so that a small part of the map is read from a few files.

Rows are sorted along a curve that keeps neighbours on the map close together, so each file covers a
compact area. A list of the files with their extents then tells which of them a window needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.functions.geo import is_finite
from placekit.sources.schemas import ADDRESS_COORDS


def _spread(value: Column) -> Column:
    """The 16 bits of a number with a gap before each, so that two numbers can be interleaved."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def _on_curve() -> Column:
    """A position's place on the curve; NULL without a position."""
    cells = [
        F.greatest(F.lit(0), F.least(F.lit(65535), F.floor((F.col(axis) + half) / (2 * half) * 65536))).cast("long")
        for axis, half in (("longitude", 180), ("latitude", 90))
    ]
    place = _spread(cells[0]).bitwiseOR(F.shiftleft(_spread(cells[1]), 1))
    return F.when(is_finite(F.col("longitude")) & is_finite(F.col("latitude")), place)


class MapLayout:
    """All rows of a coordinate table below ``folder``, and the extents of the files that hold them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._rows, self._extents = spark, f"{folder}/rows", f"{folder}/extents"

    def write(self, coords: DataFrame, rows_per_file: int = 1_000_000) -> None:
        """Lay out every row as often as ``coords`` holds it, rows without a position included."""
        files = max(1, -(-coords.count() // rows_per_file))
        order = ["_place", "longitude", "latitude", "address_code"]
        placed = coords.withColumn("_place", _on_curve()).repartitionByRange(files, *order)
        placed.sortWithinPartitions(*order).drop("_place").write.parquet(self._rows)
        rows = self._spark.read.schema(ADDRESS_COORDS).parquet(self._rows)
        rows = rows.where(is_finite(F.col("longitude")) & is_finite(F.col("latitude")))
        extents = [f(axis).alias(f"{f.__name__}_{axis}") for axis in ("longitude", "latitude") for f in (F.min, F.max)]
        rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(*extents).write.parquet(self._extents)

    def files(self, west: float, south: float, east: float, north: float) -> list[str]:
        """The files whose extent overlaps a window."""
        starts, ends = F.col("min_longitude") <= east, F.col("max_longitude") >= west
        found = self._spark.read.parquet(self._extents).where((F.col("min_latitude") <= north) & (F.col("max_latitude") >= south))
        return [r.file for r in found.where(starts & ends if west <= east else starts | ends).select("file").collect()]

    def window(self, west: float, south: float, east: float, north: float) -> DataFrame:
        """The rows within a window, bounds included; one with ``west`` above ``east`` crosses the 180th meridian."""
        files = self.files(west, south, east, north)
        if not files:
            return self._spark.createDataFrame([], ADDRESS_COORDS)
        rows = self._spark.read.schema(ADDRESS_COORDS).parquet(*files)
        # NaN is above every number: only an upper bound keeps it out.
        starts, ends = F.col("longitude") >= west, F.col("longitude") <= east
        around = starts & ends if west <= east else (starts | ends) & ~F.isnan("longitude")
        return rows.where(around & F.col("latitude").between(south, north))
