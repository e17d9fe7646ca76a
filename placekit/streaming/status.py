"""Keeping the enrichment report current while addresses change.

The report is a sum over buildings, so an edit changes it by what its building counts for afterwards
less what it counted for before. Each batch of edits is reduced to such differences per district,
which are appended under the batch's name; the report is the sum of all differences. Of the tables
that describe all buildings a batch reads only the parts that hold buildings it edits. A batch that
is replayed after a stop computes the same again and writes only what is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.operators import changes, hierarchy, reports
from placekit.sources.registry import Registry
from placekit.sources.versioned import AppendOnlyTable, VersionedTable, materialize, new_run_folder

COUNTS = ("addresses", "geocoded", "with_postal")
#: Address codes in one part of a table of all buildings.
PART_CODES = 1 << 20


def _schema(*longs: str, **others: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, T.LongType()) for n in longs] + [T.StructField(n, t) for n, t in others.items()])


_DISTRICTS = _schema("street_code", *reports.LEVELS)
_GEOCODED = _schema("address_code", part=T.IntegerType())
_BUILDINGS = _schema("address_code", *reports.LEVELS, *COUNTS, part=T.IntegerType())
_EDITED = _schema("address_code", *reports.LEVELS, *COUNTS, "change_id", changed_at=T.TimestampType())


def _part() -> Column:
    return F.floor(F.col("address_code") / PART_CODES).cast("int").alias("part")


class LiveStatus:
    """The report of ``reg``'s addresses, kept with all it needs in tables below ``folder``."""

    def __init__(self, spark: SparkSession, reg: Registry, folder: str):
        self._spark, self._reg = spark, reg
        table = lambda name, schema: VersionedTable(spark, f"{folder}/{name}", schema)
        self._districts, self._geocoded = table("districts", _DISTRICTS), table("geocoded", _GEOCODED)
        self._buildings, self._edited = table("buildings", _BUILDINGS), table("edited", _EDITED)
        self._differences = AppendOnlyTable(spark, f"{folder}/differences", _schema(*reports.LEVELS, *COUNTS))

    def start(self) -> None:
        """Count all addresses as they are before the first edit; a second start changes nothing."""
        reg = self._reg
        if not self._districts.version_count():
            towns = hierarchy.strict_towns(reg).select("town_code", *reports.LEVELS)
            self._districts.write(reg.streets.join(towns, "town_code").select(*_DISTRICTS.names))
        if not self._geocoded.version_count():
            coded = reg.address_coords.select("address_code").distinct()
            self._write_parts(self._geocoded, coded)
        if not self._buildings.version_count():
            self._write_parts(self._buildings, self._counted(reg.address, self._geocoded.read()))
        self._differences.append(self._per_district([(1, self._buildings.read())]), "start")

    @staticmethod
    def _write_parts(table: VersionedTable, rows: DataFrame) -> None:
        if not rows.isEmpty():  # without rows there would be no file that tells the columns
            table.write(rows.select(*table.schema.names[:-1], _part()), partition_by=("part",))

    def _counted(self, address: DataFrame, geocoded: DataFrame) -> DataFrame:
        """What each address counts for, and where; those without a complete hierarchy are left out."""
        geocoded = geocoded.select("address_code", F.lit(1).alias("_geo"))
        return address.join(self._districts.read(), "street_code").join(geocoded, "address_code", "left").select(
            "address_code", *reports.LEVELS, F.lit(1).cast("long").alias("addresses"),
            F.coalesce("_geo", F.lit(0)).cast("long").alias("geocoded"), F.col("post_index").isNotNull().cast("long").alias("with_postal"),
        )

    @staticmethod
    def _per_district(signed: list[tuple[int, DataFrame]]) -> DataFrame:
        rows = [df.select(*reports.LEVELS, *((sign * F.col(c)).alias(c) for c in COUNTS)) for sign, df in signed]
        summed = reduce(DataFrame.unionByName, rows).groupBy(*reports.LEVELS).agg(*(F.sum(c).alias(c) for c in COUNTS))
        return summed.where(" OR ".join(f"{c} != 0" for c in COUNTS))

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Take one batch of edits into the report; edits older than a building's latest change nothing."""
        before = self._edited.read(exclude_tag=batch_id)
        latest = changes.latest_edits(changes.applicable_edits(batch))
        stamp = F.struct("changed_at", "change_id")
        newer = latest.join(before.select("address_code", stamp.alias("_prior")), "address_code", "left")
        newer = newer.where(F.col("_prior").isNull() | (stamp > F.col("_prior")))
        newer = materialize(self._spark, newer.withColumn("part", _part()), new_run_folder(self._spark, "newer-edits"))
        parts = [r.part for r in newer.select("part").distinct().collect()]  # one for each million of codes
        now = self._counted(newer.where("op != 'D'"), self._geocoded.read().where(F.col("part").isin(parts)))
        now = materialize(self._spark, now, new_run_folder(self._spark, "counted-edits"))
        first = newer.where("_prior IS NULL").select("address_code")
        as_found = self._buildings.read().where(F.col("part").isin(parts)).join(first, "address_code", "left_semi")
        replaced = before.join(newer.select("address_code"), "address_code", "left_semi")
        # The differences come first: without them, the edits would not be seen as new again.
        self._differences.append(self._per_district([(1, now), (-1, as_found), (-1, replaced)]), batch_id)
        if batch_id not in self._edited.committed_tags():
            edited = newer.select("address_code", "change_id", "changed_at").join(now, "address_code", "left")
            self._edited.write_changes(edited.fillna(0, COUNTS).select(*_EDITED.names), batch_id)

    def report(self) -> DataFrame:
        """The report as of the last batch, as ``reports.district_enrichment_status`` gives it."""
        current = self._per_district([(1, self._differences.read())])
        return reports.with_subtotals(current.where("addresses > 0"))


def run(status: LiveStatus, stream: DataFrame, checkpoint: str) -> None:
    """Take in all edits that have arrived since the last run and stop."""
    status.start()
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: status.merge(batch, f"b{epoch:09d}"))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
