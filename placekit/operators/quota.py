"""Planning provider calls within a daily quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placekit.sources.versioned import materialize, new_run_folder


def quota_plan(spark: SparkSession, pending: DataFrame, backlog: DataFrame, quota: int = 500) -> DataFrame:
    """One row per distinct (step, query) with its place in line and the day's batch it falls into.

    ``pending`` has step, address_code and query; ``backlog`` tells since when an address waits for
    a step. Calls that have waited longest come first, those of unknown age last; then geocoding
    before postal codes, then the smallest address. Rows are numbered within range partitions, and
    only the partitions' sizes are summed in one place.
    """
    if quota < 1:
        raise ValueError(f"quota must be at least 1: {quota}")
    since = backlog.groupBy("step", "address_code").agg(F.min("pending_since").alias("since"))
    calls = (
        pending.join(since, ["step", "address_code"], "left")
        .groupBy("step", "query")
        .agg(F.min("since").alias("pending_since"), F.min("address_code").alias("_address"))
    )
    order = [F.col("pending_since").asc_nulls_last(), F.col("step"), F.col("_address")]
    placed = calls.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(spark, placed, new_run_folder(spark, "quota_plan"))
    # The id holds the partition's number above its lowest 33 bits and the row's place below.
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part).agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_at") - F.shiftleft("_part", 33) + 1
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")  # one row per partition
        .select("step", "query", "pending_since", position.alias("position"))
        .withColumn("batch", F.floor((F.col("position") - 1) / quota) + 1)
    )
