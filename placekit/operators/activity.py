"""Who edits where and when: editors who meet on a street, and towns with sudden bursts of edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekit.operators.changes import distinct_changes
from placekit.operators.ordered import carry_forward_max, range_blocks, with_neighbour
from placekit.sources.versioned import materialize, new_run_folder

HOUR = 3_600_000_000  # in microseconds


def street_sessions(changes: DataFrame, gap: timedelta) -> DataFrame:
    """(street_code, editor, start, end): each editor's sessions on each street; ``gap`` or more without edits ends one."""
    order = ("place", "changed_at", "change_id")
    edits = distinct_changes(changes.where("editor IS NOT NULL AND street_code IS NOT NULL"))
    edits = range_blocks(edits.select(F.struct("street_code", "editor").alias("place"), "changed_at", "change_id"), *order)
    edits = with_neighbour(edits, *order, "_prev", "prev")
    pause = F.unix_micros("changed_at") - F.unix_micros("_prev.ts")
    starts = F.col("_prev").isNull() | (pause >= round(gap.total_seconds() * 1_000_000))
    edits = carry_forward_max(edits, *order, F.when(starts, F.col("changed_at")), "start")
    return edits.groupBy("place", "start").agg(F.max("changed_at").alias("end")).select("place.*", "start", "end")


def _width(level: Column) -> Column:
    """Length of the time buckets of a level in microseconds: an hour, four, sixteen and so on."""
    return F.call_function("shiftleft", F.lit(HOUR), (2 * level).cast("int"))


def _in_buckets(sessions: DataFrame) -> DataFrame:
    """A row for each time bucket of its ``level`` that a session touches."""
    ends = [F.floor(F.unix_micros(end) / _width(F.col("level"))) for end in ("start", "end")]
    return sessions.select("street_code", "level", F.explode(F.sequence(*ends)).alias("bucket"), "editor", "start", "end")


def _below_longer_ones(sessions: DataFrame) -> DataFrame:
    """Sessions with each ``level`` above their ``own`` that a session on the same street has."""
    levels = sessions.where("own > 0").select("street_code", F.col("own").alias("level")).distinct()
    return sessions.join(levels, "street_code").where("own < level")


def _meetings(ones: DataFrame, others: DataFrame, editors: str) -> DataFrame:
    """Sessions a and b whose ``editors`` are as asked for and that share at least an instant, each pair once."""
    first = F.unix_micros(F.greatest("a.start", "b.start"))
    ends = [F.struct(f"{side}.editor", f"{side}.start") for side in "ab"]
    return ones.alias("a").join(others.alias("b"), ["street_code", "level", "bucket"]).where(editors).where(
        (F.col("a.start") <= F.col("b.end")) & (F.col("b.start") <= F.col("a.end"))
        & (F.floor(first / _width(F.col("level"))) == F.col("bucket"))  # in one of two common buckets
    ).select(
        "street_code", F.least(*ends).alias("one"), F.greatest(*ends).alias("two"),
        F.greatest("a.start", "b.start").alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"),
    )


def overlapping_edit_sessions(changes: DataFrame, gap: timedelta = timedelta(hours=4)) -> DataFrame:
    """Pairs of sessions of different editors on one street that share at least an instant.

    Time is divided into buckets of several widths. Of two sessions the longer one decides the width,
    such that it covers two buckets at most, and the shorter one is looked up there. So a session of
    months and one of a minute meet in one bucket, and most sessions that share one overlap. A session
    is looked up only at widths that longer ones on its own street have.
    """
    spark = changes.sparkSession
    sessions = materialize(spark, street_sessions(changes, gap), new_run_folder(spark, "sessions"))
    # 12 levels reach from an hour to centuries.
    length = F.unix_micros("end") - F.unix_micros("start")
    sessions = sessions.withColumn("own", sum(((length > HOUR << (2 * i)).cast("int") for i in range(12)), F.lit(0)))
    at_own = _in_buckets(sessions.withColumn("level", F.col("own")))
    shorter = _in_buckets(_below_longer_ones(sessions))
    pairs = _meetings(at_own, at_own, "a.editor < b.editor").unionByName(
        _meetings(at_own.where("level > 0"), shorter, "a.editor != b.editor")
    )
    return pairs.select(
        "street_code", F.col("one.editor").alias("editor_a"), F.col("one.start").alias("start_a"),
        F.col("two.editor").alias("editor_b"), F.col("two.start").alias("start_b"), "overlap_start", "overlap_end",
    )


def edit_bursts(changes: DataFrame, streets: DataFrame, threshold: int = 3) -> DataFrame:
    """When a town got far more edits than usual: (town_code, burst_start, peak_hour, peak_score, edits).

    Each hour adds its edits to the town's score and takes away an allowance of about twice the town's
    average; the score never falls below zero. A burst lasts as long as the score is above zero and is
    reported if it reaches ``threshold``. The score is a running sum less its lowest value so far, which
    windows compute over the hours with edits alone. A town has one row an hour, so the calendar
    bounds the rows of its window.
    """
    towns = streets.where("town_code IS NOT NULL").select("street_code", "town_code")
    hour = F.floor(F.unix_micros("changed_at") / HOUR)
    hours = distinct_changes(changes).join(towns, "street_code").groupBy("town_code", hour.alias("hour")).agg(F.count("*").alias("n"))
    first, n_hours = hours.agg(F.min("hour")).scalar(), hours.agg(F.max("hour") - F.min("hour") + 1).scalar()
    town = Window.partitionBy("town_code")
    so_far = town.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumns({"first": first, "hours": n_hours}).withColumns({
        "allowance": F.expr("2 * sum(n) OVER (PARTITION BY town_code) div hours + 1"), "total": F.sum("n").over(so_far),
    })
    # The sum just before an hour with edits is the lowest since the one before it.
    hours = hours.withColumn("before", F.expr("total - n - allowance * (hour - first)"))
    lowest = F.least(F.lit(0), F.min("before").over(so_far))
    hours = hours.withColumn("score", F.greatest(F.lit(0), F.expr("before + n - allowance") - lowest))
    last = town.orderBy("hour")
    # Whether the score fell to zero in the hours without edits since the last one with some.
    rest = F.lag("score").over(last) - F.col("allowance") * (F.col("hour") - F.lag("hour").over(last) - 1)
    starts = (F.col("score") > 0) & (F.coalesce(rest, F.lit(0)) <= 0)
    hours = hours.withColumn("start", F.when(starts, F.struct("hour", (F.col("total") - F.col("n")).alias("edits"))))
    hours = hours.withColumn("start", F.max("start").over(so_far)).where("score > 0")
    peak = F.max(F.struct("score", (-F.col("hour")).alias("earlier"), "total")).alias("peak")
    bursts = hours.groupBy("town_code", "start").agg(peak).where(F.col("peak.score") >= threshold)
    return bursts.select(
        "town_code", F.timestamp_micros(F.col("start.hour") * HOUR).alias("burst_start"),
        F.timestamp_micros(-F.col("peak.earlier") * HOUR).alias("peak_hour"), F.col("peak.score").alias("peak_score"),
        (F.col("peak.total") - F.col("start.edits")).alias("edits"),
    )
