"""The address edit feed: deduplication, validation, merging and history.

Edits carry the whole new row of a building. Replays are exact copies of an edit (same
``change_id``). An edit is valid when its operation, upper-cased, is I, U or D. It can be applied
when it also names a street or deletes the building; the latest such edit of a building by
``(changed_at, change_id)`` decides its state, whatever the arrival order.

"Latest per building" is a hash aggregation of ``max(struct(changed_at, change_id, ...))``:
partial aggregation collapses a heavily edited building on the map side, where a window would
sort all of its edits in one task. Replays need no separate pass there, since copies of an edit
cannot change a maximum.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekit.functions.names import utc_day, utc_hour_start
from placekit.operators.ordered import carry_forward_max, range_blocks, with_neighbour
from placekit.sources.versioned import materialize, new_run_folder

VALID_OPS = ("I", "U", "D")
ATTRIBUTES = ("street_code", "house", "house_postfix", "post_index")
LATE_AFTER_MICROS = 86_400_000_000
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def op_upper() -> Column:
    return F.upper(F.col("op"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies of an edit are identical, any copy is kept)."""
    return changes.dropDuplicates(["change_id"])


def valid_edits(changes: DataFrame) -> DataFrame:
    """Edits whose upper-cased op is I, U or D, with ``op`` upper-cased (copies kept)."""
    return changes.withColumn("op", op_upper()).where(F.col("op").isin(*VALID_OPS))


def applicable_edits(changes: DataFrame) -> DataFrame:
    """Valid edits that can be applied: an insert or update without a street is set aside."""
    return valid_edits(changes).where((F.col("op") == "D") | F.col("street_code").isNotNull())


def _micros_between(start: str, end: str) -> Column:
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def latest_edits(edits: DataFrame) -> DataFrame:
    """The latest of ``edits`` per address_code: (address_code, changed_at, change_id, op,
    street_code, house, house_postfix, post_index)."""
    top = F.max(F.struct("changed_at", "change_id", "op", *ATTRIBUTES)).alias("e")
    return edits.groupBy("address_code").agg(top).select("address_code", "e.*")


def merge_latest(address: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply one latest edit per address: I/U replace the whole row, D removes it."""
    edit = latest.select(
        "address_code",
        F.col("op").alias("_op"),
        *[F.col(a).alias(f"_new_{a}") for a in ATTRIBUTES],
    )
    joined = address.join(edit, "address_code", "full_outer")
    has_edit = F.col("_op").isNotNull()
    return joined.where(~has_edit | (F.col("_op") != "D")).select(
        "address_code",
        *[
            F.when(has_edit, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
            for a in ATTRIBUTES
        ],
    )


def apply_address_changes(address: DataFrame, changes: DataFrame) -> DataFrame:
    """The address table with the feed merged in: latest edit wins, deletes remove."""
    return merge_latest(address, latest_edits(applicable_edits(changes)))


def version_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns one version of the address table into another: inserts, updates and deletes.

    Values are compared exactly (NULL equals NULL, but not ''), so equal versions give no row.
    ``changed_columns`` is empty for inserts and deletes.
    """
    old = before.select("address_code", F.struct(*ATTRIBUTES).alias("old"))
    new = after.select("address_code", F.struct(*ATTRIBUTES).alias("new"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in ATTRIBUTES])
    )
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (
        old.join(new, "address_code", "full_outer")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("change", change)
        .select(
            "address_code",
            "change",
            *[F.col(f"new.{c}").alias(c) for c in ATTRIBUTES],
            F.when(F.col("change") == "update", differing)
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_columns"),
        )
    )


def address_as_of(changes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The state of every edited address at edit time ``as_of`` (deleted ones absent)."""
    latest = latest_edits(applicable_edits(changes.where(F.col("changed_at") <= F.lit(as_of))))
    return latest.where(F.col("op") != "D").select("address_code", *ATTRIBUTES)


def change_feed_quarantine(changes: DataFrame) -> DataFrame:
    """Edits that cannot be applied as they are, with the first failing check."""
    op = op_upper()
    reason = (
        F.when(~op.isin(*VALID_OPS), "unknown_op")
        .when(op.isin("I", "U") & F.col("street_code").isNull(), "missing_street")
        .when(_micros_between("changed_at", "received_at") > LATE_AFTER_MICROS, "late")
    )
    # The checks read one row, and copies of an edit are identical, so rows are checked before
    # deduplication: only failing rows reach the shuffle on change_id.
    return distinct_changes(
        changes.select("change_id", "address_code", "op", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
    )


def late_change_report(changes: DataFrame) -> DataFrame:
    """Edits received more than a day after they were made, by their earliest arrival."""
    firsts = changes.groupBy("change_id").agg(
        F.first("address_code").alias("address_code"),
        F.first("changed_at").alias("changed_at"),
        F.min("received_at").alias("received_at"),
    )
    delay = _micros_between("changed_at", "received_at")
    return firsts.where(delay > LATE_AFTER_MICROS).select(
        "change_id",
        "address_code",
        "changed_at",
        "received_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def address_history(changes: DataFrame) -> DataFrame:
    """One version per applicable edit, valid from its edit time until the next edit's."""
    v = distinct_changes(applicable_edits(changes))
    v = with_neighbour(v, "address_code", "changed_at", "change_id", "_next", "next")
    deleted = F.col("op") == "D"
    return v.select(
        "address_code",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("_next.ts").alias("valid_to"),
        deleted.alias("is_deleted"),
        *[F.when(~deleted, F.col(a)).alias(a) for a in ATTRIBUTES],
    )


def stale_coordinates(coords: DataFrame, address: DataFrame, changes: DataFrame) -> DataFrame:
    """Geocoded addresses with I/U edits whose location fields differ from the stored row."""
    edits = distinct_changes(valid_edits(changes)).where(F.col("op").isin("I", "U"))
    current = address.select(
        "address_code", *[F.col(a).alias(f"_cur_{a}") for a in ("street_code", "house", "house_postfix")]
    ).join(coords.select("address_code"), "address_code", "left_semi")
    differs = None
    for a in ("street_code", "house", "house_postfix"):
        d = ~F.col(a).eqNullSafe(F.col(f"_cur_{a}"))
        differs = d if differs is None else differs | d
    return (
        edits.join(current, "address_code")
        .where(differs)
        .groupBy("address_code")
        .agg(F.count("*").alias("edits"), F.max("changed_at").alias("last_changed_at"))
    )


def daily_edits_per_editor(changes: DataFrame) -> DataFrame:
    return (
        distinct_changes(changes)
        .groupBy("editor", utc_day(F.col("changed_at")).alias("day"))
        .agg(F.count("*").alias("edits"), F.countDistinct("address_code").alias("addresses"))
    )


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    return (
        distinct_changes(changes)
        .groupBy(utc_hour_start(F.col("changed_at")).alias("window_start"), op_upper().alias("op"))
        .agg(F.count("*").alias("edits"))
    )


def sliding_hourly_edits(changes: DataFrame) -> DataFrame:
    return (
        distinct_changes(changes)
        .groupBy(F.window("changed_at", "1 hour", "15 minutes").alias("w"))
        .agg(F.count("*").alias("edits"), F.countDistinct("address_code").alias("addresses"))
        .select(F.col("w.start").alias("window_start"), "edits", "addresses")
    )


def approx_addresses_edited_per_day(changes: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct edited addresses per UTC day (about 0.8% error)."""
    return changes.groupBy(utc_day(F.col("changed_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address_code", lg_k)).alias("addresses_estimate")
    )


def approx_edit_delay_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per arrival day (GK sketches)."""
    delay = (_micros_between("changed_at", "received_at") / F.lit(1_000_000)).cast("bigint")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_changes(changes)
        .groupBy(utc_day(F.col("received_at")).alias("day"))
        .agg(F.count("*").alias("edits"), q.alias("q"))
        .select("day", "edits", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_edited_streets(changes: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """The k most edited streets among those holding at least ``min_share`` of all edits.

    Counts per street come from a partially aggregated group-by, which is exact and needs no
    sketch: its state is one counter per street. The total is a scalar subquery, so nothing is
    collected to the driver and no join is needed.
    """
    counts = (
        distinct_changes(changes.where(F.col("street_code").isNotNull()))
        .groupBy("street_code")
        .agg(F.count("*").alias("est_edits"))
    )
    total = counts.agg(F.sum("est_edits")).scalar()
    heavy = counts.where(F.col("est_edits") >= total * F.lit(min_share))
    return heavy.orderBy(F.desc("est_edits"), "street_code").limit(k)


def first_seen_buildings(changes: DataFrame, address: DataFrame) -> DataFrame:
    """Buildings known only from the feed: first and last edit, count, last op."""
    v = distinct_changes(valid_edits(changes)).join(
        address.select("address_code"), "address_code", "left_anti"
    )
    agg = v.groupBy("address_code").agg(
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.count("*").alias("edits"),
        F.max(F.struct("changed_at", "change_id", "op")).alias("last"),
    )
    return agg.select(
        "address_code",
        "first_changed_at",
        "last_changed_at",
        "edits",
        F.col("last.op").alias("last_op"),
        (F.col("last.op") != "D").alias("still_exists"),
    )


def deleted_buildings(changes: DataFrame) -> DataFrame:
    return latest_edits(valid_edits(changes)).where(F.col("op") == "D").select("address_code")


def delete_cascade_targets(
    changes: DataFrame, coords: DataFrame, export: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Coordinate, export and ledger rows of buildings whose latest edit deletes them."""
    gone = deleted_buildings(changes)
    c = (
        coords.select("address_code", "longitude", "latitude")
        .distinct()
        .join(gone, "address_code", "left_semi")
        .select(
            "address_code",
            F.lit("coords").alias("source"),
            F.lit(None).cast("bigint").alias("ref"),
            "longitude",
            "latitude",
        )
    )
    e = export.join(gone, "address_code", "left_semi").select(
        "address_code",
        F.lit("export").alias("source"),
        F.col("row_id").alias("ref"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"),
    )
    m = ledger.join(gone, "address_code", "left_semi").select(
        "address_code",
        F.lit("ledger").alias("source"),
        F.lit(None).cast("bigint").alias("ref"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"),
    )
    return c.unionByName(e).unionByName(m)


def conflicting_simultaneous_edits(changes: DataFrame, block_size: int = 1000) -> DataFrame:
    """Pairs of different valid edits of one building stamped with the same edit time.

    One aggregation finds the contested (building, time) groups: those whose least and greatest
    states differ. Only their edits are deduplicated and paired. Pairs are formed between states,
    never within one, so a burst of identical edits beside a differing one stays cheap.

    The edits of one state are dealt into pieces of about ``block_size``, and the pieces of a group
    into blocks of as many, so that many tasks share the pairs of a large group.
    """
    v = valid_edits(changes)
    group = ["address_code", "changed_at"]
    state = F.struct("op", *ATTRIBUTES)
    contested = (
        v.groupBy(*group)
        .agg(F.min(state).alias("_least"), F.max(state).alias("_greatest"))
        .where(F.col("_least") != F.col("_greatest"))
    )
    edits = distinct_changes(v.join(contested.select(*group), group, "left_semi"))
    spark = changes.sparkSession
    edits = materialize(
        spark, edits.select(*group, "change_id", state.alias("state")), new_run_folder(spark, "contested-edits")
    )

    def shares(n: Column) -> Column:
        return F.ceil(n / F.lit(block_size)).cast("int")

    def share_of(n: Column, *by: str) -> Column:
        return F.pmod(F.xxhash64(*by), n).cast("int")

    states = edits.groupBy(*group, "state").agg(shares(F.count("*")).alias("pieces"))
    blocks = states.groupBy(*group).agg(shares(F.sum("pieces")).alias("blocks"))
    pieces = (
        states.select(*group, "state", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
        .join(blocks, group)
        .select(*group, F.col("state").alias("sb"), "piece", share_of(F.col("blocks"), "state", "piece").alias("block"))
    )
    a = edits.join(blocks, group).select(
        *group,
        F.col("change_id").alias("change_a"),
        F.col("state").alias("sa"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    b = edits.join(states, [*group, "state"]).select(
        *group,
        F.col("change_id").alias("change_b"),
        F.col("state").alias("sb"),
        share_of(F.col("pieces"), "change_id").alias("piece"),
    )
    return (
        a.join(pieces, [*group, "block"])
        .where(F.col("sa") != F.col("sb"))
        .join(b, [*group, "sb", "piece"])
        .where(F.col("change_a") < F.col("change_b"))
        .select("change_a", "change_b", "address_code", "changed_at", F.col("change_b").alias("winner"))
    )


def resurrected_addresses(changes: DataFrame) -> DataFrame:
    """Buildings deleted and later inserted or updated again.

    A 'D' edit is followed by a revival exactly when the building's greatest I/U edit stamp is
    after it, so the answer needs two aggregations and a join, no ordering of all edits.
    """
    v = valid_edits(changes)
    stamp = F.struct("changed_at", "change_id")
    last_revival = (
        v.where(F.col("op").isin("I", "U"))
        .groupBy("address_code")
        .agg(F.max(stamp).alias("_revival"))
    )
    deletes = distinct_changes(v.where(F.col("op") == "D"))
    return (
        deletes.join(last_revival, "address_code")
        .where(stamp < F.col("_revival"))
        .groupBy("address_code")
        .agg(F.count("*").alias("resurrections"), F.max("changed_at").alias("last_deleted_at"))
    )


def editor_sessions(changes: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Work sessions per editor: a gap of ``gap_micros`` or more starts a new session."""
    e = distinct_changes(changes.where(F.col("editor").isNotNull())).select(
        "editor", "changed_at", "change_id", "address_code"
    )
    e = range_blocks(e, "editor", "changed_at", "change_id")
    e = with_neighbour(e, "editor", "changed_at", "change_id", "_prev", "prev")
    starts = F.col("_prev").isNull() | (
        F.unix_micros(F.col("changed_at")) - F.unix_micros(F.col("_prev.ts")) >= F.lit(gap_micros)
    )
    e = carry_forward_max(
        e,
        "editor",
        "changed_at",
        "change_id",
        F.when(starts, F.col("changed_at")),
        "_session",
    )
    return e.groupBy("editor", "_session").agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count("*").alias("edits"),
        F.countDistinct("address_code").alias("addresses"),
    ).drop("_session")
