"""A postal code model: hierarchical majority vote over street, town and district.

Postal codes follow geography, so a building's most likely code is the most common valid code
among the known buildings of its street; a street without known codes defers to its town, and
a town to its district. Training reads the known buildings once: one map-side combined count
per (street, town, district, code), so a long street or a large town never gathers into one
task, from which the three levels are rolled up on that much smaller table. Prediction is
three joins against the per-group winners. Each prediction reports the level it came from and
the winner's share of the group's known codes as a confidence.

``evaluate`` measures held-out accuracy: a deterministic hash of the address key splits the
known codes into training and test buildings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.functions.names import is_valid_postal_code
from placekit.operators import hierarchy
from placekit.sources.registry import Registry

LEVELS = ("street_code", "town_code", "area_region_code")


def located_addresses(reg: Registry) -> DataFrame:
    """Every address with a living street and town, with its district (lenient walk)."""
    return hierarchy.lenient_addresses(reg).select(
        "address_code", "street_code", "town_code", F.col("ar_code").alias("area_region_code"), "post_index"
    )


def train(known: DataFrame) -> dict[str, DataFrame]:
    """Per level: (key, code, support, known, confidence) of the winning code of each group."""
    base = known.groupBy(*LEVELS, "post_index").agg(F.count("*").alias("n"))
    model = {}
    for level in LEVELS:
        counts = (
            base.where(F.col(level).isNotNull())
            .groupBy(level, "post_index")
            .agg(F.sum("n").alias("n"))
        )
        winners = counts.groupBy(level).agg(
            F.max(F.struct("n", "post_index")).alias("top"), F.sum("n").alias("known")
        )
        model[level] = winners.select(
            level,
            F.col("top.post_index").alias("code"),
            F.col("top.n").cast("bigint").alias("support"),
            F.col("known").cast("bigint").alias("known"),
            (F.col("top.n") / F.col("known")).alias("confidence"),
        )
    return model


def predict(model: dict[str, DataFrame], targets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The most specific available prediction for each target address, with its columns ``keep``."""
    df = targets
    for level in LEVELS:
        m = model[level].select(
            level,
            F.struct("code", "support", "confidence").alias(f"_{level}"),
        )
        df = df.join(m, level, "left")
    choice = F.coalesce(
        *[
            F.when(F.col(f"_{lv}").isNotNull(), F.struct(F.lit(lv).alias("level"), F.col(f"_{lv}.*")))
            for lv in LEVELS
        ]
    )
    return (
        df.withColumn("_p", choice)
        .where(F.col("_p").isNotNull())
        .select(
            "address_code",
            F.col("_p.code").alias("predicted_post_index"),
            F.col("_p.level").alias("level"),
            F.col("_p.support").alias("support"),
            F.col("_p.confidence").alias("confidence"),
            *keep,
        )
    )


def postal_code_model(reg: Registry) -> DataFrame:
    """Predicted codes for addresses whose postal code is unknown (NULL)."""
    located = located_addresses(reg)
    known = located.where(is_valid_postal_code(F.col("post_index")))
    targets = located.where(F.col("post_index").isNull())
    return predict(train(known), targets)


def evaluate(reg: Registry, test_share: int = 20) -> DataFrame:
    """Held-out accuracy: ``test_share`` percent of the known buildings are hidden from
    training and predicted. One row per level and an ``all`` row."""
    located = located_addresses(reg)
    known = located.where(is_valid_postal_code(F.col("post_index")))
    bucket = F.pmod(F.xxhash64("address_code"), F.lit(100))
    train_rows = known.where(bucket >= test_share)
    test_rows = known.where(bucket < test_share)
    predicted = predict(train(train_rows), test_rows.withColumnRenamed("post_index", "actual"), keep=("actual",))
    hit = (F.col("predicted_post_index") == F.col("actual")).cast("int")
    per_level = predicted.groupBy("level").agg(
        F.count("*").alias("predicted"), F.sum(hit).alias("correct")
    )
    # The overall row sums the (at most three) level rows instead of re-reading the predictions.
    total = per_level.agg(
        F.coalesce(F.sum("predicted"), F.lit(0)).cast("bigint").alias("predicted"),
        F.sum("correct").cast("bigint").alias("correct"),
    ).select(F.lit("all").alias("level"), "predicted", "correct")
    return per_level.unionByName(total).withColumn(
        "accuracy", F.col("correct") / F.col("predicted")
    )
