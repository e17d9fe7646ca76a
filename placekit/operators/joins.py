"""Join helpers that decide a broadcast from a measured size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes a side may hold to be broadcast.
BROADCAST_MAX_BYTES = 100_000_000


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``, else unchanged.

    Every value counts 8 bytes and a text its length besides. That runs ``df``'s own (already
    filtered, hence small) plan once, and no further than the rows that must exceed the bound.
    Spark's static estimates do not shrink with filters, so a filtered dimension would otherwise
    be planned as a sort-merge join that shuffles the large side.
    """
    fixed = 8 * len(df.columns)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    row_bytes = sum(texts, F.lit(fixed).cast("long"))
    size = df.select(row_bytes.alias("n")).limit(max_bytes // fixed + 1).agg(F.sum("n")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
