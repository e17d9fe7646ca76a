"""Intermediate tables and bounded slices of text shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from placekit.sources.versioned import new_run_folder

#: Bytes of text that a task works on at once; one longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written below the shared state folder and read back.

    The copy survives lost executors and cuts the lineage, and Spark knows its size.
    """
    folder = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into slices of at most ``limit`` bytes of text in ``column``, a row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start, before = end, int(ends[end - 1])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts' UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
