"""Running totals of documents and tokens by source, language and tokenizer version.

Counting a corpus again for every change costs as much as the first time. Here each batch of
changes is reduced to signed differences per group and appended under the batch's name: an insert
adds a document's count, a delete takes it away, and a revision does both. Totals are the sums of
all differences. A batch that is committed again, after a failure or by a second run, changes
nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.llm.byte_bpe import byte_bpe
from placekit.llm.storage import slices
from placekit.sources.versioned import AppendOnlyTable

GROUP = ("source", "lang", "tokenizer")
TOTALS = T.StructType(
    [T.StructField(name, T.StringType()) for name in GROUP]
    + [T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType())]
)


def tokenizer_version(name: str, content: bytes) -> str:
    """A tokenizer's name with the first digits of its file's digest."""
    return f"{name}@{hashlib.sha256(content).hexdigest()[:12]}"


def token_counts(docs: DataFrame, tokenizer: bytes, version: str, text: str = "text") -> DataFrame:
    """(source, lang, tokenizer, n_tokens) for every document; a null text has no tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        for batch in batches:
            for part in slices(batch, 2):
                counts = [len(encoder.ids(words)) if words else 0 for words in part.column(2).to_pylist()]
                names = pa.array([version] * len(counts), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), names, pa.array(counts, pa.int64())], [*GROUP, "n_tokens"]
                )

    return docs.select("source", "lang", text).mapInArrow(
        run, "source string, lang string, tokenizer string, n_tokens long"
    )


def estimated_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows as ``token_counts`` gives them, with a token for every four bytes of text."""
    tokens = F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).alias("n_tokens")
    return docs.select("source", "lang", F.lit("estimate").alias("tokenizer"), tokens)


class TokenTotals:
    """Totals kept in ``folder``; a null source or language is a group of its own."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = AppendOnlyTable(spark, folder, TOTALS)

    def commit(self, batch_id: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Add one batch of counts as ``token_counts`` gives them; False if it was there already.

        A revised document stands in both: its old count among the deleted, its new one among the
        inserted.
        """
        signed = [rows.withColumn("sign", F.lit(sign)) for rows, sign in ((inserted, 1), (deleted, -1)) if rows is not None]
        if not signed:
            return False
        changes = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
        difference = changes.groupBy(*GROUP).agg(
            F.sum(F.col("sign").cast("long")).alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
        )
        return self._log.append(difference, batch_id) is not None

    def totals(self) -> DataFrame:
        """The current totals; groups whose documents are all gone are left out."""
        summed = self._log.read().groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return summed.where("n_docs != 0 OR n_tokens != 0")
