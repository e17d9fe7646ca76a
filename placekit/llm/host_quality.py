"""Quality rules judged by host.

Each document is measured against simple rules of form. One failed rule says little about a single
document and much about a host whose documents keep failing it, so failures are also counted by
host. The rate of a host with few documents is pulled towards the rate of all hosts by a beta prior
that is fitted to the hosts themselves, and the verdict on a host holds for its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.storage import as_bytes, slices, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice, the first one included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    codes: dict[bytes, int] = {}
    one = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    if len(codes) == n:
        return 0
    two = _ranks(one[:-1] * n + one[1:])
    four = _ranks(two[:-2] * n + two[2:])
    _, five, times = np.unique(four[:-1] * n + one[4:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[five] > 1)
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; words are separated by ASCII white space only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def document_measures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The columns ``keep`` of every document with its ``COUNTS``; a null text has no words."""
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(keep)):
                counts = np.array([measure(t) for t in as_bytes(part.column(len(keep)))], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(column) for column in counts.T)], [*keep, *COUNTS]
                )

    schema = rows.drop("_text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema)


def failed_rules() -> dict[str, Column]:
    """The rules by name; a document fails one where the condition holds."""
    return {
        "base_failed": F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
        "symbols_failed": F.expr("10 * n_symbols > n_words"),
        "lines_failed": F.expr("2 * n_dup_lines > n_lines"),
    }


def host_verdicts(failures: DataFrame, host: str, failed: str, max_rate: float = 0.5) -> DataFrame:
    """(host, n_docs, n_failed, rate, host_rejected) from one row per document.

    The prior is the beta distribution with the mean and the spread that the hosts' own rates show
    beyond chance (method of moments). It is worth ``strength`` documents; hosts that differ by
    chance alone give a strong prior, so that none of them stands out. A document without a host
    belongs to none.
    """
    hosts = failures.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), F.count_if(F.col(failed)).alias("n_failed")
    )
    total = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("docs_squared"),
    ).first()
    strength, mean = 0.0, 0.0
    if total.docs:
        mean = total.failed / total.docs
        chance = mean * (1 - mean)
        spread = total.squares - total.docs * mean * mean - (total.hosts - 1) * chance
        room = total.docs - total.docs_squared / total.docs
        between = spread / room if room > 0 else 0.0
        # Within 1 and 10,000 documents, the prior neither vanishes nor outweighs every host.
        strength = min(max(chance / between - 1, 1.0), 1e4) if between > 0 else 1e4
    rate = (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength)
    return hosts.withColumn("rate", rate).withColumn("host_rejected", F.col("rate") > max_rate)


def judge_documents(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_rate: float = 0.5,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every document's measures, the rules it fails, its host's rate and whether it is kept.

    The columns ``keep`` are passed on.
    A document is kept if it fails no rule itself and its host is not rejected. A null text has no
    words and fails; a null host is never rejected; repeated rows are judged one by one; an empty
    table gives an empty result.
    """
    rules = failed_rules()
    measured = document_measures(docs, text, (doc_id, host, *keep)).withColumns(rules)
    failed = F.greatest(*(F.col(name) for name in rules))
    measured = stored(spark, measured.withColumn("failed", failed), "document-measures")
    hosts = host_verdicts(measured, host, "failed", max_rate).select(
        F.col(host).alias("_host"), F.col("rate").alias("host_rate"), "host_rejected"
    )
    # Stored, its size is known, so that a short list of hosts is sent to the documents.
    hosts = stored(spark, hosts, "host-verdicts")
    return (
        measured.join(hosts, F.col(host) == F.col("_host"), "left")
        .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False)))
        .drop("_host")
    )
