"""Lookup jobs: resolve address texts through a backend, once per distinct text.

A backend answers a DataFrame of distinct ``query`` texts. Three are provided:

* :class:`StandInBackend` - deterministic answers from the text's MD5, as JVM expressions;
* :class:`LookupTableBackend` - a left join to a user-supplied answer table keyed by ``query``;
* :class:`CallableBackend` - a user-supplied client called from ``mapInPandas``, one client per
  partition, with the partition count bounding the provider's concurrency.

Whatever the backend, a job deduplicates the texts first (so a provider is asked once per
distinct text), answers them, and joins the answers back to the addresses. Provider errors
become ``status`` rows instead of failing the job; only ``not_found`` is a miss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.functions import stand_in
from placekit.sources.schemas import ERROR, INVALID_KEY, NOT_FOUND, OK, FAILED_STATUSES
from placekit.sources.versioned import materialize, new_run_folder

GEOCODE_ANSWER = "query string, status string, longitude double, latitude double"
POSTAL_ANSWER = "query string, status string, post_index string"


class NotFound(Exception):
    """Raised by a provider client when it has no answer for a text."""


class InvalidKey(Exception):
    """Raised by a provider client when its credentials are refused."""


class StandInBackend:
    """Deterministic stand-in answers, computed inside the JVM."""

    def geocode(self, texts: DataFrame) -> DataFrame:
        h = stand_in.text_hash(F.col("query"))
        ok = stand_in.status(h) == OK
        return texts.select(
            "query",
            stand_in.status(h).alias("status"),
            F.when(ok, stand_in.longitude(h)).alias("longitude"),
            F.when(ok, stand_in.latitude(h)).alias("latitude"),
        )

    def postal(self, texts: DataFrame) -> DataFrame:
        h = stand_in.text_hash(F.col("query"))
        return texts.select(
            "query",
            stand_in.status(h).alias("status"),
            F.when(stand_in.status(h) == OK, stand_in.postal_code(h)).alias("post_index"),
        )


@dataclass
class LookupTableBackend:
    """Answers from tables keyed by ``query``; a text absent from a table is ``not_found``.

    ``coordinates`` holds (query, longitude, latitude) as strings or numbers; values that do
    not convert to a double give status ``error``. ``postal_codes`` holds (query, post_index);
    a NULL code is ``not_found``. Each table must hold one row per query.
    """

    coordinates: DataFrame | None = None
    postal_codes: DataFrame | None = None

    def geocode(self, texts: DataFrame) -> DataFrame:
        table = self.coordinates.select(
            "query",
            F.col("longitude").cast("string").alias("lon_text"),
            F.col("latitude").cast("string").alias("lat_text"),
            F.lit(True).alias("listed"),
        )
        df = texts.join(table, "query", "left")
        lon = F.expr("try_cast(lon_text AS double)")
        lat = F.expr("try_cast(lat_text AS double)")
        status = (
            F.when(F.col("listed").isNull(), NOT_FOUND)
            .when(lon.isNull() | lat.isNull(), ERROR)
            .otherwise(OK)
        )
        return df.select(
            "query",
            status.alias("status"),
            F.when(status == OK, lon).alias("longitude"),
            F.when(status == OK, lat).alias("latitude"),
        )

    def postal(self, texts: DataFrame) -> DataFrame:
        table = self.postal_codes.select("query", F.col("post_index").cast("string").alias("code"))
        df = texts.join(table, "query", "left")
        status = F.when(F.col("code").isNull(), NOT_FOUND).otherwise(OK)
        return df.select("query", status.alias("status"), F.col("code").alias("post_index"))


@dataclass
class CallableBackend:
    """A per-text provider client called from executors.

    ``make_client`` is called once per partition on the executor and returns an object with
    ``coordinates(text) -> (longitude, latitude)`` and ``postal_code(text) -> str``. It raises
    :class:`NotFound` or :class:`InvalidKey`; any other exception is recorded as ``error``.
    ``partitions`` bounds how many partitions (and so concurrent clients) call the provider.
    Credentials belong inside ``make_client``, never in columns.
    """

    make_client: Callable[[], object]
    partitions: int = 8

    def _run(self, texts: DataFrame, answer: Callable, schema: str) -> DataFrame:
        make_client = self.make_client

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = make_client()
            for batch in batches:
                yield pd.DataFrame([answer(client, q) for q in batch["query"]])

        return texts.repartition(self.partitions, "query").mapInPandas(call, schema)

    def geocode(self, texts: DataFrame) -> DataFrame:
        def answer(client, q):
            try:
                lon, lat = client.coordinates(q)
                return {"query": q, "status": OK, "longitude": float(lon), "latitude": float(lat)}
            except NotFound:
                return {"query": q, "status": NOT_FOUND, "longitude": None, "latitude": None}
            except InvalidKey:
                return {"query": q, "status": INVALID_KEY, "longitude": None, "latitude": None}
            except Exception:
                return {"query": q, "status": ERROR, "longitude": None, "latitude": None}

        return self._run(texts, answer, GEOCODE_ANSWER)

    def postal(self, texts: DataFrame) -> DataFrame:
        def answer(client, q):
            try:
                code = client.postal_code(q)
                if code is None:
                    return {"query": q, "status": NOT_FOUND, "post_index": None}
                return {"query": q, "status": OK, "post_index": str(code)}
            except NotFound:
                return {"query": q, "status": NOT_FOUND, "post_index": None}
            except InvalidKey:
                return {"query": q, "status": INVALID_KEY, "post_index": None}
            except Exception:
                return {"query": q, "status": ERROR, "post_index": None}

        return self._run(texts, answer, POSTAL_ANSWER)


def _stored(pending: DataFrame) -> DataFrame:
    """The pending rows, computed once: their texts are asked and the answers joined to them."""
    spark = pending.sparkSession
    return materialize(spark, pending.select("address_code", "query"), new_run_folder(spark, "pending-lookups"))


def distinct_texts(pending: DataFrame) -> DataFrame:
    return pending.select("query").distinct()


def geocode_addresses(pending: DataFrame, backend) -> DataFrame:
    """Answer each pending (address_code, query) row, asking once per distinct text."""
    pending = _stored(pending)
    answers = backend.geocode(distinct_texts(pending))
    return pending.join(answers, "query").select(
        "address_code", "query", "status", "longitude", "latitude"
    )


def lookup_postal_codes(pending: DataFrame, backend) -> DataFrame:
    """Answer each pending (address_code, query) row, asking once per distinct text."""
    pending = _stored(pending)
    answers = backend.postal(distinct_texts(pending))
    return pending.join(answers, "query").select(
        "address_code", "query", "status", "post_index"
    )


def failures(outcomes: DataFrame, step: str) -> DataFrame:
    """Outcomes that failed for a reason other than not found, tagged with their step."""
    return outcomes.where(F.col("status").isin(*FAILED_STATUSES)).select(
        F.lit(step).alias("step"), "address_code", "query", "status"
    )
