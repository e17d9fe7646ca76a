"""The stand-in provider: deterministic answers computed from the query text alone.

It lets every lookup job run end to end without a geocoding service. For a text ``q`` let ``h``
be the integer value of the first 8 hex digits of ``md5(q)`` (UTF-8). Then ``h % 20`` of 0-2
means not found, 3 an invalid key, 4 a provider error and anything else success. Coordinates
and postal codes are multiples that are exact in double precision; they carry no geographic
meaning. Everything here is a JVM-side expression, so a lookup stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placekit.sources.schemas import ERROR, INVALID_KEY, NOT_FOUND, OK


def text_hash(query: Column) -> Column:
    """First 32 bits of the MD5 digest of the UTF-8 text, as a non-negative BIGINT."""
    return F.conv(F.substring(F.md5(query), 1, 8), 16, 10).cast("bigint")


def status(h: Column) -> Column:
    r = h % 20
    return (
        F.when(r < 3, F.lit(NOT_FOUND))
        .when(r == 3, F.lit(INVALID_KEY))
        .when(r == 4, F.lit(ERROR))
        .otherwise(F.lit(OK))
    )


def longitude(h: Column) -> Column:
    return (h % 23040).cast("double") / 64.0 - 180.0


def latitude(h: Column) -> Column:
    return (h % 11519).cast("double") / 64.0 - 90.0


def postal_code(h: Column) -> Column:
    return F.lpad((h % 1000000).cast("string"), 6, "0")
