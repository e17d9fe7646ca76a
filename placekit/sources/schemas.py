"""Declared schemas of the address registry and of the enrichment outputs.

Every table is read against its declared schema; a file whose columns or types differ is
rejected instead of being coerced, so that a mislabelled export never reaches the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTRIES = _struct(("country_code", L), ("country_name", S))
COUNTRY_REGIONS = _struct(
    ("country_region_code", L), ("country_code", L), ("country_region_name", S)
)
AREA_REGIONS = _struct(
    ("area_region_code", L), ("country_region_code", L), ("area_region_name", S)
)
TOWNS = _struct(
    ("town_code", L),
    ("area_region_code", L),
    ("country_region_code", L),
    ("country_code", L),
    ("town_prefix", S),
    ("town_name", S),
)
STREETS = _struct(
    ("street_code", L), ("town_code", L), ("street_prefix", S), ("street_name", S)
)
ADDRESS = _struct(
    ("address_code", L),
    ("street_code", L),
    ("house", I),
    ("house_postfix", S),
    ("post_index", S),
)
ADDRESS_COORDS = _struct(("address_code", L), ("longitude", D), ("latitude", D))
ADDRESS_EXPORT = _struct(
    ("row_id", L),
    ("address_code", L),
    ("post_index", S),
    ("flat", S),
    ("account_ref", S),
    ("exported_at", TS),
)
POSTAL_MISSES = _struct(("address_code", L), ("query", S))
GEOCODE_MISSES = POSTAL_MISSES
ADDRESS_CHANGES = _struct(
    ("change_id", L),
    ("address_code", L),
    ("op", S),
    ("street_code", L),
    ("house", I),
    ("house_postfix", S),
    ("post_index", S),
    ("changed_at", TS),
    ("received_at", TS),
    ("editor", S),
    ("note", S),
)

# Results of one lookup step, stored once per cycle before any write uses them.
GEOCODE_OUTCOMES = _struct(
    ("address_code", L),
    ("query", S),
    ("status", S),
    ("longitude", D),
    ("latitude", D),
)
POSTAL_OUTCOMES = _struct(
    ("address_code", L), ("query", S), ("status", S), ("post_index", S)
)
LOOKUP_FAILURES = _struct(
    ("step", S), ("address_code", L), ("query", S), ("status", S)
)
GEOCODE_COUNTERS = _struct(
    ("existing", L), ("added", L), ("not_found", L), ("failed", L), ("skipped_as_logged", L)
)
POSTAL_COUNTERS = _struct(
    ("pending", L), ("found", L), ("not_found", L), ("failed", L), ("updated", L)
)

REGISTRY: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "country_regions": COUNTRY_REGIONS,
    "area_regions": AREA_REGIONS,
    "towns": TOWNS,
    "streets": STREETS,
    "address": ADDRESS,
    "address_coords": ADDRESS_COORDS,
    "address_export": ADDRESS_EXPORT,
    "postal_misses": POSTAL_MISSES,
    "address_changes": ADDRESS_CHANGES,
}

# Since when addresses wait for a lookup; a log beside the registry's own tables.
LOOKUP_BACKLOG = T.StructType(
    [
        T.StructField("address_code", T.LongType(), True),
        T.StructField("step", T.StringType(), True),
        T.StructField("pending_since", T.TimestampType(), True),
    ]
)

# Key column of each registry table (its first column).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in REGISTRY.items()}

# Lookup statuses.
OK = "ok"
NOT_FOUND = "not_found"
INVALID_KEY = "invalid_key"
ERROR = "error"
FAILED_STATUSES = (INVALID_KEY, ERROR)
