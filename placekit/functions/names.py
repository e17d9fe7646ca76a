"""Name and code normalisation used for matching and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that registry operators put into a street name to retire the street ("do not use").
RETIRED_MARKER = "не использовать"
RETIRED_MARKER_BRACKETED = "(не использовать)"


def canonical_street_name(name: Column) -> Column:
    """Lower case, ``ё`` as ``е``, retired marker removed, white space collapsed and trimmed.

    NULL stays NULL; a name that becomes empty gives ''.
    """
    s = F.lower(name)
    s = F.replace(s, F.lit("ё"), F.lit("е"))
    s = F.replace(s, F.lit(RETIRED_MARKER_BRACKETED), F.lit(""))
    s = F.replace(s, F.lit(RETIRED_MARKER), F.lit(""))
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def is_retired_name(name: Column) -> Column:
    """True when the name carries the retired marker in any letter case; NULL for NULL."""
    return F.lower(name).contains(RETIRED_MARKER)


def is_valid_postal_code(code: Column) -> Column:
    """Exactly six ASCII digits."""
    return (F.length(code) == 6) & code.rlike("^[0-9]{6}")


def normalized_postfix(postfix: Column) -> Column:
    """House postfix for matching: trimmed of U+0020, upper case, NULL and '' alike."""
    return F.coalesce(F.upper(F.trim(postfix)), F.lit(""))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
