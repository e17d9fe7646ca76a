"""Address text, built from the hierarchy with built-in column expressions only.

Two styles exist because the geocoding and the postal lookup format addresses differently:

=========  =============================================  ======================================
part       geocode style                                  postal style
=========  =============================================  ======================================
town       prefix as stored + right-trimmed name          right-trimmed prefix + right-trimmed name
street     prefix + one space + right-trimmed name        right-trimmed name, no prefix
house      number + postfix (``2A``)                      number, then ``' корп.'`` + postfix
                                                          when the postfix is not NULL
=========  =============================================  ======================================

A NULL piece inside a part is skipped; trimming removes only U+0020, as Spark's ``rtrim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word inserted between the house number and its postfix in postal texts ("block").
BLOCK_WORD = " корп."

# How a NULL part is written into a joined address text.
NULL_PART = "None"


def rtrim(c: Column | str) -> Column:
    """Right-trim U+0020 only."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def geocode_town(prefix: str = "town_prefix", name: str = "town_name") -> Column:
    return F.concat_ws("", F.col(prefix), rtrim(name))


def geocode_street(prefix: str = "street_prefix", name: str = "street_name") -> Column:
    return F.concat_ws("", F.col(prefix), F.lit(" "), rtrim(name))


def geocode_house(house: str = "house", postfix: str = "house_postfix") -> Column:
    return F.concat_ws("", F.col(house).cast("string"), F.col(postfix))


def postal_town(prefix: str = "town_prefix", name: str = "town_name") -> Column:
    return F.concat_ws("", rtrim(prefix), rtrim(name))


def postal_street(name: str = "street_name") -> Column:
    return rtrim(name)


def postal_house(house: str = "house", postfix: str = "house_postfix") -> Column:
    """Number plus `` корп.<postfix>`` when a postfix exists; NULL when both are NULL."""
    number = F.col(house).cast("string")
    block = F.when(F.col(postfix).isNotNull(), F.concat(F.lit(BLOCK_WORD), F.col(postfix)))
    return F.when(number.isNull() & block.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("", number, block)
    )


def join_parts(*parts: Column) -> Column:
    """Join parts with ',' writing each NULL part as ``None`` (no other cleaning)."""
    return F.array_join(F.array(*parts), ",", NULL_PART)


def clean_postal_text(text: Column) -> Column:
    """Delete every ``None`` (also inside names) and strip leading commas only."""
    return F.ltrim(F.replace(text, F.lit(NULL_PART), F.lit("")), F.lit(","))


GEOCODE_PARTS = ("country_name", "region_name", "area_name", "town_name", "street_name", "house")


def geocode_query(prefix: str = "") -> Column:
    """The geocoding text from the six formatted parts of ``geocode_scope``."""
    return join_parts(*[F.col(prefix + p) for p in GEOCODE_PARTS])
