"""Walking the registry hierarchy: address -> street -> town -> district, province, country.

The geocoding and the postal jobs walk it differently, so there is no single flattened view:

* strict (geocoding): district, province and country all come from the town's own keys and
  every level must exist;
* lenient (postal completion): the district comes from the town, the province from the
  district, and the country from the town only when the province agrees with it; a missing
  level is NULL and never drops the address.

Joins are written from the small dimensions outwards, so that scope filters shrink the towns
and streets before the address table (the only large input) is joined. Broadcasts are left to
Spark's size checks (static statistics and, under AQE, the measured shuffle sizes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekit.functions import text
from placekit.functions.names import RETIRED_MARKER
from placekit.operators.joins import broadcast_if_small
from placekit.sources.registry import Registry


@dataclass(frozen=True)
class Scope:
    """Which addresses a geocoding cycle covers.

    Names are compared after right-trimming U+0020, case-sensitively; ``province`` and
    ``district`` are plain substrings, not patterns. Streets whose name contains ``marker``
    (or is NULL) are retired and skipped.
    """

    country: str = "Россия"
    province: str = "Нижегородская"
    district: str = "Кстовский"
    marker: str = RETIRED_MARKER


DEFAULT_SCOPE = Scope()


def _country_ok(scope: Scope) -> Column:
    return text.rtrim("country_name") == F.lit(scope.country)


def _province_ok(scope: Scope) -> Column:
    return text.rtrim("country_region_name").contains(scope.province)


def _district_ok(scope: Scope) -> Column:
    return text.rtrim("area_region_name").contains(scope.district)


def districts_with_parents(reg: Registry) -> DataFrame:
    """Districts joined to their province and that province's country; all must exist."""
    return reg.area_regions.join(reg.country_regions, "country_region_code").join(
        reg.countries, "country_code"
    )


def scope_districts(reg: Registry, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Districts selected by ``scope``, with their province and country."""
    d = districts_with_parents(reg).where(
        _country_ok(scope) & _province_ok(scope) & _district_ok(scope)
    )
    return d.select(
        "area_region_code",
        text.rtrim("area_region_name").alias("area_region_name"),
        "country_region_code",
        text.rtrim("country_region_name").alias("country_region_name"),
        "country_code",
    )


def strict_towns(reg: Registry, scope: Scope | None = None) -> DataFrame:
    """Towns joined to the district, province and country named by their own keys.

    With a scope, only towns whose three levels pass the scope's name conditions remain.
    """
    areas = reg.area_regions.select("area_region_code", "area_region_name")
    regions = reg.country_regions.select("country_region_code", "country_region_name")
    countries = reg.countries
    if scope is not None:
        areas = areas.where(_district_ok(scope))
        regions = regions.where(_province_ok(scope))
        countries = countries.where(_country_ok(scope))
    return (
        reg.towns.join(areas, "area_region_code")
        .join(regions, "country_region_code")
        .join(countries, "country_code")
    )


def strict_addresses(
    reg: Registry, scope: Scope | None = None, street_filter: Column | None = None
) -> DataFrame:
    """Addresses whose street, town and the town's own district, province, country exist."""
    streets = reg.streets
    if street_filter is not None:
        streets = streets.where(street_filter)
    towns = strict_towns(reg, scope)
    scoped_streets = streets.join(towns, "town_code")
    if scope is not None:
        # A scope selects a few districts: broadcast its streets when they are proven small,
        # so the address table is streamed once instead of shuffled.
        scoped_streets = broadcast_if_small(
            scoped_streets.select(
                "street_code", "street_prefix", "street_name", "town_prefix", "town_name",
                "area_region_code", "area_region_name", "country_region_name", "country_name",
            )
        )
    return reg.address.join(scoped_streets, "street_code")


def geocode_parts(df: DataFrame) -> list[Column]:
    """The six formatted geocoding parts of a strict-hierarchy row."""
    return [
        text.rtrim("country_name").alias("country_name"),
        text.rtrim("country_region_name").alias("region_name"),
        text.rtrim("area_region_name").alias("area_name"),
        text.geocode_town().alias("town_name"),
        text.geocode_street().alias("street_name"),
        text.geocode_house().alias("house"),
    ]


def active_street(scope: Scope) -> Column:
    return F.col("street_name").isNotNull() & ~F.col("street_name").contains(scope.marker)


def geocode_scope(reg: Registry, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Every address of the scope's district with its six formatted geocoding parts.

    ``address_code`` is unique and every dimension key is unique, so the strict join yields at
    most one row per address and needs no DISTINCT.
    """
    df = strict_addresses(reg, scope, active_street(scope))
    return df.select("address_code", *geocode_parts(df))


def retired_street_addresses(reg: Registry, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Addresses of the district that geocoding skips: street retired or unnamed."""
    skipped = F.col("street_name").isNull() | F.col("street_name").contains(scope.marker)
    df = strict_addresses(reg, scope, skipped)
    return df.select(
        "address_code",
        "street_code",
        F.when(F.col("street_name").isNull(), "unnamed").otherwise("retired").alias("reason"),
    )


def address_catalog_texts(reg: Registry) -> DataFrame:
    """The geocoding text of every address with a complete hierarchy, in every district."""
    df = strict_addresses(reg)
    parts = geocode_parts(df)
    return df.select("address_code", "area_region_code", text.join_parts(*parts).alias("query"))


def lenient_addresses(reg: Registry, address: DataFrame | None = None) -> DataFrame:
    """Addresses with an existing street and town, resolved leniently to their upper levels.

    District by the town's key, province by the district's key, country by the town's key only
    when the province names the same country. Missing levels are NULL.
    """
    address = reg.address if address is None else address
    towns = reg.towns.select(
        "town_code",
        F.col("area_region_code").alias("town_area_code"),
        F.col("country_code").alias("town_country_code"),
        "town_prefix",
        "town_name",
    )
    areas = reg.area_regions.select(
        F.col("area_region_code").alias("ar_code"),
        F.col("country_region_code").alias("ar_region_code"),
        "area_region_name",
    )
    regions = reg.country_regions.select(
        F.col("country_region_code").alias("cr_code"),
        F.col("country_code").alias("cr_country_code"),
        "country_region_name",
    )
    countries = reg.countries.select(F.col("country_code").alias("c_code"), "country_name")
    resolved_towns = (
        towns.join(areas, F.col("town_area_code") == F.col("ar_code"), "left")
        .join(regions, F.col("ar_region_code") == F.col("cr_code"), "left")
        .join(
            countries,
            (F.col("town_country_code") == F.col("c_code"))
            & (F.col("cr_country_code") == F.col("c_code")),
            "left",
        )
    )
    streets = reg.streets.select("street_code", "town_code", "street_name")
    return address.join(streets, "street_code").join(resolved_towns, "town_code")


def postal_hierarchy(reg: Registry) -> DataFrame:
    """Each address with a living street and town, resolved to district, province, country."""
    return lenient_addresses(reg).select(
        "address_code",
        "street_code",
        "town_code",
        F.col("ar_code").alias("area_region_code"),
        F.col("cr_code").alias("country_region_code"),
        F.col("c_code").alias("country_code"),
    )


def postal_query(df: DataFrame) -> Column:
    """The cleaned postal lookup text of a lenient-hierarchy row."""
    raw = text.join_parts(
        text.rtrim("country_name"),
        text.rtrim("country_region_name"),
        text.rtrim("area_region_name"),
        text.postal_town(),
        text.postal_street(),
        text.postal_house(),
    )
    return text.clean_postal_text(raw)


def postal_candidates(reg: Registry, address: DataFrame | None = None) -> DataFrame:
    """The postal lookup text of every address whose postal code is unknown (NULL)."""
    address = reg.address if address is None else address
    df = lenient_addresses(reg, address.where(F.col("post_index").isNull()))
    return df.select("address_code", postal_query(df).alias("query"))


def town_hierarchy_conflicts(reg: Registry) -> DataFrame:
    """Towns whose own province or country key disagrees with the chain through the district."""
    areas = reg.area_regions.select(
        F.col("area_region_code"), F.col("country_region_code").alias("chain_region")
    )
    regions = reg.country_regions.select(
        F.col("country_region_code").alias("cr_code"), F.col("country_code").alias("chain_country")
    )
    df = reg.towns.join(areas, "area_region_code").join(
        regions, F.col("chain_region") == F.col("cr_code"), "left"
    )
    region_mismatch = ~F.col("country_region_code").eqNullSafe(F.col("chain_region"))
    country_mismatch = ~F.col("country_code").eqNullSafe(F.col("chain_country"))
    return df.select(
        "town_code",
        "area_region_code",
        "country_region_code",
        "chain_region",
        "country_code",
        "chain_country",
        region_mismatch.alias("region_mismatch"),
        country_mismatch.alias("country_mismatch"),
    ).where(F.col("region_mismatch") | F.col("country_mismatch"))


def filter_country(df: DataFrame, name: str) -> DataFrame:
    """Rows whose right-trimmed ``country_name`` equals ``name``."""
    return df.where(_country_ok(Scope(country=name)))


def filter_region_area(df: DataFrame, region: str, area: str) -> DataFrame:
    """Rows whose right-trimmed province and district names contain the given texts."""
    scope = Scope(province=region, district=area)
    return df.where(_province_ok(scope) & _district_ok(scope))


def exclude_retired_streets(df: DataFrame, marker: str = RETIRED_MARKER) -> DataFrame:
    """Rows whose street name is known and does not carry ``marker`` (NULL names drop too)."""
    return df.where(active_street(Scope(marker=marker)))
