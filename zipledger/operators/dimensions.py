"""Dimension lookups: product hierarchy, territories, buyers and addresses.

Every lookup selects and renames its columns before joining, so that the
equally named columns of different tables (names, country codes) never
clash, and Catalyst prunes everything a job does not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipledger.functions.columns import zip_prefix
from zipledger.functions.sizing import SMALL_DIMENSION_ROWS, bounded_frames, broadcast_if
from zipledger.sources.tables import TableSet

US_CODE = "US"
US_NAME = "United States"


def matches(column: str, value: str, collation: str | None = None) -> F.Column:
    """``column == value``, binary by default or under ``collation``.

    Binary comparison treats ``us`` and ``US `` as other countries; a
    collation such as ``UTF8_LCASE_RTRIM`` equates them for dirty data.
    """
    col = F.col(column) if collation is None else F.collate(F.col(column), collation)
    return col == F.lit(value)


def _subcategories(tables: TableSet) -> DataFrame:
    return tables["dim_product_subcategory"].select(
        "product_subcategory_key", "english_product_subcategory_name", "product_category_key"
    )


def _categories(tables: TableSet) -> DataFrame:
    return tables["dim_product_category"].select(
        "product_category_key", "english_product_category_name"
    )


def _territories(tables: TableSet) -> DataFrame:
    return tables["dim_sales_territory"].select(
        "sales_territory_key",
        "sales_territory_country",
        "country_region_code",
        "sales_territory_region",
    )


def _join_hierarchy(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    return (
        product.join(subcategory, "product_subcategory_key")
        .join(category, "product_category_key")
        .select(
            "product_key",
            "product_alternate_key",
            "english_product_name",
            "product_subcategory_key",
            "english_product_subcategory_name",
            "product_category_key",
            "english_product_category_name",
        )
    )


def _products(tables: TableSet) -> DataFrame:
    return tables["dim_product"].select(
        "product_key", "product_alternate_key", "english_product_name", "product_subcategory_key"
    )


PRODUCT_TABLES = ("dim_product", "dim_product_subcategory", "dim_product_category")
TERRITORY_TABLES = ("dim_sales_territory",)

# Size checks of fixed dimensions, by the fingerprint of their files.
_CHECKED: dict[tuple, dict[str, bool]] = {}


def _sizes(tables: TableSet, names: tuple[str, ...], lookups: Callable[[], dict[str, DataFrame]]) -> dict[str, bool]:
    """Whether each lookup over the named tables is proven small enough to broadcast.

    Checked in one job on the unfiltered lookups (an upper bound for every
    filtered variant), once per table set, and reused by later jobs while
    the dimension files are unchanged.
    """

    def check() -> dict[str, bool]:
        fingerprint = tuple(tables.fingerprint(name) for name in names)
        if None in fingerprint:
            return bounded_frames(lookups(), SMALL_DIMENSION_ROWS)
        if fingerprint not in _CHECKED:
            _CHECKED[fingerprint] = bounded_frames(lookups(), SMALL_DIMENSION_ROWS)
        return _CHECKED[fingerprint]

    return tables.remember(f"sizes of {names}", check)


def product_sizes(tables: TableSet) -> dict[str, bool]:
    def lookups() -> dict[str, DataFrame]:
        subcategory, category = _subcategories(tables), _categories(tables)
        hierarchy = _join_hierarchy(_products(tables), subcategory, category)
        return {"subcategory": subcategory, "category": category, "hierarchy": hierarchy}

    return _sizes(tables, PRODUCT_TABLES, lookups)


def territory_is_small(tables: TableSet) -> bool:
    return _sizes(tables, TERRITORY_TABLES, lambda: {"territory": _territories(tables)})["territory"]


def product_hierarchy(tables: TableSet) -> DataFrame:
    """Each product version with its subcategory and category.

    Inner equi-joins: a product without a subcategory, or pointing at a
    missing one, has no path to a category and drops out.  Subcategories and
    categories are small fixed tables and are broadcast after a size check.
    """
    sizes = product_sizes(tables)
    return _join_hierarchy(
        _products(tables),
        broadcast_if(_subcategories(tables), sizes["subcategory"]),
        broadcast_if(_categories(tables), sizes["category"]),
    )


def product_lookup(tables: TableSet) -> DataFrame:
    """The product hierarchy, broadcast when its size is proven small.

    Broadcasting it means a hot product (a tenth or more of all lines) never
    concentrates in one shuffle partition.
    """
    return broadcast_if(product_hierarchy(tables), product_sizes(tables)["hierarchy"])


def territory_lookup(
    tables: TableSet, country_name: str | None = US_NAME, collation: str | None = None
) -> DataFrame:
    """Sales territories, optionally only those whose country name matches exactly."""
    territory = _territories(tables).select(
        "sales_territory_key",
        F.col("sales_territory_country").alias("SalesTerritoryCountry"),
        F.col("country_region_code").alias("territory_country_code"),
        "sales_territory_region",
    )
    if country_name is not None:
        territory = territory.where(matches("SalesTerritoryCountry", country_name, collation))
    return broadcast_if(territory, territory_is_small(tables))


def territory_code_lookup(tables: TableSet, country_code: str | None = US_CODE) -> DataFrame:
    """Territories keyed as the order-entry model keys them, filtered by code."""
    territory = _territories(tables).select(
        F.col("sales_territory_key").alias("territory_id"),
        F.col("country_region_code").alias("SalesTerritoryCountry"),
    )
    if country_code is not None:
        territory = territory.where(F.col("SalesTerritoryCountry") == F.lit(country_code))
    return broadcast_if(territory, territory_is_small(tables))


BUYER_SOURCES = {
    "internet": ("dim_customer", "customer_key", "customer_alternate_key"),
    "reseller": ("dim_reseller", "reseller_key", "reseller_alternate_key"),
}


def warehouse_buyers(
    tables: TableSet,
    channel: str,
    country_code: str | None = US_CODE,
    zip_length: int = 5,
    collation: str | None = None,
) -> DataFrame:
    """Buyers of one channel with their home place.

    Columns: buyer_key, buyer_alternate_key, ZipCode, StateProvinceCode,
    buyer_country_code.  The country filter is applied to the geography
    before the join, so only matching places are shipped to the fact join.
    """
    table, key, alternate = BUYER_SOURCES[channel]
    buyers = tables[table].select(
        F.col(key).alias("buyer_key"),
        F.col(alternate).alias("buyer_alternate_key"),
        "geography_key",
    )
    geography = tables["dim_geography"].select(
        "geography_key",
        zip_prefix("postal_code", zip_length).alias("ZipCode"),
        F.col("state_province_code").alias("StateProvinceCode"),
        F.col("country_region_code").alias("buyer_country_code"),
    )
    if country_code is not None:
        geography = geography.where(matches("buyer_country_code", country_code, collation))
    return buyers.join(geography, "geography_key").drop("geography_key")


def buyers_are_small(tables: TableSet, channel: str) -> bool:
    names = (BUYER_SOURCES[channel][0], "dim_geography")
    return _sizes(tables, names, lambda: {"buyers": warehouse_buyers(tables, channel, None)})["buyers"]


def places_are_small(tables: TableSet) -> bool:
    """Also bounds everything with one row per ZIP, as each ZIP is that of a place."""
    return _sizes(tables, ("dim_geography",), lambda: {"places": tables["dim_geography"]})["places"]


def join_buyers(
    lines: DataFrame,
    tables: TableSet,
    channel: str,
    country_code: str | None = US_CODE,
    zip_length: int = 5,
    collation: str | None = None,
) -> DataFrame:
    """Add buyer_alternate_key, ZipCode, StateProvinceCode, buyer_country_code.

    ``lines`` carries ``buyer_key``.  Buyers meet their places before they
    meet the lines, so the lines are shuffled at most once: not at all while
    the buyers are proven few enough to broadcast, else by buyer key.
    """
    buyers = warehouse_buyers(tables, channel, country_code, zip_length, collation)
    return lines.join(broadcast_if(buyers, buyers_are_small(tables, channel)), "buyer_key")


def order_accounts(tables: TableSet) -> DataFrame:
    """Account number per order-entry customer id.

    An id is looked up among online customers first and, failing that,
    among resellers, so each id maps to at most one account.
    Columns: customer_id, account_number, account_channel.
    """
    customers = tables["dim_customer"].select(
        F.col("customer_key").alias("customer_id"),
        F.col("customer_alternate_key").alias("account_number"),
        F.lit("internet").alias("account_channel"),
    )
    resellers = tables["dim_reseller"].select(
        F.col("reseller_key").alias("customer_id"),
        F.col("reseller_alternate_key").alias("account_number"),
        F.lit("reseller").alias("account_channel"),
    )
    only_resellers = resellers.join(
        customers.select("customer_id").where(F.col("customer_id").isNotNull()),
        "customer_id",
        "left_anti",
    )
    return customers.where(F.col("customer_id").isNotNull()).unionByName(only_resellers)


def account_lookup(tables: TableSet) -> DataFrame:
    return order_accounts(tables)


def address_lookup(
    tables: TableSet, country_code: str | None = US_CODE, zip_length: int = 5
) -> DataFrame:
    """Postal addresses keyed by id with their ZIP prefix, optionally one country."""
    address = tables["postal_address"].select(
        "address_id",
        zip_prefix("postal_code", zip_length).alias("ZipCode"),
        F.col("country_region_code").alias("address_country_code"),
    )
    if country_code is not None:
        address = address.where(F.col("address_country_code") == F.lit(country_code))
    return address
