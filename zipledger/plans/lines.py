"""Sales lines of the two models, at line grain and pre-aggregated.

Warehouse: a fact row becomes a line when it finds its product, the
product's subcategory and category, its buyer (customer or reseller) and the
buyer's place, and its sales territory, all by inner equi-join; then the
buyer's country code and the territory's country name must match exactly.

Order entry: an order_detail row becomes a line when it finds its product
hierarchy, its order header, the header's territory, bill-to address and
buyer account; then territory and address country codes must match.

Join order follows selectivity and size: the small fixed dimensions
(territory, product hierarchy) are broadcast first and drop most rows before
the growing dimensions are touched.  The ``*_cells`` variants reduce the
lines to partial sums per (ZIP, buyer, category) with map-side combining,
so every later shuffle carries sums rather than lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipledger.operators.dimensions import (
    BUYER_SOURCES,
    PRODUCT_TABLES,
    TERRITORY_TABLES,
    US_CODE,
    US_NAME,
    account_lookup,
    address_lookup,
    join_buyers,
    product_lookup,
    territory_code_lookup,
    territory_lookup,
)
from zipledger.sources.tables import TableSet

FACTS = {
    "internet": ("fact_internet_sales", "customer_key"),
    "reseller": ("fact_reseller_sales", "reseller_key"),
}


def channel_tables(channel: str) -> tuple[str, ...]:
    """The tables that the lines of one warehouse channel come from."""
    return (FACTS[channel][0], BUYER_SOURCES[channel][0], "dim_geography", *PRODUCT_TABLES, *TERRITORY_TABLES)


class CountryRule:
    """Which buyer/territory country pairs a report keeps.

    ``fixed`` keeps buyer country code == ``buyer_code`` and territory
    country name == ``territory_name``; ``paired`` keeps lines whose buyer
    country code equals the territory's code (both non-null); ``none`` keeps
    everything.  Comparisons are binary unless a ``collation`` is given
    (for example ``UTF8_LCASE_RTRIM`` to accept ``us`` or ``US ``).
    """

    def __init__(
        self,
        mode: str = "fixed",
        buyer_code: str = US_CODE,
        territory_name: str = US_NAME,
        collation: str | None = None,
    ):
        if mode not in ("fixed", "paired", "none"):
            raise ValueError(f"unknown country rule {mode}")
        self.mode = mode
        self.buyer_code = buyer_code
        self.territory_name = territory_name
        self.collation = collation

    @property
    def buyer_filter(self) -> str | None:
        return self.buyer_code if self.mode == "fixed" else None

    @property
    def territory_filter(self) -> str | None:
        return self.territory_name if self.mode == "fixed" else None


US_ONLY = CountryRule()

Extra = Sequence[str] | Mapping[str, Column]


def extra_columns(extra: Extra) -> dict[str, Column]:
    """Normalize extra grouping columns to ``{output name: expression}``."""
    if isinstance(extra, Mapping):
        return dict(extra)
    return {name: F.col(name) for name in extra}


def _fact_keyed(
    tables: TableSet, channel: str, rule: CountryRule, extra: Extra
) -> DataFrame:
    """Fact rows joined to territory and product hierarchy (both broadcast)."""
    fact_name, buyer_fk = FACTS[channel]
    fact = tables[fact_name].select(
        "product_key",
        F.col(buyer_fk).alias("buyer_key"),
        "sales_territory_key",
        "order_quantity",
        "sales_amount",
        *[expr.alias(name) for name, expr in extra_columns(extra).items()],
    )
    territory = territory_lookup(tables, rule.territory_filter, rule.collation)
    return fact.join(territory, "sales_territory_key").join(product_lookup(tables), "product_key")


def warehouse_lines(
    tables: TableSet,
    channel: str,
    rule: CountryRule = US_ONLY,
    extra: Extra = (),
    zip_length: int = 5,
) -> DataFrame:
    """Line-grain sales of one warehouse channel.

    Columns: OrderQuantity, Revenue, ProductKey, EnglishProductName,
    ProductSubcategoryKey, EnglishProductSubcategoryName,
    EnglishProductCategoryName, ZipCode, StateProvinceCode, BuyerKey,
    BuyerAlternateKey, SalesTerritoryCountry, CountryRegionCode, then
    ``extra`` fact columns.  Lines with a null postal code keep a null ZIP.
    """
    keyed = _fact_keyed(tables, channel, rule, extra)
    joined = join_buyers(
        keyed, tables, channel, country_code=rule.buyer_filter, zip_length=zip_length, collation=rule.collation
    )
    if rule.mode == "paired":
        joined = joined.where(F.col("buyer_country_code") == F.col("territory_country_code"))
    return joined.select(
        F.col("order_quantity").alias("OrderQuantity"),
        F.col("sales_amount").alias("Revenue"),
        F.col("product_key").alias("ProductKey"),
        F.col("english_product_name").alias("EnglishProductName"),
        F.col("product_subcategory_key").alias("ProductSubcategoryKey"),
        F.col("english_product_subcategory_name").alias("EnglishProductSubcategoryName"),
        F.col("english_product_category_name").alias("EnglishProductCategoryName"),
        "ZipCode",
        "StateProvinceCode",
        F.col("buyer_key").alias("BuyerKey"),
        F.col("buyer_alternate_key").alias("BuyerAlternateKey"),
        "SalesTerritoryCountry",
        F.col("buyer_country_code").alias("CountryRegionCode"),
        F.col("product_alternate_key").alias("ProductAlternateKey"),
        *extra_columns(extra).keys(),
    )


def warehouse_cells(
    tables: TableSet,
    channel: str,
    rule: CountryRule = US_ONLY,
    extra: Extra = (),
    zip_length: int = 5,
) -> DataFrame:
    """Partial sums of one channel per (ZipCode, extra, buyer, category).

    Lines are joined to their buyers first and summed afterwards.  While the
    buyers are few enough to broadcast, the sums are the first shuffle; beyond
    that the lines are shuffled once, by buyer key.
    Columns: ZipCode, StateProvinceCode, CountryRegionCode, *extra, buyer,
    category, units, revenue, revenue_lines, lines.
    """
    names = list(extra_columns(extra).keys())
    lines = warehouse_lines(tables, channel, rule, extra, zip_length)
    return lines.groupBy(
        "ZipCode",
        "StateProvinceCode",
        "CountryRegionCode",
        *names,
        F.col("BuyerAlternateKey").alias("buyer"),
        F.col("EnglishProductCategoryName").alias("category"),
    ).agg(
        F.sum("OrderQuantity").alias("units"),
        F.sum("Revenue").alias("revenue"),
        F.count("Revenue").alias("revenue_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def channel_cells(
    tables: TableSet, rule: CountryRule = US_ONLY, extra: Extra = (), zip_length: int = 5
) -> DataFrame:
    """Cells of both channels with a ``channel`` tag ('internet' or 'reseller')."""
    return warehouse_cells(tables, "internet", rule, extra, zip_length).withColumn(
        "channel", F.lit("internet")
    ).unionByName(
        warehouse_cells(tables, "reseller", rule, extra, zip_length).withColumn(
            "channel", F.lit("reseller")
        )
    )


def combined_cells(
    tables: TableSet, rule: CountryRule = US_ONLY, extra: Extra = (), zip_length: int = 5
) -> DataFrame:
    """Cells of both warehouse channels as one bag; buyer keys are shared."""
    return warehouse_cells(tables, "internet", rule, extra, zip_length).unionByName(
        warehouse_cells(tables, "reseller", rule, extra, zip_length)
    )


def combined_lines(tables: TableSet, extra: Extra = ()) -> DataFrame:
    """US lines of both channels as one bag, tagged with their ``Channel``."""
    internet, reseller = (
        warehouse_lines(tables, channel, extra=extra).withColumn("Channel", F.lit(channel)) for channel in FACTS
    )
    return internet.unionByName(reseller)


def zip_sums(tables: TableSet, *by: str, extra: Extra = ()) -> DataFrame:
    """US sales of both channels summed per ZIP and the line columns ``by``.

    For measures that do not count buyers: lines are summed directly at the
    grain asked for, so map-side sums leave a few rows per ZIP to shuffle.
    Lines without a ZIP are left out.
    Columns: ZipCode, *by, units, revenue, revenue_lines, lines.
    """
    lines = combined_lines(tables, extra).where(F.col("ZipCode").isNotNull())
    return lines.groupBy("ZipCode", *by).agg(
        F.sum("OrderQuantity").alias("units"),
        F.sum("Revenue").alias("revenue"),
        F.count("Revenue").alias("revenue_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


# ---------------------------------------------------------------- order entry


def _order_headers(tables: TableSet, territory_code: str | None, extra: Sequence[str]) -> DataFrame:
    wanted = ["sales_order_id", "territory_id", "bill_to_address_id", "customer_id", "online_order_flag"]
    wanted += [c for c in extra if c not in wanted]
    header = tables["order_header"].select(*wanted)
    return header.join(territory_code_lookup(tables, territory_code), "territory_id")


def order_lines(
    tables: TableSet,
    detail: DataFrame | None = None,
    territory_code: str | None = US_CODE,
    address_code: str | None = US_CODE,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Line-grain order-entry sales.

    ``detail`` defaults to order_detail as stored (copies and earlier
    versions count); pass the current lines to report on those instead.
    Columns: OrderQuantity, Revenue, ProductID, ProductSubcategoryID,
    ProductSubcategoryName, ProductCategoryID, ProductCategoryName,
    SalesTerritoryCountry, ZipCode, AccountNumber, OnlineOrderFlag, *extra.
    """
    detail = tables["order_detail"] if detail is None else detail
    lines = detail.select("sales_order_id", "product_id", "order_qty", "line_total").join(
        product_lookup(tables).withColumnRenamed("product_key", "product_id"), "product_id"
    )
    headers = _order_headers(tables, territory_code, extra)
    joined = (
        lines.join(headers, "sales_order_id")
        .join(address_lookup(tables, address_code).withColumnRenamed("address_id", "bill_to_address_id"), "bill_to_address_id")
        .join(account_lookup(tables), "customer_id")
    )
    return joined.select(
        F.col("order_qty").alias("OrderQuantity"),
        F.col("line_total").alias("Revenue"),
        F.col("product_id").alias("ProductID"),
        F.col("product_subcategory_key").alias("ProductSubcategoryID"),
        F.col("english_product_subcategory_name").alias("ProductSubcategoryName"),
        F.col("product_category_key").alias("ProductCategoryID"),
        F.col("english_product_category_name").alias("ProductCategoryName"),
        "SalesTerritoryCountry",
        "ZipCode",
        F.col("account_number").alias("AccountNumber"),
        F.col("online_order_flag").alias("OnlineOrderFlag"),
        *extra,
    )


def order_cells(
    tables: TableSet,
    detail: DataFrame | None = None,
    territory_code: str | None = US_CODE,
    address_code: str | None = US_CODE,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Partial sums of order-entry sales per (ZipCode, *extra, buyer, category).

    An order holds about one line per category, so lines are joined to their
    (territory-filtered) order headers as they are, in one sort-merge join
    on the order id; the joined lines are then reduced per (bill-to
    address, customer, category) with map-side combining, and only those
    sums meet the address and account lookups.
    """
    detail = tables["order_detail"] if detail is None else detail
    lines = (
        detail.select("sales_order_id", "product_id", "order_qty", "line_total")
        .join(
            product_lookup(tables)
            .select("product_key", "english_product_category_name")
            .withColumnRenamed("product_key", "product_id"),
            "product_id",
        )
        .select(
            "sales_order_id",
            F.col("english_product_category_name").alias("category"),
            F.col("order_qty").alias("units"),
            F.col("line_total").alias("revenue"),
            F.col("line_total").isNotNull().cast("long").alias("revenue_lines"),
            F.lit(1).cast("long").alias("lines"),
        )
    )
    headers = _order_headers(tables, territory_code, extra)
    per_party = (
        lines.join(headers, "sales_order_id")
        .groupBy("bill_to_address_id", "customer_id", "category", *extra)
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("revenue_lines").alias("revenue_lines"),
            F.sum("lines").alias("lines"),
        )
    )
    return (
        per_party.join(
            address_lookup(tables, address_code).withColumnRenamed("address_id", "bill_to_address_id"),
            "bill_to_address_id",
        )
        .join(account_lookup(tables), "customer_id")
        .select(
            "ZipCode",
            *extra,
            F.col("account_number").alias("buyer"),
            "category",
            "units",
            "revenue",
            "revenue_lines",
            "lines",
        )
    )
