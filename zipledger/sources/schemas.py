"""Declared schemas of the warehouse and order-entry tables.

Every reader checks the stored schema against these declarations before a
job starts, so a renamed column or a changed type fails loudly instead of
silently producing nulls deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(19, 4)
KEY = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_FACT_COMMON = [
    ("sales_order_number", T.StringType()),
    ("sales_order_line_number", T.IntegerType()),
    ("product_key", KEY),
]

SCHEMAS: dict[str, T.StructType] = {
    "fact_internet_sales": _schema(
        *_FACT_COMMON,
        ("customer_key", KEY),
        ("promotion_key", T.IntegerType()),
        ("currency_key", T.IntegerType()),
        ("sales_territory_key", KEY),
        ("order_date_key", T.IntegerType()),
        ("order_quantity", T.IntegerType()),
        ("unit_price", AMOUNT),
        ("unit_price_discount_pct", T.DoubleType()),
        ("sales_amount", AMOUNT),
        ("tax_amt", AMOUNT),
        ("freight", AMOUNT),
        ("order_date", T.TimestampType()),
        ("due_date", T.TimestampType()),
        ("ship_date", T.TimestampType()),
    ),
    "fact_reseller_sales": _schema(
        *_FACT_COMMON,
        ("reseller_key", KEY),
        ("employee_key", KEY),
        ("promotion_key", T.IntegerType()),
        ("currency_key", T.IntegerType()),
        ("sales_territory_key", KEY),
        ("order_date_key", T.IntegerType()),
        ("order_quantity", T.IntegerType()),
        ("unit_price", AMOUNT),
        ("unit_price_discount_pct", T.DoubleType()),
        ("sales_amount", AMOUNT),
        ("tax_amt", AMOUNT),
        ("freight", AMOUNT),
        ("carrier_tracking_number", T.StringType()),
        ("order_date", T.TimestampType()),
        ("due_date", T.TimestampType()),
        ("ship_date", T.TimestampType()),
    ),
    "dim_product": _schema(
        ("product_key", KEY),
        ("product_alternate_key", T.StringType()),
        ("product_subcategory_key", KEY),
        ("english_product_name", T.StringType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("weight", T.DoubleType()),
        ("standard_cost", AMOUNT),
        ("list_price", AMOUNT),
        ("start_date", T.TimestampType()),
        ("end_date", T.TimestampType()),
        ("status", T.StringType()),
    ),
    "dim_product_subcategory": _schema(
        ("product_subcategory_key", KEY),
        ("product_subcategory_alternate_key", T.IntegerType()),
        ("english_product_subcategory_name", T.StringType()),
        ("product_category_key", KEY),
    ),
    "dim_product_category": _schema(
        ("product_category_key", KEY),
        ("product_category_alternate_key", T.IntegerType()),
        ("english_product_category_name", T.StringType()),
        ("spanish_product_category_name", T.StringType()),
        ("french_product_category_name", T.StringType()),
    ),
    "dim_customer": _schema(
        ("customer_key", KEY),
        ("geography_key", KEY),
        ("customer_alternate_key", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("birth_date", T.DateType()),
        ("gender", T.StringType()),
        ("email_address", T.StringType()),
        ("yearly_income", AMOUNT),
        ("date_first_purchase", T.DateType()),
        ("phone", T.StringType()),
    ),
    "dim_reseller": _schema(
        ("reseller_key", KEY),
        ("geography_key", KEY),
        ("reseller_alternate_key", T.StringType()),
        ("reseller_name", T.StringType()),
        ("business_type", T.StringType()),
        ("phone", T.StringType()),
        ("number_employees", T.IntegerType()),
        ("annual_sales", AMOUNT),
        ("year_opened", T.IntegerType()),
    ),
    "dim_geography": _schema(
        ("geography_key", KEY),
        ("city", T.StringType()),
        ("state_province_code", T.StringType()),
        ("country_region_code", T.StringType()),
        ("english_country_region_name", T.StringType()),
        ("postal_code", T.StringType()),
        ("sales_territory_key", KEY),
    ),
    "dim_sales_territory": _schema(
        ("sales_territory_key", KEY),
        ("sales_territory_alternate_key", T.IntegerType()),
        ("sales_territory_region", T.StringType()),
        ("sales_territory_country", T.StringType()),
        ("sales_territory_group", T.StringType()),
        ("country_region_code", T.StringType()),
    ),
    "order_header": _schema(
        ("sales_order_id", KEY),
        ("revision_number", T.IntegerType()),
        ("order_date", T.TimestampType()),
        ("due_date", T.TimestampType()),
        ("ship_date", T.TimestampType()),
        ("status", T.IntegerType()),
        ("online_order_flag", T.BooleanType()),
        ("sales_order_number", T.StringType()),
        ("purchase_order_number", T.StringType()),
        ("customer_id", KEY),
        ("sales_person_id", KEY),
        ("territory_id", KEY),
        ("bill_to_address_id", KEY),
        ("ship_to_address_id", KEY),
        ("sub_total", AMOUNT),
        ("tax_amt", AMOUNT),
        ("freight", AMOUNT),
        ("total_due", AMOUNT),
        ("comment", T.StringType()),
        ("modified_date", T.TimestampType()),
    ),
    "order_detail": _schema(
        ("sales_order_id", KEY),
        ("sales_order_detail_id", KEY),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.IntegerType()),
        ("product_id", KEY),
        ("special_offer_id", T.IntegerType()),
        ("unit_price", AMOUNT),
        ("unit_price_discount", AMOUNT),
        ("line_total", AMOUNT),
        ("modified_date", T.TimestampType()),
    ),
    "postal_address": _schema(
        ("address_id", KEY),
        ("address_line1", T.StringType()),
        ("address_line2", T.StringType()),
        ("city", T.StringType()),
        ("state_province_code", T.StringType()),
        ("country_region_code", T.StringType()),
        ("postal_code", T.StringType()),
        ("modified_date", T.TimestampType()),
    ),
}

# Fact rows that are equal in these columns are copies of one line.
FACT_LINE_KEYS = ("sales_order_number", "sales_order_line_number")
# Order-entry rows that are equal in these columns are copies of one version of a line.
LINE_VERSION_KEYS = ("sales_order_detail_id", "modified_date")

WAREHOUSE_TABLES = (
    "fact_internet_sales",
    "fact_reseller_sales",
    "dim_product",
    "dim_product_subcategory",
    "dim_product_category",
    "dim_customer",
    "dim_reseller",
    "dim_geography",
    "dim_sales_territory",
)

ORDER_ENTRY_TABLES = ("order_header", "order_detail", "postal_address")

# What the order-entry report reads: its own tables plus the shared dimensions.
ORDER_REPORT_TABLES = (
    "order_detail",
    "order_header",
    "postal_address",
    "dim_product",
    "dim_product_subcategory",
    "dim_product_category",
    "dim_sales_territory",
    "dim_customer",
    "dim_reseller",
)

ALL_TABLES = WAREHOUSE_TABLES + ORDER_ENTRY_TABLES
