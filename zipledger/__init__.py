"""Sales analytics by postal code on Spark.

From a dimensional sales warehouse (internet and reseller facts in a
snowflake of dimensions) or from the normalized order-entry tables it is
loaded from, build line-level sales detail and report each ZIP code's
distinct buyers, average line revenue, total revenue and best-selling
product category; reconcile the two models, audit data quality, keep
reports current incrementally or as streams, and export the results.
"""

__version__ = "0.1.0"
