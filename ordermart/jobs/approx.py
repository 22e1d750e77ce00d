"""Approximate aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import approx as a
from ordermart.session import new_run_path
from ordermart.sinks import VersionedTable, materialize_table
from ordermart.sources import ShopSources


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.approx_distinct_customers_by_store_month(ShopSources(spark, source_dir).raw("orders"))


def daily_customer_sketches(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store a sketch of the customers of each store and day, then count customers per period from these."""
    table = VersionedTable(spark, target or new_run_path(spark, "daily_customer_sketches"))
    return a.customers_by_period(materialize_table(a.daily_sketches(ShopSources(spark, source_dir).raw("orders")), table))


def approx_order_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.approx_order_total_quantiles(ShopSources(spark, source_dir).raw("orders"))


def approx_top_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.approx_top_skus(ShopSources(spark, source_dir).raw("items"))


# Exact answers the estimates are held against.
EXACT_DISTINCT_CUSTOMERS_SQL = """
SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(DISTINCT customer) AS customers
FROM shop_orders WHERE customer IS NOT NULL GROUP BY 1, 2
"""

EXACT_CUSTOMERS_BY_PERIOD_SQL = """
WITH named AS (SELECT store_id, customer, CAST(ordered_at AS DATE) AS day FROM shop_orders WHERE customer IS NOT NULL),
scoped AS (SELECT 'store' AS scope, * FROM named UNION ALL SELECT 'all', NULL, customer, day FROM named),
dated AS (
    SELECT *, 'day' AS period, day AS period_start FROM scoped
    UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM scoped
    UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM scoped
)
SELECT scope, store_id, period, period_start, count(DISTINCT customer) AS customers FROM dated GROUP BY ALL
"""

EXACT_SKU_COUNTS_SQL = """
SELECT sku, count(*) AS items, (SELECT count(*) FROM shop_order_items) AS n
FROM shop_order_items WHERE sku IS NOT NULL GROUP BY sku
"""

CURRENT_ORDER_TOTALS_SQL = """
SELECT store_id, order_total FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
"""
