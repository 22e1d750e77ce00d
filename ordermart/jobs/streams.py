"""Streaming jobs: each runs its stream over everything available and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.versions import current_orders
from ordermart.session import new_run_path
from ordermart.sinks import VersionedTable
from ordermart.sources import ShopSources
from ordermart.streaming import orders as so


def _paths(spark: SparkSession, name: str, target: str | None) -> tuple[str, str]:
    root = target or new_run_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_current_orders(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest version of each order, kept by a stream over the replicated orders."""
    src = ShopSources(spark, source_dir)
    table_path, checkpoint = _paths(spark, "stream_current_orders", target)
    table = VersionedTable(spark, table_path, key="id")
    return so.current_orders_stream(
        spark, so.source_folder(src), table, checkpoint, src.identifier("orders"), max_files_per_trigger
    )


def stream_change_merge(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current orders with the change feed applied as a stream."""
    src = ShopSources(spark, source_dir)
    table_path, checkpoint = _paths(spark, "stream_change_merge", target)
    table = VersionedTable(spark, table_path, key="id")
    start = current_orders(src.raw("orders"))
    return so.change_merge_stream(
        spark, start, so.source_folder(src), table, checkpoint, src.identifier("order_changes"), max_files_per_trigger
    )


def stream_store_hourly_sales(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly order counts and totals per store from the order stream, late rows included."""
    src = ShopSources(spark, source_dir)
    table_path, checkpoint = _paths(spark, "stream_store_hourly_sales", target)
    table = VersionedTable(spark, table_path, key=["store_id", "window_start"])
    return so.store_hourly_sales_stream(
        spark, so.source_folder(src), table, checkpoint, src.identifier("orders"), max_files_per_trigger
    )


def stream_customer_totals(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running order count and spend per customer over the latest version of each order."""
    src = ShopSources(spark, source_dir)
    root = target or new_run_path(spark, "stream_customer_totals")
    orders_table = VersionedTable(spark, f"{root}/orders", key="id")
    totals_table = VersionedTable(spark, f"{root}/totals", key="customer")
    return so.customer_totals_stream(
        spark, so.source_folder(src), orders_table, totals_table, f"{root}/checkpoint", src.identifier("orders"),
        max_files_per_trigger,
    )


STREAM_CURRENT_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
"""

STREAM_CHANGE_MERGE_SQL = """
WITH start AS (
    SELECT *, -1 AS batch_id, -1 AS change_id FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
), everything AS (
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at, batch_id, change_id FROM start
    UNION ALL
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at, batch_id, change_id
    FROM shop_order_changes
)
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at
FROM everything
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, _synced_at DESC, change_id DESC) = 1
"""

STREAM_STORE_HOURLY_SALES_SQL = """
SELECT store_id, date_trunc('hour', ordered_at) AS window_start, count(*) AS orders,
       CAST(sum(order_total) AS BIGINT) AS order_total
FROM shop_orders GROUP BY 1, 2
"""

STREAM_CUSTOMER_TOTALS_SQL = """
WITH cur AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
)
SELECT customer AS customer_id, count(*) AS orders, CAST(sum(order_total) AS BIGINT) AS spend,
       max(ordered_at) AS last_ordered_at
FROM cur WHERE customer IS NOT NULL GROUP BY customer
"""
