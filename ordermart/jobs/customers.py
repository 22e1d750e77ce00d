"""Jobs on customers and stores that look ahead: scores and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.customers import customer_activity
from ordermart.plans.customers import customer_rfm_scores as score
from ordermart.plans.forecast import store_orders_forecast as forecast
from ordermart.plans.returns import customer_return_forecast as return_forecast
from ordermart.session import new_run_path
from ordermart.sinks import VersionedTable, materialize_table
from ordermart.sources import ShopSources


def customer_rfm_scores(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every ordering customer, scored from 1 to 5 on recency, frequency and spend."""
    table = VersionedTable(spark, target or new_run_path(spark, "customer_activity"))
    return score(materialize_table(customer_activity(ShopSources(spark, source_dir).raw("orders")), table))


def store_orders_forecast(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2026, 12, 4)) -> DataFrame:
    """Expected and actual orders per store and day for four weeks from ``first``."""
    src = ShopSources(spark, source_dir)
    return forecast(src.raw("orders"), src.raw("stores"), first)


def customer_return_forecast(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2026, 10, 3)) -> DataFrame:
    """Each customer's chance of another order within 90 days of ``first``, and whether one came."""
    return return_forecast(ShopSources(spark, source_dir).raw("orders"), first)


CUSTOMER_RFM_SCORES_SQL = """
WITH cur AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
), active AS (
    SELECT customer AS customer_id, max(ordered_at) AS last_ordered_at, count(*) AS orders, CAST(sum(order_total) AS BIGINT) AS spend
    FROM cur WHERE customer IS NOT NULL GROUP BY customer
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_ordered_at) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM active
"""
