"""Jobs that keep orders and revenue right through daily changes and cancellations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import utc_wall_time
from ordermart.plans import events as e
from ordermart.plans.reports import event_rows
from ordermart.session import new_run_path
from ordermart.sinks import VersionedTable, merge_newer
from ordermart.sources import ShopSources

# The first run takes the replicated orders alone; each later day has a run of its own.
FIRST_RUN = dt.date(2026, 12, 31)
LAST_RUN = dt.date(2027, 1, 30)


def run_number(day: dt.date) -> int:
    """The batch id of a day's run: days since 1970."""
    return (day - dt.date(1970, 1, 1)).days


def apply_daily_events(spark: SparkSession, source_dir: str, table: VersionedTable, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> list[dt.date]:
    """Bring the stored events of all orders up to the run of ``last``; returns the days that have a run.

    ``table`` holds the latest event of every order id, cancellations too: a
    cancellation stays as a marker, so an older change that arrives after it
    can't bring the order back. A run's inserted, replaced and cancelled
    orders are one commit, recorded under the run's day. Runs that are
    committed are skipped, so a stopped load goes on where it ended. The merge
    itself picks each order's latest event, so all orders are grouped once.
    """
    src = ShopSources(spark, source_dir)
    day = F.greatest(F.to_date(utc_wall_time("_synced_at")), F.lit(first + dt.timedelta(1)))
    orders, changes, cancellations = (src.raw(name) for name in ("orders", "order_changes", "order_cancellations"))
    arrived = changes.select("_synced_at").union(cancellations.select("_synced_at")).select(day.alias("day")).distinct().orderBy("day")
    days = [r.day for r in arrived.where(F.col("day") <= F.lit(last)).collect()]
    done = table.applied_batches()
    if run_number(first) not in done:
        merge_newer(table, event_rows(orders, changes.limit(0), cancellations.limit(0)), run_number(first), "id", e.EVENT_ORDER)
    for today in days:
        if run_number(today) not in done:
            sent = event_rows(orders.limit(0), changes.where(day == F.lit(today)), cancellations.where(day == F.lit(today)))
            merge_newer(table, sent, run_number(today), "id", e.EVENT_ORDER)
    return [first, *days]


def orders_after_cancellations(spark: SparkSession, source_dir: str, last: dt.date = LAST_RUN, target: str | None = None) -> DataFrame:
    """The orders after all changes and cancellations up to the run of ``last``, from a keyed table updated in daily runs."""
    table = VersionedTable(spark, target or new_run_path(spark, "orders_after_cancellations"), key="id")
    days = apply_daily_events(spark, source_dir, table, last=last)
    return e.standing_orders(table.read(table.version_of_batch(run_number(days[-1]))))


def store_revenue_kept_current(spark: SparkSession, source_dir: str, last: dt.date = LAST_RUN, target: str | None = None) -> DataFrame:
    """What each day's run changed in the stored revenue per store and month.

    Each run takes the old versions of the orders it touched off their store
    and month and adds the new ones, so no other order is read. The revenue of
    a run follows from the two committed order versions around it; a load that
    stopped between the two tables therefore catches up without counting twice.
    """
    root = target or new_run_path(spark, "store_revenue")
    orders = VersionedTable(spark, f"{root}/orders", key="id")
    revenue = VersionedTable(spark, f"{root}/revenue", key=["store_id", "month"], buckets=1)
    days = apply_daily_events(spark, source_dir, orders, last=last)
    for today in days:
        if run_number(today) in revenue.applied_batches():
            continue
        version = orders.version_of_batch(run_number(today))
        sent, before = orders.read_commit(version), None
        if version:
            before = orders.read_near(sent, version - 1).join(sent.select("id"), "id", "left_semi")
        stored = revenue.read() if revenue.exists() else None
        revenue.merge(e.moved_revenue(stored, e.revenue_moves(before, sent), today), batch_id=run_number(today))
    return revenue.read_commit(*[revenue.version_of_batch(run_number(day)) for day in days])


def revenue_at_month_close(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2025, 2, 1), last: dt.date = dt.date(2027, 2, 1)
) -> DataFrame:
    """Revenue of each month as it was known at every month's close from ``first`` to ``last``."""
    src = ShopSources(spark, source_dir)
    return e.revenue_at_month_close(src.raw("orders"), src.raw("order_changes"), src.raw("order_cancellations"), first, last)


def _events_sql(until: str) -> str:
    """The latest event of every order among those that arrived before ``until``; ``source`` 2 is a cancellation."""
    columns = "id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at"
    return f"""
    SELECT * FROM (
        SELECT {columns}, 0 AS source, 0 AS change_id FROM shop_orders
        UNION ALL SELECT {columns}, 1, change_id FROM shop_order_changes
        UNION ALL SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, _synced_at, 2, 0 FROM shop_order_cancellations
    ) WHERE _synced_at < {until}
    QUALIFY row_number() OVER (PARTITION BY {{keys}}id ORDER BY _synced_at DESC, source DESC, change_id DESC) = 1
    """


ORDERS_AFTER_CANCELLATIONS_SQL = f"""
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at
FROM ({_events_sql("TIMESTAMPTZ '2027-01-31 00:00:00+00'").format(keys="")}) WHERE source < 2
"""

_EVENTS_BY_DAY = _events_sql("day + INTERVAL 1 DAY").format(keys="day, ").replace(") WHERE", ") CROSS JOIN days WHERE (source = 0 OR day > DATE '2026-12-31') AND", 1)

STORE_REVENUE_KEPT_CURRENT_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-12-31', DATE '2027-01-30', INTERVAL 1 DAY)) AS DATE) AS day),
known AS ({_EVENTS_BY_DAY}),
counted AS (
    SELECT day, store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS orders, sum(order_total) AS revenue
    FROM known WHERE source < 2 GROUP BY ALL
),
every AS (
    SELECT d.day, g.store_id, g.month, coalesce(c.orders, 0) AS orders, coalesce(c.revenue, 0) AS revenue
    FROM days d CROSS JOIN (SELECT DISTINCT store_id, month FROM counted) g
    LEFT JOIN counted c ON c.day = d.day AND c.store_id IS NOT DISTINCT FROM g.store_id AND c.month = g.month
),
compared AS (
    SELECT *, coalesce(lag(orders) OVER w, 0) AS had_orders, coalesce(lag(revenue) OVER w, 0) AS had_revenue
    FROM every WINDOW w AS (PARTITION BY store_id, month ORDER BY day)
)
SELECT day AS run_date, store_id, month, orders, CAST(revenue AS BIGINT) AS revenue, CAST(revenue - had_revenue AS BIGINT) AS revenue_change
FROM compared WHERE orders != had_orders OR revenue != had_revenue
"""

_EVENTS_BY_CLOSE = _events_sql("closed_on").format(keys="closed_on, ").replace(") WHERE", ") CROSS JOIN closes WHERE", 1)

REVENUE_AT_MONTH_CLOSE_SQL = f"""
WITH closes AS (SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2027-02-01', INTERVAL 1 MONTH)) AS DATE) AS closed_on),
known AS ({_EVENTS_BY_CLOSE})
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, closed_on, count(*) AS orders, CAST(sum(order_total) AS BIGINT) AS revenue
FROM known WHERE source < 2 AND date_trunc('month', ordered_at) < closed_on GROUP BY ALL
"""
