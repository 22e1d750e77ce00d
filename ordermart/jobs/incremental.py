"""Incremental jobs: merge change batches into keyed order tables.

Each job keeps its table in a ``VersionedTable`` under the session's shared
storage folder (or ``target``), so a run that stops part-way leaves the last
committed version readable and the next run resumes after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import near_keys
from ordermart.operators.upsert import guard_keys, upsert, validate_batch
from ordermart.plans import incremental as inc
from ordermart.plans import staging as s
from ordermart.session import new_run_path
from ordermart.sinks import VersionedTable
from ordermart.sources import ShopSources

LAST_BATCH = 30


def orders_upsert(spark: SparkSession, source_dir: str, batch_id: int = 1, target: str | None = None) -> DataFrame:
    """Merge one change batch into the raw orders on order id, as a new table version.

    The stored table starts as the raw orders, repeats included. The batch
    keeps one row per id (the latest change); a batch with a null id is
    rejected before anything is written.
    """
    src = ShopSources(spark, source_dir)
    raw = src.raw("orders")
    table = VersionedTable(spark, target or new_run_path(spark, "orders_upsert"), key="id")
    if not table.exists():
        table.replace(raw)
    stored = table.read()
    batch = inc.change_batch(src.raw("order_changes"), batch_id, stored.columns)
    validate_batch(batch, "id", list(stored.columns))
    table.merge(batch, batch_id=batch_id)
    return table.read()


def load_orders_table(
    spark: SparkSession,
    source_dir: str,
    table: VersionedTable,
    last_batch: int = LAST_BATCH,
    on_batch=None,
) -> DataFrame:
    """Create the keyed orders table if needed, then apply batches 1..``last_batch`` in order.

    Each batch is one atomic delta commit that records its batch id, so a
    rerun skips what is committed and resumes at the first batch that is
    not. A batch is one row per order id by construction; a null id fails
    its write, so nothing of that batch is committed. A table that already
    holds later batches is returned as it was after ``last_batch``.
    ``on_batch(batch_id, before, batch)`` is called before each commit.
    """
    src = ShopSources(spark, source_dir)
    if not table.exists():
        table.replace(inc.initial_orders(src.raw("orders")), batch_id=0)
    applied = table.applied_batches()
    changes = src.raw("order_changes")
    for batch_id in range(1, last_batch + 1):
        if batch_id in applied:
            continue
        batch = guard_keys(inc.change_batch(changes, batch_id), "order_id")
        if on_batch is not None:
            on_batch(batch_id, table.read(), batch)
        table.merge(batch, batch_id=batch_id)
    return table.read(table.version_of_batch(last_batch))


def orders_incremental_load(
    spark: SparkSession, source_dir: str, last_batch: int = LAST_BATCH, target: str | None = None
) -> DataFrame:
    """The keyed orders table after the initial load and change batches 1..``last_batch``."""
    table = VersionedTable(spark, target or new_run_path(spark, "orders_incremental"), key="order_id")
    return load_orders_table(spark, source_dir, table, last_batch)


class StoredDimension:
    """The customer dimension kept under ``root``, next to the orders table that it reflects.

    The stored table has one row per customer. Each version holds only rows
    that changed, and records the batch of order changes that it reflects and
    a mark of the items and products that it was computed from.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        self.spark, self.source_dir = spark, source_dir
        self.orders = VersionedTable(spark, f"{root}/orders", key="order_id")
        self.table = VersionedTable(spark, f"{root}/dim_customers", key="customer_id")
        src = ShopSources(spark, source_dir)
        self.changes = src.raw("order_changes")
        self.customers = s.stg_customers(src.raw("customers"))
        self.items = s.stg_order_items(src.raw("items"))
        self.products = s.stg_products(src.raw("products"))
        self.supplies = s.stg_supplies(src.raw("supplies"))
        # What else the rows depend on: the catalog part and the customers part of the mark that each version keeps.
        self.catalog = inc.content_mark(self.items, self.products.select("product_id", "product_price"))
        self.people = inc.content_mark(self.customers)

    def refresh(self, batch: int) -> DataFrame:
        """The dimension after ``batch``, stored as a new version unless a later batch is stored already.

        Recomputed are the customers whose orders changed since the last
        version at or before the batch (old and new owners), and new or renamed
        ones; all, if items or products changed.
        """
        orders, items, people, mark = self.orders_after(batch), self.items, self.customers, f"{self.catalog} {self.people}"
        done = [b for b in self.table.applied_batches() if b <= batch]
        if not done:
            changed = inc.dimension_changes(None, people, orders, items, self.products, self.supplies)
            if self.table.exists():
                return changed
            self.table.replace(changed, batch, note=mark)
            return self.table.read()
        version = self.table.version_of_batch(max(done))
        known = former = self.table.read(version)
        catalog, former_people = next(c for c in self.table.commits() if c.version == version).note.split(" ")
        kept = []
        if catalog == self.catalog:
            sent = self.changes.where((F.col("batch_id") > max(done)) & (F.col("batch_id") <= batch)).transform(inc.as_order_table)
            before = self.orders.read_near(sent, self.orders.version_of_batch(max(done)))
            touched = inc.touched_customers(before, sent)
            if former_people != self.people:
                touched = touched.union(inc.new_or_renamed(self.customers, known))
            # The large tables are filtered where they lie, by the keys in question, before anything is shuffled.
            touched = touched.distinct().persist()
            number = touched.count()
            orders = self.orders.read_where(touched, "customer_id", number, self.orders.version_of_batch(batch))
            orders = orders.select("order_id", "customer_id", "ordered_at", "order_total").persist()
            people = near_keys(people, touched, ["customer_id"], number).join(touched, "customer_id", "left_semi")
            items = near_keys(items, orders, ["order_id"], orders.count())
            former = self.table.read_where(touched, "customer_id", number, version)
            kept = [touched, orders]
        changed = inc.dimension_changes(former, people, orders, items, self.products, self.supplies)
        if batch < max(self.table.applied_batches()):
            return upsert(known, changed, "customer_id")
        self.table.merge(changed, batch, note=mark)
        for rows in kept:
            rows.unpersist()
        return self.table.read()

    def orders_after(self, batch: int) -> DataFrame:
        return load_orders_table(self.spark, self.source_dir, self.orders, batch)


def dim_customers_after_changes(
    spark: SparkSession, source_dir: str, last_batch: int = LAST_BATCH, target: str | None = None
) -> DataFrame:
    """The customer dimension on the orders table after the change batches, refreshing only what changed.

    With a stored ``target``, a run starts from its newest version up to
    ``last_batch``, also when a former run merged orders but stopped before it
    refreshed the dimension. New customers, items and prices are followed too.
    """
    stored = StoredDimension(spark, source_dir, target or new_run_path(spark, "dim_customers_after_changes"))
    if not stored.table.exists():
        stored.refresh(0)
    return inc.dimension_rows(stored.refresh(last_batch), stored.customers)


def dim_customers_history(
    spark: SparkSession, source_dir: str, last_batch: int = LAST_BATCH, target: str | None = None, start: dt.date = dt.date(2026, 12, 31)
) -> DataFrame:
    """Each state of each customer over the versions of the dimension, with the dates when it was valid.

    One version is committed per batch of order changes, the first without
    any and dated ``start``. The history is read from what these versions
    wrote; a stopped load goes on after its last version.
    """
    stored = StoredDimension(spark, source_dir, target or new_run_path(spark, "dim_customers_history"))
    for batch in range(last_batch + 1):
        if batch not in stored.table.applied_batches():
            stored.refresh(batch)
    return inc.dimension_periods(stored.table.read_batches(last_batch), start)


_LATEST_CHANGES = """
SELECT * FROM shop_order_changes WHERE batch_id = {b}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC, change_id DESC) = 1
"""

ORDERS_UPSERT_SQL = f"""
WITH batch AS ({_LATEST_CHANGES.format(b=1)})
SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = o.id)
UNION ALL
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at FROM batch
"""


def incremental_load_sql(last_batch: int = LAST_BATCH) -> str:
    """Reference SQL: the latest row per order id across the initial load and batches."""
    return f"""
WITH base AS (
    SELECT *, 0 AS batch_id, 0 AS change_id FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
), changes AS (
    SELECT * FROM shop_order_changes WHERE batch_id BETWEEN 1 AND {last_batch}
    QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY _synced_at DESC, change_id DESC) = 1
), everything AS (
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at, batch_id FROM base
    UNION ALL
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at, batch_id FROM changes
)
SELECT id AS order_id, customer AS customer_id, ordered_at, store_id, subtotal, tax_paid, order_total,
       _synced_at AS synced_at
FROM everything
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1
"""


ORDERS_INCREMENTAL_LOAD_SQL = incremental_load_sql()


def dim_after_changes_sql(last_batch: int = LAST_BATCH) -> str:
    """Reference SQL: the customer dimension computed from scratch on the loaded orders."""
    return f"""
WITH orders AS ({incremental_load_sql(last_batch)}),
costs AS (SELECT id AS product_id, CAST(sum(cost) AS BIGINT) AS supply_cost FROM shop_supplies GROUP BY id),
items AS (
    SELECT i.id AS order_item_id, i.order_id, p.price AS product_price
    FROM shop_order_items i
    LEFT JOIN orders o ON i.order_id = o.order_id
    LEFT JOIN shop_products p ON i.sku = p.sku
),
summary AS (
    SELECT o.customer_id, count(DISTINCT o.order_id) AS n, min(o.ordered_at) AS first_at, max(o.ordered_at) AS last_at,
           CAST(sum(i.product_price) AS BIGINT) AS pretax, CAST(sum(o.order_total) AS BIGINT) AS spend
    FROM orders o LEFT JOIN items i ON o.order_id = i.order_id
    GROUP BY o.customer_id
)
SELECT c.id AS customer_id, c.name AS customer_name, s.n AS count_lifetime_orders,
       s.first_at AS first_ordered_at, s.last_at AS last_ordered_at,
       s.pretax AS lifetime_spend_pretax, s.spend AS lifetime_spend,
       CASE WHEN s.n > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM shop_customers c LEFT JOIN summary s ON c.id = s.customer_id
"""


DIM_CUSTOMERS_AFTER_CHANGES_SQL = dim_after_changes_sql()
