"""Keeping the orders table current from the daily change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.versions import current_orders, latest_changes, latest_per_key
from ordermart.plans import models as m

# Columns of the keyed orders table, with staging names.
ORDER_TABLE_COLUMNS = [
    "order_id",
    "customer_id",
    "ordered_at",
    "store_id",
    "subtotal",
    "tax_paid",
    "order_total",
    "synced_at",
]


def as_order_table(rows: DataFrame) -> DataFrame:
    """Raw order columns under the keyed table's names."""
    return rows.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        "ordered_at",
        "store_id",
        "subtotal",
        "tax_paid",
        "order_total",
        F.col("_synced_at").alias("synced_at"),
    )


def initial_orders(raw_orders: DataFrame) -> DataFrame:
    """The first load: one row per order id, its latest replicated version."""
    return as_order_table(current_orders(raw_orders))


def change_batch(changes: DataFrame, batch_id: int, columns: list[str] | None = None) -> DataFrame:
    """One load of the change feed, one row per order id (latest change wins)."""
    batch = latest_changes(changes.where(F.col("batch_id") == F.lit(batch_id)))
    if columns is not None:
        return batch.select(*columns)
    return as_order_table(batch)


def touched_customers(before: DataFrame, sent: DataFrame) -> DataFrame:
    """Customers whose measures a set of sent order rows can change.

    Both the customer an order had before and the one each sent row gives
    it: an order that moves leaves its first customer.
    """
    old = before.join(sent.select("order_id"), "order_id", "left_semi").select("customer_id")
    new = sent.select("customer_id")
    return old.union(new).where(F.col("customer_id").isNotNull())


def one_per_customer(customers: DataFrame) -> DataFrame:
    """Staged customers without repeats; should an id have several names, the first by order counts."""
    return customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def new_or_renamed(customers: DataFrame, dim: DataFrame) -> DataFrame:
    """Ids of the customers that the dimension lacks or has under another name."""
    known = dim.select("customer_id", F.col("customer_name").alias("known_name"), F.lit(True).alias("known"))
    differs = F.col("known").isNull() | ~F.col("customer_name").eqNullSafe(F.col("known_name"))
    return one_per_customer(customers).join(known, "customer_id", "left").where(differs).select("customer_id")


def content_mark(*tables: DataFrame) -> str:
    """A text that changes when rows of the tables are added, removed or changed, but not with their order."""
    marks = None
    for number, table in enumerate(tables):
        rows = table.select(F.xxhash64(F.lit(number), *table.columns).cast("decimal(20,0)").alias("mark"))
        marks = rows if marks is None else marks.union(rows)
    total = marks.agg(F.count("mark"), F.sum("mark")).first()
    return f"{total[0]}:{total[1]}"


def dimension_changes(
    dim: DataFrame | None, customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """The rows of the customer dimension for ``customers`` that differ from ``dim``, one per customer.

    ``orders`` has one row per order id. It and ``items`` may be limited to
    those of the customers. Told that ids don't repeat, Spark leaves out the
    join that only adds order columns to the items, as none of them is read
    here: it sums the items of an order before it shuffles them.
    """
    once = orders.dropDuplicates(["order_id"])
    fresh = m.dim_customers(one_per_customer(customers), orders, m.int_order_items(items, once, products, supplies))
    if dim is None:
        return fresh
    known = dim.select(F.struct(*fresh.columns).alias("_known"))
    same = F.col("_known.customer_id") == F.col("customer_id")
    return fresh.join(known, same, "left").where(~F.struct(*fresh.columns).eqNullSafe(F.col("_known"))).select(*fresh.columns)


def dimension_rows(dim: DataFrame, customers: DataFrame) -> DataFrame:
    """The dimension as one row per staged customer row, repeats kept."""
    return customers.join(dim.drop("customer_name"), "customer_id", "left").select(*dim.columns)


def dimension_periods(written: DataFrame, start: dt.date) -> DataFrame:
    """When each state of each customer was valid.

    ``written`` are the rows that each version of the dimension added or
    changed, with ``batch_id`` and ``version``; batch 0 is dated ``start``, the
    next ones a day later each.
    """
    columns = [c for c in written.columns if c not in ("batch_id", "version")]
    last_of_day = latest_per_key(written, ["customer_id", "batch_id"], ["version"])
    by_day = Window.partitionBy("customer_id").orderBy("batch_id")
    state = F.struct(*columns)
    changed = last_of_day.withColumn("before", F.lag(state).over(by_day)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    day = lambda batch: F.date_add(F.lit(start), batch.cast("int"))
    return changed.select(*columns, day(F.col("batch_id")).alias("valid_from"), day(F.lead("batch_id").over(by_day)).alias("valid_to"))
