"""Orders and revenue as they follow from changes and cancellations, run by run or close by close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import month_start, utc_wall_time
from ordermart.plans.reports import order_events

ORDER_COLUMNS = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total", "_synced_at"]
# Which event of an order came last: at the same time a cancellation beats a change, a change beats the first load.
EVENT_ORDER = ["_synced_at", "source", "change_id"]


def standing_orders(events: DataFrame) -> DataFrame:
    """The orders among the latest events: those whose latest event is no cancellation."""
    return events.where("source < 2").select(*ORDER_COLUMNS)


def revenue_moves(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """What a run changed per store and month: the old rows of its orders taken off, the new ones added.

    Both inputs are latest events; ``before`` holds those that ``after``
    replaces. Groups in which neither orders nor revenue changed are left out.
    """
    signed = after.withColumn("sign", F.lit(1))
    if before is not None:
        signed = signed.unionByName(before.withColumn("sign", F.lit(-1)))
    moves = (
        signed.where("source < 2")
        .groupBy("store_id", month_start("ordered_at").alias("month"))
        .agg(F.sum("sign").alias("orders_change"), F.sum(F.col("sign") * F.col("order_total")).alias("revenue_change"))
    )
    return moves.where("orders_change != 0 OR revenue_change != 0")


def moved_revenue(stored: DataFrame | None, moves: DataFrame, run_date: dt.date) -> DataFrame:
    """The new rows of the revenue table for the groups that a run changed."""
    if stored is None:
        found = moves.withColumns({"had_orders": F.lit(0), "had_revenue": F.lit(0)})
    else:
        known = stored.select(F.col("store_id").alias("_store"), F.col("month").alias("_month"), F.col("orders").alias("had_orders"), F.col("revenue").alias("had_revenue"))
        found = moves.join(known, F.col("store_id").eqNullSafe(F.col("_store")) & (F.col("month") == F.col("_month")), "left")
    total = lambda name: (F.coalesce(f"had_{name}", F.lit(0)) + F.col(f"{name}_change")).cast("bigint").alias(name)
    return found.select(F.lit(run_date).alias("run_date"), "store_id", "month", total("orders"), total("revenue"), F.col("revenue_change").cast("bigint").alias("revenue_change"))


def revenue_at_month_close(orders: DataFrame, changes: DataFrame, cancellations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders and revenue per month, as known at the start of every month from ``first`` to ``last``.

    Each version of an order adds to its month from the first close after it
    arrived, and is taken off again at the first close after it was replaced.
    Running sums over the closes of a month then give what was known at each,
    so an order counts twice at most, however many closes it stood through.
    """
    closing = lambda moment: F.greatest(F.add_months(F.trunc(F.to_date(utc_wall_time(moment)), "month"), 1), F.lit(first))
    replaced = F.lead("_synced_at").over(Window.partitionBy("id").orderBy("_synced_at"))
    versions = (
        order_events(orders, changes, cancellations)
        .select("id", "_synced_at", "source", "ordered_at", "order_total", replaced.alias("replaced"))
        .where("source < 2")
        .select(month_start("ordered_at").alias("month"), "order_total", closing("_synced_at").alias("known"), closing("replaced").alias("gone"), "replaced")
        .where((F.col("gone") > F.col("known")) | F.col("replaced").isNull())
    )
    moves = F.array(
        F.struct(F.col("known").alias("closed_on"), F.lit(1).alias("sign")),
        F.struct(F.when(F.col("replaced").isNotNull(), F.col("gone")).alias("closed_on"), F.lit(-1).alias("sign")),
    )
    dated = (
        versions.select("month", "order_total", F.explode(moves).alias("move"))
        .groupBy("month", F.col("move.closed_on").alias("closed_on"))
        .agg(F.sum("move.sign").alias("orders"), F.sum(F.col("move.sign") * F.col("order_total")).alias("revenue"))
        .where(F.col("closed_on") <= F.lit(last))
    )
    closes = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("closed_on")
    every = dated.select("month").distinct().select("month", closes)
    so_far = Window.partitionBy("month").orderBy("closed_on")
    known = every.join(dated, ["month", "closed_on"], "left").select(
        "month", "closed_on", *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in ("orders", "revenue")]
    )
    return known.where((F.col("month") < F.col("closed_on")) & (F.col("orders") > 0))
