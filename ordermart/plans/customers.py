"""Scores of customers by how lately, how often and for how much they order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import wall_micros
from ordermart.operators.ranking import total_before
from ordermart.operators.versions import current_orders

LEVELS = 5
# Score column -> the whole number it grades.
GRADED = {"recency_score": "last_micros", "frequency_score": "orders", "monetary_score": "spend"}


def customer_activity(raw_orders: DataFrame) -> DataFrame:
    """Last order, number of orders and spend per customer id of the current orders; guests are left out."""
    named = current_orders(raw_orders, "customer", "ordered_at", "order_total").where(F.col("customer").isNotNull())
    activity = named.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("ordered_at").alias("last_ordered_at"), F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend")
    )
    return activity.withColumn("last_micros", wall_micros("last_ordered_at"))


def score_from(values: DataFrame, column: str, n: int, levels: int = LEVELS) -> Column:
    """The score from 1 to ``levels`` of a column's value among ``n`` rows; equal values score alike.

    A value's rank is the number of rows with a lower one: a running total
    over the counts of the distinct values. The lowest value of each score,
    at most ``levels`` numbers, then decides all rows without another join.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    ranked = total_before(counts, F.col("rows"), column, name="lower")
    score = (F.lit(1) + F.floor(F.col("lower") * levels / F.lit(max(n, 1)))).cast("int")
    starts = ranked.groupBy(score.alias("score")).agg(F.min(column).alias("start")).collect()
    reached = [F.when(F.col(column) >= F.lit(r.start), F.lit(r.score)) for r in starts]
    return F.greatest(*reached, F.lit(1), F.lit(1)).cast("int")


def customer_rfm_scores(activity: DataFrame) -> DataFrame:
    """``activity`` with its three scores. It is read several times, so store it first."""
    n = activity.count()
    return activity.select(
        "customer_id", "last_ordered_at", "orders", "spend", *[score_from(activity, column, n).alias(name) for name, column in GRADED.items()]
    )
