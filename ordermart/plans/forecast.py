"""Daily orders per store, expected and actual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.versions import current_orders

# The model learns from this many days before the first forecast day.
LEARN_DAYS = 84
# A weekday differs from the trend only as far as more orders than these say so.
PRIOR_ORDERS = 50


def store_orders_forecast(orders: DataFrame, stores: DataFrame, first: dt.date, days: int = 28) -> DataFrame:
    """Expected and actual orders of every store for ``days`` days from ``first``.

    Each store has a straight trend through its daily orders, days without
    any included, since it opened but at most ``LEARN_DAYS`` back. A factor per
    weekday multiplies it. Only orders before ``first`` are learned from. A
    store without a past is expected to have no orders.
    """
    daily = current_orders(orders, "store_id", "ordered_at").groupBy("store_id", F.to_date("ordered_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    ids = stores.select(F.col("id").alias("store_id"), "opened_at").distinct()
    start, last = F.lit(first - dt.timedelta(LEARN_DAYS)), F.lit(first - dt.timedelta(1))
    opened = F.greatest(start, F.coalesce("opened_at", start))
    past = ids.where(opened <= last).select("store_id", F.explode(F.sequence(opened, last)).alias("day"))
    past = past.join(daily, ["store_id", "day"], "left").fillna(0, ["n"]).withColumn("at", F.datediff("day", F.lit(first)))

    trend = past.groupBy("store_id").agg(F.avg("n").alias("level"), F.avg("at").alias("middle"), F.coalesce(F.regr_slope("n", "at"), F.lit(0.0)).alias("slope"))
    on_trend = F.greatest(F.col("level") + F.col("slope") * (F.col("at") - F.col("middle")), F.lit(0.0))
    factor = (F.sum("n") + PRIOR_ORDERS) / (F.sum(on_trend) + PRIOR_ORDERS)
    weekdays = past.join(trend, "store_id").groupBy("store_id", F.weekday("day").alias("weekday")).agg(factor.alias("factor"))

    ahead = ids.select("store_id", F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days - 1)))).alias("day"))
    ahead = ahead.withColumns({"at": F.datediff("day", F.lit(first)), "weekday": F.weekday("day")})
    found = ahead.join(trend, "store_id", "left").join(weekdays, ["store_id", "weekday"], "left").join(daily, ["store_id", "day"], "left")
    expected = F.coalesce(on_trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return found.select("store_id", "day", F.when(F.col("level").isNull(), 0.0).otherwise(expected).alias("forecast_orders"), F.coalesce("n", F.lit(0)).cast("bigint").alias("actual_orders"))
