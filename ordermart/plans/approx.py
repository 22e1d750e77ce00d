"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are mergeable per-partition summaries, so they aggregate map-side
and a hot key costs one partial summary per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import month_start
from ordermart.operators.versions import current_orders

# HLL sketch size (2^14 buckets): about 0.8% relative standard error, and
# exact up to a few thousand values because small sketches keep the hashes.
HLL_LG_CONFIG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_store_month(orders: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct customers per store and month, from HLL sketches.

    The sketches are mergeable, so a daily or per-file sketch can be stored
    and rolled up to any period without rereading orders.
    """
    sketches = (
        orders.where(F.col("customer").isNotNull())
        .groupBy("store_id", month_start("ordered_at").alias("month"))
        .agg(F.hll_sketch_agg("customer", lg_config_k).alias("sketch"))
    )
    return sketches.select("store_id", "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers"))


def daily_sketches(orders: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """One mergeable sketch of customer ids per store and day."""
    named = orders.where(F.col("customer").isNotNull())
    return named.groupBy("store_id", F.to_date("ordered_at").alias("day")).agg(F.hll_sketch_agg("customer", lg_config_k).alias("sketch"))


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct customers per day, week and month, per store and of all stores, from daily sketches alone."""
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")]
    periods.append(F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    scopes = [
        F.struct(F.lit("store").alias("scope"), F.col("store_id")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("store_id")),
    ]
    spread = sketches.select(F.explode(F.array(*periods)).alias("p"), F.array(*scopes).alias("scopes"), "sketch")
    spread = spread.select("p.*", F.explode("scopes").alias("s"), "sketch").select("s.*", "period", "period_start", "sketch")
    return spread.groupBy("scope", "store_id", "period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("customers")
    )


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order totals per store."""
    qs = F.percentile_approx("order_total", list(QUANTILES), accuracy)
    out = current_orders(orders, "store_id", "order_total").groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), qs.alias("q"))
    return out.select(
        "store_id",
        "orders",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_skus(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes on at least ``share`` of the item rows, with their counts.

    Counts per code aggregate map-side, so each task sends one partial count
    per code it saw; the codes form a catalog, so this is as cheap as any
    sketch and its counts are exact. The threshold uses the total row count,
    which is the sum of the same counts (rows without a code included).
    """
    counts = items.groupBy("sku").agg(F.count(F.lit(1)).alias("items"))
    total = counts.agg(F.sum("items")).scalar()
    return counts.where(F.col("sku").isNotNull() & (F.col("items") >= F.lit(share) * total))
