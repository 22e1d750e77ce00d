"""Orders and revenue through changes and cancellations, in runs that stop and go on."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, normalize, sf_dir
from fixtures import raw_tables
from pyspark.sql import functions as F

from ordermart.jobs import events as je
from ordermart.sinks import VersionedTable, merge_newer
from ordermart.plans.events import EVENT_ORDER, standing_orders
from ordermart.plans.reports import order_events


def test_orders_after_cancellations_resume_after_a_stop(spark, scratch):
    folder, target = sf_dir("odd"), f"{scratch}/orders"
    je.orders_after_cancellations(spark, folder, dt.date(2027, 1, 9), target)
    assert_same_rows(je.orders_after_cancellations(spark, folder, target=target), je.ORDERS_AFTER_CANCELLATIONS_SQL, folder)
    table = VersionedTable(spark, target, key="id")
    batches = [c.batch_id for c in table.commits() if c.batch_id is not None]
    assert batches == sorted(set(batches)) and len(batches) > 20


def test_the_first_load_shuffles_all_orders_once_to_find_their_latest_events(spark, scratch, monkeypatch):
    sent = lambda day: raw_tables(spark)["orders"].withColumn("_synced_at", F.lit(f"2026-01-0{day} 00:00:00").cast("timestamp"))
    orders, none = sent(1).union(sent(2)), sent(1).limit(0)
    orders.write.parquet(f"{scratch}/shop_orders.parquet")
    none.withColumn("change_id", F.lit(1).cast("bigint")).write.parquet(f"{scratch}/shop_order_changes.parquet")
    none.select("id", "_synced_at").write.parquet(f"{scratch}/shop_order_cancellations.parquet")
    merged = []
    monkeypatch.setattr(VersionedTable, "merge", lambda table, rows, **_: merged.append(rows))
    je.apply_daily_events(spark, scratch, VersionedTable(spark, f"{scratch}/t", key="id"), last=je.FIRST_RUN)
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in merged]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert normalize(merged[0].select(*orders.columns).collect()) == normalize(sent(2).collect())


def test_the_order_of_events_does_not_matter(spark, scratch):
    folder = sf_dir("odd")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("shop_orders", "shop_order_changes", "shop_order_cancellations")]
    table = VersionedTable(spark, f"{scratch}/t", key="id")
    only = lambda kept: order_events(*[t if i in kept else t.limit(0) for i, t in enumerate(tables)])
    for batch, kept in enumerate([(2,), (1,), (2, 1), (0,)]):
        merge_newer(table, only(kept), batch, "id", EVENT_ORDER)
    assert_same_rows(standing_orders(table.read()), je.ORDERS_AFTER_CANCELLATIONS_SQL, folder)


def test_stored_revenue_follows_the_orders_and_catches_up(spark, scratch):
    folder, target = sf_dir("odd"), f"{scratch}/revenue"
    je.store_revenue_kept_current(spark, folder, dt.date(2027, 1, 5), target)
    # The orders are ahead of the revenue, as after a stop between the two.
    je.apply_daily_events(spark, folder, VersionedTable(spark, f"{target}/orders", key="id"), last=dt.date(2027, 1, 12))
    got = je.store_revenue_kept_current(spark, folder, target=target)
    assert_same_rows(got, je.STORE_REVENUE_KEPT_CURRENT_SQL, folder)
    again = je.store_revenue_kept_current(spark, folder, target=target)
    assert normalize(again.collect()) == normalize(got.collect())
    stored = VersionedTable(spark, f"{target}/revenue", key=["store_id", "month"]).read()
    recount = je.orders_after_cancellations(spark, folder, target=f"{scratch}/recount")
    assert stored.selectExpr("sum(orders)", "sum(revenue)").first() == recount.selectExpr("count(*)", "sum(order_total)").first()


def test_revenue_at_month_close_equals_a_lookup_at_every_close(spark):
    for name in ("odd", "sf0.01"):
        assert_same_rows(je.revenue_at_month_close(spark, sf_dir(name)), je.REVENUE_AT_MONTH_CLOSE_SQL, sf_dir(name))


def test_the_last_close_changes_nothing_before_it(spark):
    early = je.revenue_at_month_close(spark, sf_dir("odd"), last=dt.date(2026, 3, 1)).collect()
    every = je.revenue_at_month_close(spark, sf_dir("odd")).where("closed_on <= DATE '2026-03-01'").collect()
    assert early and normalize(early) == normalize(every)
