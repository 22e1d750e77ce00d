"""Customer scores against plain ranks, and the forecast's error and independence of later orders."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck, normalize, sf_dir
from pyspark.sql import functions as F

from ordermart.jobs import customers as jc
from ordermart.plans.customers import customer_rfm_scores
from ordermart.plans.forecast import store_orders_forecast
from ordermart.plans.returns import customer_return_forecast, return_rates

FIRST = dt.date(2026, 12, 4)
RETURNS_FROM = dt.date(2026, 10, 3)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_scores_equal_plain_ranks(spark, name):
    assert_same_rows(jc.customer_rfm_scores(spark, sf_dir(name)), jc.CUSTOMER_RFM_SCORES_SQL, sf_dir(name))


def test_ties_score_alike_and_empty_tables_have_no_scores(spark):
    schema = "customer_id string, last_ordered_at timestamp_ntz, orders bigint, spend bigint, last_micros bigint"
    day = dt.datetime(2026, 1, 1)
    same = spark.createDataFrame([(str(i), day, 1, i // 9, 7) for i in range(10)], schema)
    rows = customer_rfm_scores(same).collect()
    assert {r.recency_score for r in rows} == {r.frequency_score for r in rows} == {1}
    assert sorted(r.monetary_score for r in rows) == [1] * 9 + [5]
    assert customer_rfm_scores(same.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_week_repeated(spark, name):
    folder = sf_dir(name)
    rows = jc.store_orders_forecast(spark, folder).collect()
    counts = {
        (s, d): n
        for s, d, n in duck(folder).execute(
            "SELECT store_id, CAST(ordered_at AS DATE), count(*) FROM (SELECT * FROM shop_orders"
            " QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1) GROUP BY ALL"
        ).fetchall()
    }
    assert len(rows) == len({(r.store_id, r.day) for r in rows}) == 14 * 28
    assert all(r.actual_orders == counts.get((r.store_id, r.day), 0) and r.forecast_orders >= 0 for r in rows)
    week_before = lambda day: FIRST - dt.timedelta(7 - (day - FIRST).days % 7)
    repeated = sum((counts.get((r.store_id, week_before(r.day)), 0) - r.actual_orders) ** 2 for r in rows)
    assert sum((r.forecast_orders - r.actual_orders) ** 2 for r in rows) <= 0.7 * repeated


def test_forecast_does_not_see_later_orders(spark):
    orders, stores = (spark.read.parquet(f"{sf_dir('sf0.01')}/shop_{t}.parquet") for t in ("orders", "stores"))
    new = spark.createDataFrame([("new", dt.date(2026, 12, 20), 0.1)], "id string, opened_at date, tax_rate double")
    stores = stores.drop("name").unionByName(new)
    forecast = lambda some: normalize(store_orders_forecast(some, stores, FIRST).drop("actual_orders").collect())
    everything = forecast(orders)
    assert everything == forecast(orders.where(F.to_date("ordered_at") < F.lit(FIRST)))
    assert {r[2] for r in everything if r[0] == ("s", "new")} == {("n", 0.0)}


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_return_chances_beat_the_true_share(spark, name):
    orders = spark.read.parquet(f"{sf_dir(name)}/shop_orders.parquet")
    rows = customer_return_forecast(orders, RETURNS_FROM).collect()
    want = duck(sf_dir(name)).execute(
        "SELECT customer, bool_or(CAST(ordered_at AS DATE) BETWEEN DATE '2026-10-03' AND DATE '2026-12-31') FROM"
        " (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1)"
        " WHERE customer IS NOT NULL GROUP BY customer HAVING min(ordered_at) < '2026-10-03'"
    ).fetchall()
    assert sorted((r.customer_id, r.returned) for r in rows) == sorted(want)
    share = sum(r.returned for r in rows) / len(rows)
    assert sum((r.return_chance - r.returned) ** 2 for r in rows) <= 0.9 * len(rows) * share * (1 - share)
    earlier = customer_return_forecast(orders.where(F.col("ordered_at") < F.lit(RETURNS_FROM)), RETURNS_FROM).collect()
    assert {r.customer_id: r.return_chance for r in earlier} == {r.customer_id: r.return_chance for r in rows}


def test_return_rates_of_few_customers():
    assert {rate for *_, rate in return_rates({})} == {0.5}
    rates = {(orders, age): rate for orders, age, rate in return_rates({(1, 2): (1000, 900), (0, 8): (1000, 100)})}
    assert rates[1, 2] > 0.89 and rates[0, 8] < 0.11 and rates[3, 3] == pytest.approx(0.5)
