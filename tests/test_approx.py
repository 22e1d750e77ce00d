"""Approximate aggregates held against exact answers."""

from __future__ import annotations

import collections

import pytest
from conftest import duck, sf_dir

from ordermart.jobs import approx as ja


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_customers_within_bounds(spark, folder):
    path = sf_dir(folder)
    got = {(r.store_id, r.month): r.customers for r in ja.approx_distinct_customers_by_store_month(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(path).execute(ja.EXACT_DISTINCT_CUSTOMERS_SQL).fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_customers_by_period_from_stored_sketches(spark, folder):
    path = sf_dir(folder)
    got = {tuple(r)[:4]: r.customers for r in ja.daily_customer_sketches(spark, path).collect()}
    exact = {r[:4]: r[4] for r in duck(path).execute(ja.EXACT_CUSTOMERS_BY_PERIOD_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_within_rank_error(spark, folder):
    path = sf_dir(folder)
    totals = collections.defaultdict(list)
    for store, total in duck(path).execute(ja.CURRENT_ORDER_TOTALS_SQL).fetchall():
        totals[store].append(total)
    rows = ja.approx_order_total_quantiles(spark, path).collect()
    assert {r.store_id for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r.store_id])
        n = len(values)
        assert r.orders == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert any(abs(i - p * n) <= 0.01 * n + 1 for i in ranks)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_hitters(spark, folder):
    path = sf_dir(folder)
    got = {r.sku: r.items for r in ja.approx_top_skus(spark, path).collect()}
    for sku, count, n in duck(path).execute(ja.EXACT_SKU_COUNTS_SQL).fetchall():
        if count >= 0.011 * n:
            assert abs(got[sku] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert sku not in got
