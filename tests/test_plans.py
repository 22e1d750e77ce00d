"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from conftest import sf_dir

from ordermart.jobs import models as jm
from ordermart.jobs import reports as jr


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    jm.int_order_items,
    jm.fct_orders,
    jm.dim_customers,
    jr.product_pairs,
    jr.customer_cohort_retention,
    jr.store_daily_revenue,
    jr.orders_without_customer,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, job):
    text = formatted_plan(job(spark, sf_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_scans_read_only_needed_columns(spark):
    text = formatted_plan(jm.dim_customers(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        for unused in ("_synced_at", "description", "perishable", "store_id", "subtotal"):
            assert unused not in schema


def test_unused_cost_join_is_dropped_from_dimension(spark):
    text = formatted_plan(jm.dim_customers(spark, sf_dir("sf0.001")))
    assert "shop_supplies" not in text


def test_catalog_lookups_are_broadcast(spark):
    text = formatted_plan(jm.int_order_items(spark, sf_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 2
