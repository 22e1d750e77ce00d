"""Reports against their reference SQL on DuckDB, on the table copy with odd rows."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, sf_dir

from ordermart.jobs import reports as jr

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(jr) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name):
    folder = sf_dir("odd")
    assert_same_rows(getattr(jr, name)(spark, folder), getattr(jr, name.upper() + "_SQL"), folder)


def test_top_lists_are_ranked(spark):
    top = jr.top_customers_by_spend(spark, sf_dir("sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a.spend >= b.spend for a, b in zip(top, top[1:]))
    units = jr.top_products_by_units(spark, sf_dir("sf0.001")).orderBy("rank").collect()
    assert len(units) == 10


def test_orphans_and_missing_customers_on_small_example(spark):
    from fixtures import raw_tables

    from ordermart.plans import reports as r

    raw = raw_tables(spark)
    orphans = {(x.id, x.missing_order, x.missing_product) for x in r.orphan_order_items(raw["items"], raw["orders"], raw["products"]).collect()}
    assert orphans == {("i6", False, True), ("i8", True, False)}
    guests = raw["orders"].union(spark.createDataFrame([("o6", None, None, "s1", 1, None, 1)], raw["orders"].schema))
    without = {(x.id, x.reason) for x in r.orders_without_customer(guests, raw["customers"]).collect()}
    assert without == {("o5", "unknown"), ("o6", "guest")}
    lonely = [tuple(x) for x in r.customers_without_orders(raw["customers"], raw["orders"]).collect()]
    assert lonely == [("c4", "Di")]
    pairs = {(x.sku_a, x.sku_b, x.orders) for x in r.product_pairs(raw["items"]).collect()}
    assert pairs == {("A", "B", 1), ("B", "Z", 1)}
