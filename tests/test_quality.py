"""Checks, freshness, tags, schema checks and profiles."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from conftest import assert_same_rows, duck, sf_dir
from fixtures import raw_tables

from ordermart.jobs import quality as jq
from ordermart.operators import quality as q
from ordermart.plans import models as m
from ordermart.plans import staging as s


def test_not_null_and_unique_on_small_ids(spark):
    df = spark.createDataFrame([("c1",), ("c1",), ("c2",), (None,), (None,)], "id string")
    assert q.check_not_null(df, "id").count() == 2
    assert [tuple(r) for r in q.check_unique(df, "id").collect()] == [("c1", 2)]


def test_unique_is_exact(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), ("a",)], "id string")
    assert [tuple(r) for r in q.check_unique(df, "id").collect()] == [("a", 2)]


def test_suite_passes_on_clean_and_fails_on_dirty(spark):
    raw = raw_tables(spark)
    clean = q.check_suite({"shop_customers": raw["customers"], "shop_orders": raw["orders"]})
    assert {(r.check_name, r.failures, r.status) for r in clean.collect()} == {("not_null", 0, "pass"), ("unique", 0, "pass")}
    dirty_customers = raw["customers"].union(spark.createDataFrame([("c1", "Ada"), (None, "Nobody")], raw["customers"].schema))
    dirty = q.check_suite({"shop_customers": dirty_customers, "shop_orders": raw["orders"]}).collect()
    got = {(r.table_name, r.check_name): (r.failures, r.status) for r in dirty}
    assert got[("shop_customers", "not_null")] == (1, "fail")
    assert got[("shop_customers", "unique")] == (1, "fail")
    assert got[("shop_orders", "unique")] == (0, "pass")


def test_duplicate_injection_fails_unique(spark):
    raw = raw_tables(spark)
    st = {k: getattr(s, f"stg_{'order_items' if k == 'items' else k}")(v) for k, v in raw.items()}
    items = m.int_order_items(st["items"], st["orders"], st["products"], st["supplies"])
    injected = q.inject_duplicates(items, "order_item_id", "i2")
    assert injected.count() == 9
    assert [tuple(r) for r in q.check_unique(injected, "order_item_id").collect()] == [("i2", 2)]


@pytest.mark.parametrize(
    "as_of, status",
    [
        ("2024-01-12 12:00:00", "pass"),
        ("2024-01-12 12:00:01", "warn"),
        ("2024-01-19 12:00:00", "warn"),
        ("2024-01-19 12:00:01", "error"),
    ],
)
def test_freshness_grades(spark, as_of, status):
    orders = raw_tables(spark)["orders"]
    row = q.source_freshness(orders, "ordered_at", as_of=as_of, table_name="shop_orders").first()
    assert row.status == status
    assert row.max_loaded_at == dt.datetime(2024, 1, 5, 12, 0)


def test_freshness_without_rows_is_error(spark):
    empty = raw_tables(spark)["orders"].limit(0)
    row = q.source_freshness(empty, "ordered_at", as_of="2024-01-01 00:00:00").first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "error")


def test_freshness_reads_zoned_moments_in_utc(spark):
    orders = spark.sql("SELECT timestamp_ntz'2027-01-01 00:00:00' AS ordered_at")
    ages = [q.source_freshness(orders, "ordered_at", as_of=t).first().age_seconds for t in ("2027-01-02T05:00:00+05:00", "2027-01-02 00:00:00")]
    assert ages == [86_400, 86_400]


@pytest.mark.parametrize("as_of", ["2027-01-01 00:00:00", "2027-01-08 00:00:00", "2027-01-20 00:00:00"])
def test_freshness_matches_reference_sql(spark, as_of):
    folder = sf_dir("sf0.01")
    assert_same_rows(jq.source_freshness(spark, folder, as_of=as_of), jq.freshness_sql(as_of), folder)


def test_freshness_report_reads_zoned_column_in_utc(spark):
    folder = sf_dir("sf0.01")
    as_of = "2027-02-10 00:00:00"
    report = jq.freshness_report(spark, folder, as_of=as_of, overrides={"shop_order_changes": (1, 2)})
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == {"shop_orders", "shop_order_changes"}
    want = duck(folder).execute(jq.freshness_sql(as_of, "shop_order_changes", "_synced_at", zoned=True)).fetchone()
    assert rows["shop_order_changes"].max_loaded_at == want[2]
    assert rows["shop_order_changes"].age_seconds == want[3]
    assert rows["shop_order_changes"].status == "error"


def test_tags_travel_and_select(spark):
    customers = s.stg_customers(raw_tables(spark)["customers"])
    assert q.select_by_tag(customers, "pii").columns == ["customer_id"]
    assert q.select_by_tag(customers, "pii", keep=True).columns == ["customer_name"]
    renamed = customers.withColumnRenamed("customer_name", "who")
    assert q.select_by_tag(renamed, "pii", keep=True).columns == ["who"]
    tagged = q.tag_columns(customers, {"customer_id": ["key"]})
    assert q.select_by_tag(tagged, "key", keep=True).columns == ["customer_id"]


@pytest.mark.parametrize("name", ["check_not_null", "check_unique", "test_sources", "drop_pii_columns", "order_amount_check"])
def test_check_jobs_match_reference_sql(spark, name):
    folder = sf_dir("odd")
    assert_same_rows(getattr(jq, name)(spark, folder), getattr(jq, name.upper() + "_SQL"), folder)


def test_amount_check_writes_clean_and_quarantine(spark, scratch):
    target = f"{scratch}/checked"
    rows = jq.order_amount_check(spark, sf_dir("odd"), target=target)
    clean = spark.read.parquet(f"{target}/valid=true")
    quarantine = spark.read.parquet(f"{target}/valid=false")
    assert clean.count() == rows.where("valid").count()
    assert quarantine.count() == rows.where("not valid").count() > 0


def test_schema_check_reports_missing_and_extra(spark, scratch):
    folder = f"{scratch}/src"
    for name in ("shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_stores", "shop_supplies"):
        df = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        if name == "shop_stores":
            df = df.drop("tax_rate")
        df.write.parquet(f"{folder}/{name}.parquet")
    report = {(r.table_name, r.column_name): (r.data_type, r.status) for r in jq.source_schema_check(spark, folder).collect()}
    assert report[("shop_stores", "tax_rate")] == (None, "missing")
    assert report[("shop_orders", "_synced_at")] == ("timestamp", "extra")
    assert report[("shop_orders", "ordered_at")] == ("timestamp_ntz", "ok")
    from ordermart.jobs import models as jm
    from ordermart.sources import MissingColumnsError

    with pytest.raises(MissingColumnsError):
        jm.stg_stores(spark, folder)


def test_column_profile_matches_pandas(spark):
    folder = sf_dir("odd")
    profile = {(r.table_name, r.column_name): r for r in jq.source_column_profile(spark, folder).collect()}
    for table in ("shop_customers", "shop_orders", "shop_products", "shop_supplies"):
        pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        for col in pdf.columns:
            r = profile[(table, col)]
            values = pdf[col]
            assert r.rows == len(pdf)
            assert r.nulls == int(values.isna().sum())
            assert r.distinct_values == values.dropna().nunique()
            if values.dtype == object and isinstance(values.dropna().iloc[0], str):
                blanks = values.dropna().map(lambda v: v.strip(" \t\n\r\f\v") == "").sum()
                assert r.blank_strings == blanks
            else:
                assert r.blank_strings is None
