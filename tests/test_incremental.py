"""Upserts, versioned tables and incremental loads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from conftest import assert_same_rows, duck, normalize, sf_dir
from fixtures import ORDERS, raw_tables
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.jobs import incremental as ji
from ordermart.operators.upsert import BatchRejected, guard_keys, upsert, validate_batch
from ordermart.plans import incremental as inc
from ordermart.plans import staging as s
from ordermart.sinks import VersionedTable, incremental_load, small_incremental

SCHEMA = "id int, text string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_keeps_updates_and_inserts(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    batch = spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA)
    assert rows(upsert(stored, batch, "id")) == [(1, "a"), (2, "c"), (3, "d")]


@settings(max_examples=15, deadline=None)
@given(
    stored=st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=8),
    sent=st.dictionaries(st.integers(0, 9), st.sampled_from(["x", "y"]), max_size=5),
)
def test_upsert_is_idempotent_and_matches_brute_force(spark, stored, sent):
    s = spark.createDataFrame(stored, SCHEMA)
    b = spark.createDataFrame(sorted(sent.items()), SCHEMA)
    once = upsert(s, b, "id")
    twice = upsert(once, b, "id")
    expected = sorted([r for r in stored if r[0] not in sent] + sorted(sent.items()), key=repr)
    assert rows(once) == expected
    assert rows(twice) == rows(once)


def test_small_incremental_runs(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/small", key="id")
    assert rows(small_incremental(spark, table)) == [(1, "something")]
    assert rows(small_incremental(spark, table)) == [(1, "something"), (2, "nothing")]
    assert rows(small_incremental(VersionedTable(spark, f"{scratch}/small", key="id").spark, table)) == [
        (1, "something"),
        (2, "nothing"),
    ]


@pytest.mark.parametrize("bad", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_bad_batch_is_rejected_and_target_unchanged(spark, scratch, bad):
    table = VersionedTable(spark, f"{scratch}/t", key="id")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    with pytest.raises(BatchRejected):
        incremental_load(table, lambda is_incremental: spark.createDataFrame(bad, SCHEMA), "id")
    assert rows(VersionedTable(spark, f"{scratch}/t").read()) == [(1, "a"), (2, "b")]


def test_failed_write_keeps_old_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="id")
    table.replace(spark.createDataFrame([(1, "a")], SCHEMA))
    bad = guard_keys(spark.createDataFrame([(None, "z")], SCHEMA), "id")
    with pytest.raises(Exception):
        table.merge(bad, batch_id=1)
    fresh = VersionedTable(spark, f"{scratch}/t", key="id")
    assert rows(fresh.read()) == [(1, "a")]
    assert fresh.applied_batches() == set()


def test_only_buckets_with_many_deltas_are_rewritten(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="id", compact_every=2, buckets=4)
    stored = {i: "a" for i in range(40)}
    table.replace(spark.createDataFrame([*stored.items()], SCHEMA))
    states = [dict(stored)]
    for batch, sent in enumerate([{1: "b", 90: "b"}, {1: "c"}, {2: "d"}, {1: "e", 3: "e"}], start=1):
        table.merge(spark.createDataFrame([*sent.items()], SCHEMA), batch_id=batch)
        stored |= sent
        states.append(dict(stored))
    fresh = VersionedTable(spark, f"{scratch}/t", key="id")
    for batch, state in enumerate(states):
        version = fresh.version_of_batch(batch) if batch else 0
        assert rows(fresh.read(version)) == sorted(state.items(), key=repr)
    first = fresh.buckets_of(spark.createDataFrame([(1, "")], SCHEMA))
    rewritten = [c for c in fresh.commits()[1:] if c.kind == "snapshot"]
    assert rewritten and all(len(c.touched) < 4 for c in rewritten) and rewritten[0].touched == tuple(first)
    assert fresh.applied_batches() == {1, 2, 3, 4}


def test_a_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="id", buckets=8)
    table.replace(spark.range(1000).selectExpr("id", "'a' AS text"))
    table.merge(spark.createDataFrame([(5, "b")], SCHEMA), batch_id=1)
    near = table.read_near(spark.createDataFrame([(5, "")], SCHEMA))
    assert near.where("id = 5").collect() == [(5, "b")]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(_bucket" in plan.replace("isnotnull(_bucket#", "(_bucket#") and near.count() < 300


def test_a_lookup_filters_the_table_before_anything_is_shuffled(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="id", buckets=2)
    table.replace(spark.range(1000).selectExpr("id", "if(id < 3, 'a', 'b') AS text"))
    table.merge(spark.createDataFrame([(1, "c"), (5, "a")], SCHEMA), batch_id=1)
    near = table.read_near(spark.createDataFrame([(1, ""), (7, "")], SCHEMA))
    assert rows(near) == [(1, "c"), (7, "b")]
    wanted = spark.createDataFrame([("a",)], "text string")
    assert rows(table.read_where(wanted, "text", 1)) == [(0, "a"), (2, "a"), (5, "a")]
    assert rows(table.read_where(wanted, "text", 1, version=0)) == [(0, "a"), (1, "a"), (2, "a")]


def test_a_large_bucket_is_not_rewritten_for_a_few_small_deltas(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", key="id", compact_every=2, buckets=1)
    table.replace(spark.range(20_000).selectExpr("id", "uuid() AS text"))
    for batch in range(1, 5):
        table.merge(spark.createDataFrame([(batch, "sent")], SCHEMA), batch_id=batch)
    assert [c.kind for c in table.commits()] == ["snapshot"] + ["delta"] * 4
    assert table.read().where("text = 'sent'").count() == 4 and table.read().count() == 20_000


def test_validate_batch_checks_columns(spark):
    with pytest.raises(BatchRejected):
        validate_batch(spark.createDataFrame([(1, "a")], SCHEMA), "id", ["id", "other"])


def test_orders_upsert_matches_reference_and_is_idempotent(spark, scratch):
    folder = sf_dir("odd")
    target = f"{scratch}/upsert"
    once = ji.orders_upsert(spark, folder, 1, target=target)
    assert_same_rows(once, ji.ORDERS_UPSERT_SQL, folder)
    twice = ji.orders_upsert(spark, folder, 1, target=target)
    assert_same_rows(twice, ji.ORDERS_UPSERT_SQL, folder)


def test_orders_upsert_rejects_null_key(spark, scratch):
    folder = f"{scratch}/src"
    changes = spark.read.parquet(f"{sf_dir('sf0.001')}/shop_order_changes.parquet")
    broken = changes.withColumn("id", F.when(F.col("change_id") == F.lit(changes.agg(F.min("change_id")).first()[0]), None).otherwise(F.col("id")))
    broken.write.parquet(f"{folder}/shop_order_changes.parquet")
    spark.read.parquet(f"{sf_dir('sf0.001')}/shop_orders.parquet").write.parquet(f"{folder}/shop_orders.parquet")
    with pytest.raises(BatchRejected):
        ji.orders_upsert(spark, folder, 1, target=f"{scratch}/t")
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read().count() == spark.read.parquet(f"{folder}/shop_orders.parquet").count()


def test_incremental_load_resumes_after_a_stop(spark, scratch):
    folder = sf_dir("odd")
    target = f"{scratch}/load"
    ji.orders_incremental_load(spark, folder, last_batch=4, target=target)
    assert_same_rows(ji.orders_incremental_load(spark, folder, last_batch=4, target=target), ji.incremental_load_sql(4), folder)
    seen = []
    table = VersionedTable(spark, target, key="order_id")
    ji.load_orders_table(spark, folder, table, 9, on_batch=lambda b, before, batch: seen.append(b))
    assert seen == [5, 6, 7, 8, 9]
    assert_same_rows(table.read(), ji.incremental_load_sql(9), folder)


def test_dimension_after_changes_matches_full_rebuild(spark, scratch):
    folder = sf_dir("odd")
    got = ji.dim_customers_after_changes(spark, folder, last_batch=6, target=f"{scratch}/dim")
    assert_same_rows(got, ji.dim_after_changes_sql(6), folder)


def test_the_dimension_reads_the_keyed_orders_once(spark):
    raw = raw_tables(spark)
    columns = "order_id string, customer_id string, ordered_at timestamp_ntz, store_id string, subtotal bigint, tax_paid bigint, order_total bigint"
    orders = spark.createDataFrame(ORDERS, columns)
    others = [stage(raw[name]) for stage, name in ((s.stg_order_items, "items"), (s.stg_products, "products"), (s.stg_supplies, "supplies"))]
    changed = inc.dimension_changes(None, s.stg_customers(raw["customers"]), orders, *others)
    assert changed._jdf.queryExecution().executedPlan().toString().count("ExistingRDD[order_id") == 1
    spent = {r.customer_id: (r.lifetime_spend_pretax, r.lifetime_spend) for r in changed.collect()}
    assert spent == {"c1": (1300, 2310), "c2": (600, 2970), "c3": (None, 110), "c4": (None, None)}


def test_earlier_batch_of_a_later_table(spark, scratch):
    folder = sf_dir("odd")
    ji.orders_incremental_load(spark, folder, last_batch=9, target=f"{scratch}/load")
    assert_same_rows(ji.orders_incremental_load(spark, folder, last_batch=4, target=f"{scratch}/load"), ji.incremental_load_sql(4), folder)


def test_dimension_catches_up_after_a_stop_between_its_steps(spark, scratch):
    folder = sf_dir("odd")
    ji.dim_customers_after_changes(spark, folder, last_batch=2, target=f"{scratch}/dim")
    ji.load_orders_table(spark, folder, VersionedTable(spark, f"{scratch}/dim/orders", key="order_id"), 6)
    for batch in (6, 4):
        got = ji.dim_customers_after_changes(spark, folder, last_batch=batch, target=f"{scratch}/dim")
        assert_same_rows(got, ji.dim_after_changes_sql(batch), folder)


def test_dimension_follows_new_customers_items_and_prices(spark, scratch):
    folder = f"{scratch}/source"
    tables = ("customers", "orders", "order_changes", "order_items", "products", "supplies")
    for name in tables:
        spark.read.parquet(f"{sf_dir('odd')}/shop_{name}.parquet").write.parquet(f"{folder}/shop_{name}.parquet")

    def matches(batch):
        got = normalize(ji.dim_customers_after_changes(spark, folder, batch, f"{scratch}/dim").collect())
        return got == normalize(ji.dim_customers_after_changes(spark, folder, batch, f"{scratch}/{uuid.uuid4().hex}").collect())

    def add(name, rows):
        path = f"{folder}/shop_{name}.parquet"
        spark.createDataFrame(rows, spark.read.parquet(path).schema).write.mode("append").parquet(path)

    ji.dim_customers_after_changes(spark, folder, 3, f"{scratch}/dim").count()
    order = spark.read.parquet(f"{folder}/shop_orders.parquet").where("customer IS NOT NULL").first()
    # Made-up additions: a customer, and an item and a second price of a product.
    add("customers", [("new-customer", "Nia New")])
    assert matches(3)
    add("order_items", [("new-item", order.id, "BEV-001")])
    assert matches(4)
    add("products", [("BEV-001", "Tea", "beverage", 999, None)])
    assert matches(4)


def test_history_of_the_dimension_equals_its_versions(spark, scratch):
    folder, last, target = sf_dir("odd"), 5, f"{scratch}/history"
    ji.dim_customers_history(spark, folder, 2, target)
    rows = ji.dim_customers_history(spark, folder, last, target).collect()
    for batch in range(last + 1):
        day = dt.date(2026, 12, 31) + dt.timedelta(batch)
        valid = [tuple(r)[:8] for r in rows if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
        con = duck(folder)
        expected = con.execute(f"SELECT DISTINCT * FROM ({ji.dim_after_changes_sql(batch)})").fetchall()
        assert normalize(valid) == normalize(expected), batch
    periods = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.valid_from)):
        periods.setdefault(r.customer_id, []).append(r)
    for states in periods.values():
        assert states[0].valid_from == dt.date(2026, 12, 31) and states[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a[:8] != b[:8] for a, b in zip(states, states[1:]))
    assert len(rows) > len(periods)
