"""Streams over files that arrive in several parts, with a stop in between."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, sf_dir
import pyarrow.parquet as pq

from ordermart.jobs import streams as js
from ordermart.streaming import orders as so


def stage_parts(spark, source, scratch, table, order_by, parts, upto):
    """Place the first ``upto`` of ``parts`` slices of ``table`` (in ``order_by`` order) in a feed folder.

    Each slice is its own ``<table>-NNN.parquet`` file, so a stream with one
    file per trigger sees the table arrive in several micro-batches; calling
    again with a larger ``upto`` adds the later files, as new arrivals would.
    """
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by([(order_by, "ascending")])
    size = -(-data.num_rows // parts)
    for p in range(upto):
        target = os.path.join(folder, f"{table}-{p:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(data.slice(p * size, size), target)
    return folder


@pytest.mark.parametrize(
    "runner, sql, table, order_by",
    [
        (so.current_orders_stream, js.STREAM_CURRENT_ORDERS_SQL, "shop_orders", "_synced_at"),
        (so.store_hourly_sales_stream, js.STREAM_STORE_HOURLY_SALES_SQL, "shop_orders", "_synced_at"),
    ],
)
def test_stream_survives_a_stop(spark, scratch, runner, sql, table, order_by):
    from ordermart.sinks import VersionedTable

    source = sf_dir("odd")
    key = "id" if runner is so.current_orders_stream else ["store_id", "window_start"]
    out = VersionedTable(spark, f"{scratch}/table", key=key)
    feed = stage_parts(spark, source, scratch, table, order_by, 4, 2)
    runner(spark, feed, out, f"{scratch}/ckpt", table, max_files_per_trigger=1)
    feed = stage_parts(spark, source, scratch, table, order_by, 4, 4)
    result = runner(spark, feed, VersionedTable(spark, f"{scratch}/table", key=key), f"{scratch}/ckpt", table, 1)
    assert_same_rows(result, sql, source)
    out.refresh()
    assert len(out.commits()) >= 4


def test_customer_totals_stream_survives_a_stop(spark, scratch):
    from ordermart.sinks import VersionedTable

    source = sf_dir("odd")
    feed = stage_parts(spark, source, scratch, "shop_orders", "_synced_at", 4, 2)

    def tables():
        return VersionedTable(spark, f"{scratch}/o", key="id"), VersionedTable(spark, f"{scratch}/t", key="customer")

    so.customer_totals_stream(spark, feed, *tables(), f"{scratch}/ckpt", "shop_orders", 1)
    feed = stage_parts(spark, source, scratch, "shop_orders", "_synced_at", 4, 4)
    result = so.customer_totals_stream(spark, feed, *tables(), f"{scratch}/ckpt", "shop_orders", 1)
    assert_same_rows(result, js.STREAM_CUSTOMER_TOTALS_SQL, source)


def test_change_merge_stream_in_parts(spark, scratch):
    from ordermart.operators.versions import current_orders
    from ordermart.sinks import VersionedTable

    source = sf_dir("odd")
    start = current_orders(spark.read.parquet(f"{source}/shop_orders.parquet"))
    feed = stage_parts(spark, source, scratch, "shop_order_changes", "change_id", 3, 3)
    result = so.change_merge_stream(
        spark, start, feed, VersionedTable(spark, f"{scratch}/t", key="id"), f"{scratch}/ckpt", "shop_order_changes", 1
    )
    assert_same_rows(result, js.STREAM_CHANGE_MERGE_SQL, source)


def test_change_merge_stream_survives_a_stop(spark, scratch):
    from ordermart.operators.versions import current_orders
    from ordermart.sinks import VersionedTable

    source = sf_dir("odd")
    start = current_orders(spark.read.parquet(f"{source}/shop_orders.parquet"))
    for parts in (2, 4):
        feed = stage_parts(spark, source, scratch, "shop_order_changes", "change_id", 4, parts)
        table = VersionedTable(spark, f"{scratch}/t", key="id")
        result = so.change_merge_stream(spark, start, feed, table, f"{scratch}/ckpt", "shop_order_changes", 1)
    assert_same_rows(result, js.STREAM_CHANGE_MERGE_SQL, source)


def test_streams_read_tables_of_many_files(spark, scratch):
    source = sf_dir("odd")
    spark.read.parquet(f"{source}/shop_orders.parquet").repartition(3).write.parquet(f"{scratch}/src/shop_orders.parquet")
    assert_same_rows(js.stream_current_orders(spark, f"{scratch}/src"), js.STREAM_CURRENT_ORDERS_SQL, source)


@pytest.mark.parametrize("name", ["stream_current_orders", "stream_change_merge", "stream_store_hourly_sales", "stream_customer_totals"])
def test_stream_jobs_match_reference_sql(spark, name):
    folder = sf_dir("sf0.001")
    assert_same_rows(getattr(js, name)(spark, folder), getattr(js, name.upper() + "_SQL"), folder)
