"""Streaming over the replicated orders and the change feed.

Each job reads its table as a file stream and upserts every micro-batch into a
``VersionedTable``. Rows that replace each other are compared with the stored
table; only the hourly sums, whose number the calendar bounds, use the
streaming state store. The upsert of epoch ``e`` is recorded with batch id
``e``; a micro-batch that Spark replays after a failure finds its epoch
already committed and is skipped, so restarts neither lose nor double-count
rows, and the final table does not depend on how the stream was cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sinks import VersionedTable, merge_newer
from ordermart.sources import ShopSources

ORDER_COLUMNS = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total", "_synced_at"]


def file_stream(
    spark: SparkSession,
    folder: str,
    identifier: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet tables ``<identifier>*.parquet`` in ``folder``, oldest files first.

    Each may be one file or a folder of part files. The schema comes from the
    files already there; new files appear as new micro-batches.
    """
    tables = f"{folder}/{identifier}*.parquet"
    schema = spark.read.parquet(tables).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables)


def idempotent_upsert(table: VersionedTable, columns: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: upsert the micro-batch once per epoch."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        table.refresh()
        if epoch_id in table.applied_batches():
            return
        table.merge(batch.select(*columns), batch_id=epoch_id)

    return apply


def run_to_end(updates: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_orders_stream(
    spark: SparkSession,
    folder: str,
    table: VersionedTable,
    checkpoint: str,
    identifier: str = "shop_orders",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``table`` at the latest version of every order seen on the stream."""
    stream = file_stream(spark, folder, identifier, max_files_per_trigger).select(*ORDER_COLUMNS)
    run_to_end(stream, lambda batch, epoch: merge_newer(table, batch, epoch, "id", ["_synced_at"]), checkpoint)
    return table.read()


def change_merge_stream(
    spark: SparkSession,
    start: DataFrame,
    folder: str,
    table: VersionedTable,
    checkpoint: str,
    identifier: str = "shop_order_changes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Start from ``start`` (loaded once), then apply the change feed: the latest change wins.

    The table also keeps which change each row came from; every change is
    newer than a row of ``start``, which came from none.
    """
    stream = file_stream(spark, folder, identifier, max_files_per_trigger).select(*ORDER_COLUMNS, "batch_id", "change_id")
    if not table.exists():
        unchanged = {c: F.lit(None).cast(stream.schema[c].dataType) for c in ("batch_id", "change_id")}
        table.replace(start.select(*ORDER_COLUMNS).withColumns(unchanged))
    order_by = ["batch_id", "_synced_at", "change_id"]
    run_to_end(stream, lambda batch, epoch: merge_newer(table, batch, epoch, "id", order_by), checkpoint)
    return table.read().select(*ORDER_COLUMNS)


def store_hourly_sales_stream(
    spark: SparkSession,
    folder: str,
    table: VersionedTable,
    checkpoint: str,
    identifier: str = "shop_orders",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly order count and total per store, every row counted however late.

    There is no watermark: a row weeks late still updates its hour. The state
    is one row per (store, hour), which the calendar bounds, not the data
    volume.
    """
    stream = file_stream(spark, folder, identifier, max_files_per_trigger)
    hourly = stream.groupBy(
        "store_id", F.date_trunc("hour", F.col("ordered_at")).cast("timestamp_ntz").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("order_total"))
    columns = ["store_id", "window_start", "orders", "order_total"]
    run_to_end(hourly, idempotent_upsert(table, columns), checkpoint)
    return table.read()


def customer_totals_stream(
    spark: SparkSession,
    folder: str,
    orders_table: VersionedTable,
    totals_table: VersionedTable,
    checkpoint: str,
    identifier: str = "shop_orders",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order count, spend and last order per customer over the latest version of each order.

    The newer rows of each micro-batch are upserted into ``orders_table`` and
    read back from there; then the customers they touch (the old owner of a
    moved order and the new one) are recomputed from that table and upserted
    into ``totals_table``. The table as it was before the epoch is read by
    version, so a replayed epoch recomputes the same customers.
    """
    stream = file_stream(spark, folder, identifier, max_files_per_trigger).select(*ORDER_COLUMNS)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        totals_table.refresh()
        if epoch_id in totals_table.applied_batches():
            return
        merge_newer(orders_table, batch, epoch_id, "id", ["_synced_at"])
        committed = orders_table.version_of_batch(epoch_id)
        changed = orders_table.read_commit(committed).select("id", "customer")
        touched = changed.select("customer")
        if committed > 0:
            before = orders_table.read_near(changed, committed - 1)
            touched = touched.union(before.join(changed.select("id"), "id", "left_semi").select("customer"))
        touched = touched.where(F.col("customer").isNotNull()).distinct()
        current = orders_table.read().join(touched, "customer", "left_semi")
        fresh = current.groupBy("customer").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total").alias("spend"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
        emptied = touched.join(fresh.select("customer"), "customer", "left_anti").select(
            "customer",
            F.lit(0).cast("bigint").alias("orders"),
            F.lit(None).cast("bigint").alias("spend"),
            F.lit(None).cast("timestamp_ntz").alias("last_ordered_at"),
        )
        totals_table.merge(fresh.unionByName(emptied), batch_id=epoch_id)

    run_to_end(stream, apply, checkpoint)
    totals = totals_table.read().where(F.col("orders") > 0)
    return totals.select(F.col("customer").alias("customer_id"), "orders", "spend", "last_ordered_at")


def source_folder(sources: ShopSources) -> str:
    if sources.root is None:
        raise ValueError("streams read a folder of files")
    return sources.root
