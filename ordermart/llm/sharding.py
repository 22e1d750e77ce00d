"""Contiguous shards of nearly equal bytes, cut from global prefix sums.

Rows are range-partitioned by their order once. Each partition reports its
rows and bytes; the running totals of those few numbers say where every
partition starts in the whole, so each partition can number its own rows and
bytes without seeing the others. Equal cuts through the byte axis give the
shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, free_name, read_table

# Bytes that storing a row costs besides its text.
ROW_BYTES = 8


def shard_by_bytes(docs: DataFrame, size: Column, shards: int, order_by: list[str]) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shards are contiguous in ``order_by`` (nulls first) and differ by no more
    than the largest row. A null size counts as 0. Rows that tie in
    ``order_by`` keep any fixed order among themselves, so a value shared by
    many rows is still cut. An empty input gives an empty result. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    part, tie, bytes_ = (free_name(docs, n) for n in ("part", "tie", "bytes"))
    work = WorkTables(docs.sparkSession, "shards")
    keyed = docs.withColumns({bytes_: F.coalesce(size.cast("long"), F.lit(0)), tie: F.monotonically_increasing_id()})
    ranged = keyed.repartitionByRange(*order_by, tie).withColumn(part, F.spark_partition_id())
    rows = work.write("ranged", ranged)

    totals = rows.groupBy(part).agg(F.sum(bytes_).alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select(
        F.col(part),
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )
    # One row per partition, however large the data.
    own = Window.partitionBy(part).orderBy(*order_by, tie)
    middle = F.col("bytes_before") + F.sum(bytes_).over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col(bytes_) / 2
    cut = F.floor(middle * shards / F.greatest(F.col("all_bytes"), F.lit(1)))
    placed = rows.join(F.broadcast(starts), part).select(
        *docs.columns,
        F.least(cut, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(own) - 1).alias("slot"),
    )
    firsts = placed.groupBy("shard").agg(F.min("slot").alias("first_slot"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *docs.columns, "shard", (F.col("slot") - F.col("first_slot")).alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Where each document goes when the corpus is stored in 24 shards of nearly equal bytes.

    A document's size is its UTF-8 bytes plus 8. Columns: ``doc_id``,
    ``size``, ``text_crc32`` of the UTF-8 text (0 for null, as for empty
    text), ``law`` (always ``bytes``), ``shard``, ``slot`` and
    ``grown_shard`` (null: these shards aren't stable when their number grows).
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shard_by_bytes(docs, F.col("size"), shards, ["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
