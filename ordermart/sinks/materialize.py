"""Publishing models: views recomputed on read, stored tables, keyed loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import union_all
from ordermart.operators.upsert import upsert, validate_batch
from ordermart.operators.versions import newer_rows
from ordermart.sinks.versioned import VersionedTable
from ordermart.sources import literal_rows


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view; every read recomputes it over the files that ``df`` found."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def live_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a query as a session view that also sees files written or replaced later."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def materialize_table(df: DataFrame, target: VersionedTable, batch_id: int | None = None) -> DataFrame:
    """Store ``df`` as a new version of ``target`` and return the stored rows."""
    target.replace(df, batch_id)
    return target.read()


def load_checked(df: DataFrame, target: VersionedTable, not_null: list[str]) -> tuple[dict[str, int], bool]:
    """Store ``df`` as a new version, unless a column of ``not_null`` has a null.

    Returns the number of rows, as ``rows``, with the nulls of each column, and
    whether the version was published. All counts come from the write itself.
    """
    counts = Observation()
    nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_{c}") for c in df.columns]
    filled = lambda: not any(counts.get[f"null_{c}"] for c in not_null)
    version = target.replace(df.observe(counts, F.count(F.lit(1)).alias("rows"), *nulls), accept=filled)
    return counts.get, version is not None


def incremental_upsert(existing: DataFrame, batch: DataFrame, unique_key: str | list[str]) -> DataFrame:
    """Batch rows replace stored rows with their key; new keys are inserted."""
    return upsert(existing, batch, unique_key)


def incremental_load(
    target: VersionedTable,
    build: Callable[[bool], DataFrame],
    unique_key: str | list[str],
) -> DataFrame:
    """Load ``build(False)`` into a new target, or upsert ``build(True)`` into an existing one.

    The batch is rejected (target unchanged) if it repeats a key or has a
    null key; the merged table is written as a new version.
    """
    if not target.exists():
        return materialize_table(build(False), target)
    existing = target.read()
    batch = build(True)
    validate_batch(batch, unique_key, list(existing.columns))
    return materialize_table(incremental_upsert(existing, batch, unique_key), target)


def merge_newer(table: VersionedTable, batch: DataFrame, batch_id: int, key: str, order_by: list[str]) -> None:
    """Upsert the rows of a batch that are newer than the stored ones, once per batch id.

    The stored table decides which version wins, so the order of the batches
    doesn't matter and a stream keeps no state of its own. Only the buckets
    that hold the batch's keys are read.
    """
    table.refresh()
    if batch_id not in table.applied_batches():
        stored = table.read_near(batch) if table.exists() else None
        table.merge(newer_rows(batch, stored, key, order_by), batch_id=batch_id)


def small_incremental(spark: SparkSession, target: VersionedTable) -> DataFrame:
    """The keyed demo table: (1, 'something') on the first run; later runs also send
    (2, 'nothing') and resend key 1, so the key holds the table at two rows."""
    schema = "id int, text string"

    def build(is_incremental: bool) -> DataFrame:
        first = literal_rows(spark, [(1, "something")], schema)
        if not is_incremental:
            return first
        return union_all(first, literal_rows(spark, [(2, "nothing")], schema))

    return incremental_load(target, build, "id")
