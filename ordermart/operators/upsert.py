"""Keyed upserts as DataFrame algebra.

``upsert`` is the merge step: stored rows whose key the batch sends are
replaced, new keys are inserted, and everything else stays. It is a left anti
join plus a union, so it runs as one shuffle (or a broadcast of the batch
keys when Spark finds them small) and never reads the stored table twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class BatchRejected(ValueError):
    """A batch that would corrupt a keyed table."""


def validate_batch(batch: DataFrame, key: str | list[str], columns: list[str] | None = None, unique: bool = True) -> None:
    """Reject a batch with a null key, a repeated key or other columns.

    A null key would survive every later anti join and pile up, and a
    repeated key would make the result depend on row order. One aggregation
    over the batch answers both questions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None and list(batch.columns) != list(columns):
        raise BatchRejected(f"batch columns {batch.columns} differ from table columns {columns}")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    stats = batch.agg(
        F.count(F.when(null_key, 1)).alias("null_keys"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
    ).first()
    if stats["null_keys"]:
        raise BatchRejected(f"batch has {stats['null_keys']} rows with a null key")
    if unique and stats["rows"] - stats["null_keys"] != stats["distinct_keys"]:
        raise BatchRejected("batch repeats a key")


def guard_keys(batch: DataFrame, key: str | list[str]) -> DataFrame:
    """``batch`` unchanged, except that evaluating a row with a null key fails the job.

    Writing a guarded batch therefore checks it in the same pass: a null key
    aborts the write before its commit, and no separate validation job runs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    for k in keys:
        batch = batch.withColumn(
            k, F.when(F.col(k).isNull(), F.raise_error(F.lit(f"batch has a null {k}"))).otherwise(F.col(k))
        )
    return batch


def upsert(existing: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Stored rows without a batch key, plus every batch row (columns by name).

    Keys compare null-safely, so a key column that may be null (a window
    of orders without a store, say) is replaced like any other key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    sent = batch.select(*[F.col(k).alias(f"_sent_{k}") for k in keys])
    match = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_sent_{k}"))
        match = cond if match is None else match & cond
    kept = existing.join(sent, match, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))
