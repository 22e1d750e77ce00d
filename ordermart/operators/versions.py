"""Replicated rows arrive in several versions; these pick the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | list[str], order_by: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` values; columns unchanged.

    One aggregation: ``max(struct(order_by..., other columns...))`` per key.
    The struct compares field by field, so the ordering columns decide and
    the remaining columns only break exact ties deterministically. Partial
    aggregation runs before the shuffle, so repeated versions of a key are
    collapsed map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_latest")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def current_orders(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """Per order id, the replicated row synced last (copies share id and sync time).

    With ``columns``, only these, the id and the sync time are read and
    shuffled: the packed row would otherwise keep every column alive.
    """
    if columns:
        raw_orders = raw_orders.select("id", "_synced_at", *columns)
    return latest_per_key(raw_orders, "id", ["_synced_at"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per order id, the change with the greatest (``_synced_at``, ``change_id``)."""
    return latest_per_key(changes, "id", ["_synced_at", "change_id"])


def newer_rows(batch: DataFrame, stored: DataFrame | None, key: str, order_by: list[str]) -> DataFrame:
    """Per key, the newest row of ``batch``, unless ``stored`` has one at least as new."""
    newest = latest_per_key(batch, key, order_by)
    if stored is None:
        return newest
    known = stored.select(F.col(key).alias("_key"), F.struct(*order_by).alias("_known"))
    newer = F.col("_key").isNull() | (F.struct(*order_by) > F.col("_known"))
    return newest.join(known, F.col(key) == F.col("_key"), "left").where(newer).select(*batch.columns)
