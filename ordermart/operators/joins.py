"""Join helpers.

Only ``near_keys`` asks for a broadcast, of a bounded number of hashes.
Elsewhere Spark broadcasts a side whose size, estimated from its files or
measured at run time, is under
``spark.sql.autoBroadcastJoinThreshold``; beyond it a shuffle join runs, whose
skewed partitions AQE splits. A catalog table that grows past expectations so
costs a shuffle instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many keys are sent to every executor, 8 bytes each.
SENT_KEYS = 5_000_000


def star_extend(left: DataFrame, right: DataFrame, on: str | list[str], columns: list[str], how: str = "left") -> DataFrame:
    """Every column of ``left`` in its order, then ``columns`` from ``right``.

    This is the ``select left.*, right.a, right.b`` shape of the models. Keys
    are joined by name, so null keys never match and the key column is the
    left one.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = left.join(right.select(*keys, *columns), keys, how)
    return joined.select(*left.columns, *columns)


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates (SQL ``UNION ALL``)."""
    return first.union(second)


def near_keys(df: DataFrame, rows: DataFrame, keys: list[str], number: int) -> DataFrame:
    """The rows of ``df`` that a join on ``keys`` with ``rows`` may need: all whose keys occur there, and possibly others.

    ``number`` is how many rows ``rows`` has. While they are few, ``df`` is
    filtered by hashes of the keys where it lies, however large it is. It is
    returned whole otherwise, as a filter would shuffle it once more.
    """
    if number > SENT_KEYS:
        return df
    sent = rows.select(F.xxhash64(*[F.col(k).cast(df.schema[k].dataType) for k in keys]).alias("_sent")).distinct()
    return df.join(F.broadcast(sent), F.xxhash64(*keys) == F.col("_sent"), "left_semi")
