"""Exact top-k by inner product without random access to the vectors.

Each component has a list of its values in order. The lists are read from
their best end (the high end for a positive weight, the low end for a
negative one), deeper and deeper. At any depth, what has been read and the
last values read give every vector a lower and an upper bound. Once no other
vector's upper bound reaches the k-th best lower bound, only the few left
get their final scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table
from ordermart.llm.vectors import nearest_in_blocks, usable_vectors

# Shares of the lists read before the bounds are compared again.
DEPTHS = (0.6, 0.8, 0.9, 0.96)
# Reading stops early when at most so many times k vectors can still qualify.
FEW = 8
QUERIES_AT_ONCE = 256


def _exact_type(q: np.ndarray, c: np.ndarray) -> type:
    """The fastest number type in which all scores are exact."""
    most = q.shape[1] * max(1.0, np.abs(q).max(initial=0)) * max(1.0, np.abs(c).max(initial=0))
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def bounded_search(q: np.ndarray, c: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best candidates of each query; all values are integers and ``c_ids`` ascend."""
    kind = _exact_type(q, c)
    c, lists = c.astype(kind), np.sort(c.astype(kind), axis=0)
    found = []
    for at in range(0, len(q), QUERIES_AT_ONCE):
        part, own = q[at : at + QUERIES_AT_ONCE].astype(kind), q_ids[at : at + QUERIES_AT_ONCE, None] == c_ids
        found += _search(part, c, lists, own, k)
    return found


def _search(q: np.ndarray, c: np.ndarray, lists: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    n, up, down = len(c), np.maximum(q, 0), np.minimum(q, 0)
    open_ = ~own
    for depth in DEPTHS if n > FEW * k else ():
        last = min(n - 1, int(n * depth))
        high, low = lists[n - 1 - last], lists[last]  # the last value read of each list, from either end
        upper = up @ np.maximum(c, high).T + down @ np.minimum(c, low).T
        lower = up @ np.where(c >= high, c, lists[0]).T + down @ np.where(c <= low, c, lists[-1]).T
        lower[own] = np.iinfo(np.int64).min if lower.dtype.kind == "i" else -np.inf
        kth = np.partition(lower, n - k, axis=1)[:, n - k]
        open_ &= upper >= kth[:, None]
        if np.count_nonzero(open_) <= FEW * k * len(q):
            break
    found = []
    for weights, left in zip(q, open_, strict=True):
        at = np.flatnonzero(left)
        scores = c[at] @ weights
        best = np.lexsort((at, -scores))[:k]
        found.append((at[best], scores[best].astype(np.int64)))
    return found


def top_products(rows: DataFrame, key: str, vector: str, is_query, k: int, steps: int = 64) -> DataFrame:
    """Each query's ``k`` greatest inner products over vectors rounded down to whole ``steps``.

    ``is_query`` is a condition on ``id``. Candidates are all usable rows but
    those with the query's own id; fewer than ``k`` candidates are all
    returned. Rows without a usable vector take no part (see ``usable_vectors``).
    """
    whole = usable_vectors(rows, key, vector).withColumns(
        {"vector": F.transform("vector", lambda x: F.floor(x * steps).cast("double")), "part": F.lit(0)}
    )
    return nearest_in_blocks(whole.where(is_query), whole, k, bounded_search, "long")


# One row in so many is a query.
QUERY_EVERY, NEIGHBOURS = 20, 20


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every embedding whose id is divisible by 20.

    Columns: ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    rows = read_table(spark, source_dir, "embeddings")
    return top_products(rows, "vec_id", "embedding", F.col("id") % QUERY_EVERY == 0, NEIGHBOURS)
