"""Approximate nearest neighbours with learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts that keep
neighbours together. A small classifier learns a vector's part from its
values. It places every row in one part and sends each query to its most
probable parts, whose rows are then ranked exactly. How many parts a query
visits follows from the recall measured on sample queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, read_table
from ordermart.llm.vectors import nearest_in_blocks, usable_vectors

# The index is fitted on at most so many vectors.
SAMPLE = 8192
PARTS, GRAPH_NEIGHBOURS, ROUNDS = 32, 16, 12
# Share of the sample queries' true neighbours that the visited parts must hold.
RECALL = 0.97


@dataclass(frozen=True)
class Router:
    """A linear classifier of parts; ``visits`` is how many parts a query is sent to."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts from most to least probable."""
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.argsort(-(np.hstack([unit, np.ones((len(unit), 1))]) @ self.weights), axis=1, kind="stable")


def _graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of each vector's ``k`` nearest others by inner product."""
    near = []
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        # A copy, as a view would keep the positions of all others in memory.
        near.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())
    return np.vstack(near)


def _balanced(wish: np.ndarray, room: int) -> np.ndarray:
    """Assign each row to its most wished-for part that has room; the surest rows choose first."""
    best = np.argsort(-wish, axis=1, kind="stable")
    first = np.take_along_axis(wish, best[:, :1], 1)[:, 0]
    free, part = np.full(wish.shape[1], room), np.zeros(len(wish), int)
    for row in np.argsort(-first, kind="stable"):
        part[row] = next(p for p in best[row] if free[p])
        free[part[row]] -= 1
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, k: int = 20, seed: int = 5) -> Router:
    """Cut the sample's neighbour graph, train the classifier, and choose how many parts to visit."""
    parts = max(1, min(parts, len(vectors) // 64))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    random = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = _graph(unit, min(GRAPH_NEIGHBOURS, len(unit) - 1))
    room = -(-len(unit) // parts)
    part = _balanced(unit @ unit[random.choice(len(unit), parts, replace=False)].T, room)
    for _ in range(ROUNDS):
        # Neighbours pull a vector to their part; the parts' centres settle the rest.
        centres = np.stack([unit[part == p].mean(axis=0) for p in range(parts)])
        part = _balanced((part[near][:, :, None] == np.arange(parts)).mean(axis=1) + unit @ centres.T, room)
    wanted = (part[near][:, :, None] == np.arange(parts)).mean(axis=1) + np.eye(parts)[part]
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.hstack([unit, np.ones((len(unit), 1))])
    weights = np.zeros((inputs.shape[1], parts))
    for _ in range(300):
        logits = inputs @ weights
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weights += 20.0 * inputs.T @ (wanted - chances) / len(inputs)
    ranked = Router(weights, parts).ranked(unit)
    asked = random.choice(len(unit), min(512, len(unit)), replace=False)
    true = _graph(unit, min(k, len(unit) - 1))[asked]
    place = np.argsort(ranked[asked], axis=1)  # in which order each query visits the parts
    visited_at = np.take_along_axis(place, ranked[true, 0], axis=1)
    recall = [(visited_at < n).mean() for n in range(1, parts + 1)]
    return Router(weights, 1 + next((n for n, r in enumerate(recall) if r >= RECALL), parts - 1))


def exact_rank(q: np.ndarray, c: np.ndarray, q_ids: np.ndarray, c_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` greatest inner products of each query; equal vectors get equal scores and ``c_ids`` ascend."""
    found = []
    for at in range(0, len(q), 256):
        rough = q[at : at + 256] @ c.T
        rough[q_ids[at : at + 256, None] == c_ids] = -np.inf
        for weights, scores in zip(q[at : at + 256], rough, strict=True):
            kth = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= kth - 1e-9 * max(1.0, abs(kth))) & (scores > -np.inf)) if kth > -np.inf else np.flatnonzero(scores > -np.inf)
            final = (c[near] * weights).sum(axis=1)
            best = np.lexsort((near, -final))[:k]
            found.append((near[best], final[best]))
    return found


def near_vectors(rows: DataFrame, key: str, vector: str, is_query, k: int) -> DataFrame:
    """Each query's ``k`` nearest rows found, by inner product in double precision.

    ``is_query`` is a condition on ``id``. All usable rows but those with the
    query's own id are indexed; zero vectors are not usable (see
    ``usable_vectors``). With few rows there is one part and the search is exact.
    """
    spark = rows.sparkSession
    good = usable_vectors(rows, key, vector, zero=False)
    sample = good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    router = fit_router(np.stack(sample.to_numpy())) if len(sample) else Router(np.zeros((1, 1)), 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ranked = router.ranked(np.stack(batch["vector"].to_numpy()))
                yield batch.assign(parts=list(ranked[:, : router.visits].astype("int32")))

    placed = WorkTables(spark, "vectors").write("placed", good.mapInPandas(place, "id long, vector array<double>, parts array<int>"))
    index = placed.select(F.get("parts", F.lit(0)).alias("part"), "id", "vector")
    queries = placed.where(is_query).select(F.explode("parts").alias("part"), "id", "vector")
    return nearest_in_blocks(queries, index, k, exact_rank, "double")


# One row in so many is a query.
QUERY_EVERY, NEIGHBOURS = 20, 20


def learned_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every embedding whose id is divisible by 20.

    Columns: ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    rows = read_table(spark, source_dir, "embeddings")
    return near_vectors(rows, "vec_id", "embedding", F.col("id") % QUERY_EVERY == 0, NEIGHBOURS)
