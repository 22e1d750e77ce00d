"""Hard negatives: near rows of another label, for training by contrast.

All anchors meet all rows in pairs of blocks of bounded size. The scores of a
pair come from Strassen's matrix multiplication in whole numbers, so they are
exact. Each pair of blocks gives short lists of its best rows, and these are
merged per anchor: first the nearest rows of the anchor's own label, then, for
each of these, the best rows of other labels within a window of its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables

# Matrices with a side up to this are multiplied directly.
LEAF = 32
# A block of vectors holds about so many components; a task holds one pair of blocks.
BLOCK = 2**20
# So many anchors of a block are scored at once.
TILE = 256
# Doubles hold all whole numbers below this.
EXACT = 2.0**53

# Per list of one anchor: its positive (0 and 0 before positives are known), and the chosen positions, best first
Picked = Iterator[tuple[int, int, np.ndarray]]


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact as long as its values fit into 64 bits.

    Odd sides are padded with zeros. Small blocks are multiplied in doubles
    where these hold every possible sum, else in whole numbers.
    """
    (n, depth), m = a.shape, b.shape[1]
    if min(n, depth, m) <= LEAF:
        x, y = a.astype(float), b.astype(float)
        most = depth * np.abs(x).max(initial=0) * np.abs(y).max(initial=0)
        return (x @ y).astype(np.int64) if most < EXACT else a @ b
    a = np.pad(a, ((0, n % 2), (0, depth % 2)))
    b = np.pad(b, ((0, depth % 2), (0, m % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def best_first(scores: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of the ascending positions ``at`` with the highest scores; ties to the earlier position."""
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def in_window(scores: np.ndarray, at: np.ndarray, positive: int, window: tuple[int, int]) -> np.ndarray:
    """The positions of ``at`` whose scores lie between two percentages of a positive's score."""
    low, high = -(-window[0] * positive // 100), window[1] * positive // 100
    return at[(scores[at] >= low) & (scores[at] <= high)]


def _usable(rows: DataFrame, key: str, vector: str, label: str, steps: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of the rows that take part, one per id."""
    good = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = good.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad)
    whole = good.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("long")))
    return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def _score_pairs(anchors: DataFrame, rows: DataFrame, pick: Callable[[np.ndarray, np.ndarray, list], Picked]) -> DataFrame:
    """Score every anchor against every row of its part, and keep what ``pick`` chooses in each pair of blocks.

    Both inputs have ``part``, ``n_a`` and ``n_r``: into how many blocks the
    part's anchors and rows are cut. Anchors have ``positives`` too. A pair of
    blocks has a key of its own, so a part of any size is spread.
    """
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = anchors.withColumn("a", own("n_a")).withColumn("r", every("n_r"))
    met = rows.withColumn("r", own("n_r")).withColumn("a", every("n_a"))
    columns = ["part", "a", "r", "id", "label", "vector", "positives"]
    both = asked.select(*columns).unionByName(met.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType)).select(*columns))

    def score(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        labels = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asks = table.column("positives").is_valid().to_numpy()
        q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
        c = c[np.argsort(ids[c])]
        found = []
        for at in range(0, len(q), TILE) if len(c) else ():
            tile = q[at : at + TILE]
            for anchor, scores in zip(tile, strassen(vectors[tile], vectors[c].T), strict=True):
                same = labels[c] == labels[anchor]
                for positive, its_score, chosen in pick(scores, np.where(ids[c] == ids[anchor], -1, same), table.column("positives")[int(anchor)].as_py()):
                    found += [(ids[anchor], positive, its_score, ids[c[p]], scores[p]) for p in chosen]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), map(pa.array, columns), strict=True)))

    return both.groupBy("part", "a", "r").applyInArrow(score, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _best(scored: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, key: str, vector: str, label: str, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), steps: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels in a score window.

    ``is_anchor`` is a condition on ``id``. Scores are inner products of
    vectors rounded down to whole ``steps``. A negative's score must lie
    between the two percentages ``window`` of its positive's score. Ties go to
    the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without
    negatives have no rows.

    Rows with a null id or label, or with a null, empty or partly null or
    non-finite vector, take no part, nor do vectors of another length than
    most (ties: the shorter). Of rows with the same id, the one with the
    smallest label and vector counts.
    """
    work = WorkTables(rows.sparkSession, "negatives")
    whole = work.write("whole", _usable(rows, key, vector, label, steps))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    per_block = max(1, BLOCK // length.length) if length else 1
    whole = whole.where(F.size("vector") == (length.length if length else 0))

    n_blocks = lambda n: F.ceil(n / per_block).cast("long")
    sizes = whole.groupBy(F.col("label").alias("part")).agg(n_blocks(F.count_if(is_anchor)).alias("n_a"), n_blocks(F.count("*")).alias("n_r"))
    labelled = whole.withColumn("part", F.col("label")).join(sizes.where("n_a > 0"), "part")
    none = F.array().cast("array<struct<id:long,score:long>>")

    def nearest(scores: np.ndarray, same: np.ndarray, _: list) -> Picked:
        yield 0, 0, best_first(scores, np.flatnonzero(same == 1), positives)

    near = _best(_score_pairs(labelled.where(is_anchor).withColumn("positives", none), labelled, nearest), ["anchor_id"], positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    def within(scores: np.ndarray, same: np.ndarray, known: list) -> Picked:
        others = np.flatnonzero(same == 0)
        for positive in known:
            yield positive["id"], positive["score"], best_first(scores, in_window(scores, others, positive["score"], window), negatives)

    all_sizes = whole.agg(n_blocks(F.count_if(is_anchor)).alias("a"), n_blocks(F.count("*")).alias("r")).first()
    every = whole.withColumns({"part": F.lit(0), "n_a": F.lit(all_sizes.a), "n_r": F.lit(all_sizes.r)}).where(F.col("n_a") > 0)
    found = _best(_score_pairs(every.where(is_anchor).join(near, "id"), every, within), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
