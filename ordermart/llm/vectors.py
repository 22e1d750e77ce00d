"""Vector search in blocks: what the exact and the approximate search share.

Queries and candidates are packed into blocks of bounded size. Every pair of
blocks that must meet gets a key of its own, so no task holds more than one
pair at a time and a vector that fills a third of the table is spread like
any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import small_table

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192

# (queries, candidates, query ids, candidate ids in order, k) -> per query, the positions and scores of its best
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(rows: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be searched.

    Left out: null ids, null or empty vectors, those with a null or
    non-finite component, those of another length than most (ties: the
    shorter), and all-zero ones unless ``zero``.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    good = good.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad)
    if not zero:
        good = good.where(F.exists("vector", lambda x: x != 0))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    return good.where(F.size("vector") == (lengths.length if lengths else 0))


def _blocks(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, dict[int, int]]:
    """Rows (part, id, vector) packed into blocks (part, ``name``, ids, values), and blocks per part."""
    sizes = {r.part: -(-r["count"] // most) for r in rows.groupBy("part").count().collect()}
    spread = F.pmod(F.xxhash64("id", "vector", F.monotonically_increasing_id()), F.col("blocks")).cast("int")
    packed = (
        rows.join(small_table(rows.sparkSession, list(sizes.items()), "part int, blocks int"), "part")
        .groupBy("part", spread.alias(name))
        .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows"))
    )
    return packed.select("part", name, F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_values")), sizes


def nearest_in_blocks(queries: DataFrame, candidates: DataFrame, k: int, scorer: Scorer, score_type: str) -> DataFrame:
    """Per query its ``k`` best candidates among those that share a part with it.

    Both inputs have ``part``, ``id`` and ``vector``; a query never meets the
    rows of its own id. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties to the smaller id.
    """
    asked, n_asked = _blocks(queries, QUERY_BLOCK, "q")
    searched, n_searched = _blocks(candidates, CANDIDATE_BLOCK, "c")
    spark = queries.sparkSession
    more_c = small_table(spark, list(n_searched.items()), "part int, n int")
    more_q = small_table(spark, list(n_asked.items()), "part int, n int")
    each = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    left = asked.join(more_c, "part").select("part", "q", each.alias("c"), "q_ids", "q_values")
    right = searched.join(more_q, "part").select("part", "c", each.alias("q"), "c_ids", "c_values")
    pairs = left.join(right, ["part", "q", "c"]).select("q_ids", "q_values", "c_ids", "c_values")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, c_ids, c = (batch.column(i).slice(row, 1).flatten().to_numpy(zero_copy_only=False) for i in range(4))
                q, c = q.reshape(len(q_ids), -1), c.reshape(len(c_ids), -1)
                found = scorer(q, c, q_ids, c_ids, k)
                sizes = [len(p) for p, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(q_ids, sizes), pa.int64()),
                        pa.array(c_ids[np.concatenate([p for p, _ in found])] if found else [], pa.int64()),
                        pa.array(np.concatenate([s for _, s in found]) if found else [], pa.int64() if score_type == "long" else pa.float64()),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scored = pairs.mapInArrow(score, f"query_id long, vec_id long, score {score_type}")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
