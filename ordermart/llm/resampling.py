"""Importance resampling: draw the documents that look most like a target set.

Documents are compared by their word runs, hashed into buckets by CRC-32. A
document is scanned once: its words, joined by single spaces, give a running
CRC at every word end. The CRC of any run of words then follows from two of
these, as the part before the run can be shifted over the run's length and
cancelled. Buckets that are commoner in the target than in the corpus raise a
document's weight, and seeded noise turns weights into a draw without
replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, read_table
from ordermart.operators.ranking import total_before

# Lower-cases A-Z and turns all ASCII but digits and letters into blanks; other characters belong to words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# CRC-32 remainders of single bytes, as the checksum itself gives them.
_BYTE = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
# Lengths are shifted over one digit to this base at a time.
_BASE_BITS = 6


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes, to many checksums."""
    return table[..., 0, crc & 255] ^ table[..., 1, crc >> 8 & 255] ^ table[..., 2, crc >> 16 & 255] ^ table[..., 3, crc >> 24]


@lru_cache
def _shifts(level: int) -> np.ndarray:
    """Maps that append 0, 1, ... zero bytes, times the base to the power ``level``."""
    same = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).astype(np.uint32)
    if level:
        last = _shifts(level - 1)
        step = _apply(last[1], last[-1])
    else:
        step = _BYTE[same & 255] ^ same >> 8
    maps = [same]
    for _ in range((1 << _BASE_BITS) - 1):
        maps.append(_apply(step, maps[-1]))
    return np.stack(maps)


def shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each checksum moved over ``length`` further bytes, so that it cancels out of a longer one."""
    level = 0
    while length.any():
        maps, digit = _shifts(level), length & (1 << _BASE_BITS) - 1
        crc = maps[digit, 0, crc & 255] ^ maps[digit, 1, crc >> 8 & 255] ^ maps[digit, 2, crc >> 16 & 255] ^ maps[digit, 3, crc >> 24]
        length, level = length >> _BASE_BITS, level + 1
    return crc


def run_checksums(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by single spaces."""
    words = text.translate(WORD_BYTES).split()
    if not words:
        return 0, np.zeros(0, np.uint32)
    ends = np.fromiter(accumulate(words[1:], lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=zlib.crc32(words[0])), np.uint32, len(words))
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts, begins = np.zeros_like(ends), np.zeros_like(stops)
    state = ~ends[:-1]
    starts[1:], begins[1:] = ~(_BYTE[(state ^ 32) & 255] ^ state >> 8), stops[:-1] + 1  # after the space
    runs = []
    for more in range(min(longest, len(words))):
        first = len(words) - more
        runs.append(ends[more:] ^ shift(starts[:first], stops[more:] - begins[:first]))
    return len(words), np.concatenate(runs)


def hashed_runs(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """Per row its ``key``, ``n_words``, ``n_features`` and ``hashed``: the bucket of every word run, repeats kept.

    ``hashed`` holds little-endian numbers of the smallest type that fits. A
    null text has no words.
    """
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_checksums(t.as_py() or b"", longest) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([len(runs) for _, runs in found], pa.int64()),
                    pa.array([(runs % buckets).astype(kind).tobytes() for _, runs in found], pa.binary()),
                ],
                ["id", "n_words", "n_features", "hashed"],
            )

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, hashed binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all rows fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column("hashed"):
                total += np.bincount(np.frombuffer(runs.as_py(), kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in hashed.select("hashed").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    docs: DataFrame, key: str, text: str, target: DataFrame, target_text: str, per_cent: int, seed: int, longest: int = 2, buckets: int = 10_000, min_words: int = 20
) -> DataFrame:
    """Weigh every document by its likeness to ``target``, and draw ``per_cent`` of those with ``min_words``.

    Returns one row per row of ``docs``: ``key``, ``n_features``, ``weight``,
    ``score`` (weight plus noise that depends on the seed and the key alone)
    and ``rank`` (1, 2, ... by falling score, ties to the smaller key; null if
    not drawn). A null or empty text has no features and weight 0. A null key
    counts as an empty one in the noise and comes first in ties. Repeated rows
    are weighed and drawn one by one. An empty target makes all buckets that
    the corpus uses unlikely.
    """
    work = WorkTables(docs.sparkSession, "resampling")
    hashed = work.write("hashed", hashed_runs(docs, key, text, longest, buckets))
    wanted = target.select(F.lit(0).alias("id"), F.col(f"`{target_text}`").alias("text"))
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(wanted, "id", "text", longest, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(runs.as_py(), kind)].sum()) for runs in batch.column("hashed")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(weights, pa.int64())], [*batch.schema.names[:-1], "weight"])

    id_type = hashed.schema["id"].dataType.simpleString()
    weighed = hashed.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = work.write("scored", weighed.withColumn("score", score).withColumn("last", -F.col("score")))
    work.remove("hashed")
    able = scored.where(F.col("n_words") >= min_words)
    n_drawn = able.count() * per_cent // 100
    ranked = total_before(able, F.lit(1), "last", ["id"], "rank").withColumn("rank", F.col("rank") + 1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    every = ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words look like the benchmark texts.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` (null
    for documents that are not drawn).
    """
    docs, target = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    return resample(docs, "doc_id", "text", target, "text", per_cent=10, seed=2024, longest=1)
