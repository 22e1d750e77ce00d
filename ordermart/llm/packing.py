"""Pack documents into fixed-length token sequences, with similar documents side by side.

Each document becomes a vector of hashed token features, projected to three
dimensions. Its place on a Hilbert curve through that space is its sort key,
so neighbours on the curve have similar words. The documents are range-sorted
along the curve and their tokens cut into full sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, read_table

# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 1024
END_ID = 0
DIMENSIONS, CURVE_BITS = 3, 16
# Tokens that one task packs; each task leaves at most one sequence unfilled.
TASK_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """Ids of byte strings, and of the added tokens that are recognised wherever they stand in a text."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @property
    def dtype(self) -> str:
        """The smallest number type that holds every id."""
        return "<u2" if max([*self.ranks.values(), *self.added.values()]) < 65536 else "<u4"


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE ``tokenizer.json`` whose merges are in the order of their ids."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    added = {token["content"]: token["id"] for token in tokenizer.get("added_tokens") or []}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added and all(c in byte for c in token)}
    return Vocabulary(ranks, added)


class Encoder:
    """Token ids of whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.dtype, self.added = np.dtype(vocabulary.dtype), set(vocabulary.added)
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.added)

    def document(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.added, disallowed_special=()).astype(self.dtype)


def hilbert_key(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below ``2 ** bits``.

    The bits of all axes are first turned, from the top, into the frame of
    the part of the curve they lie in, then gray-decoded and interleaved.
    """
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            inverted = (x[axis] >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


def _encode(shared):
    names = ["doc_id", "tokens", "ids", *(f"x{i}" for i in range(DIMENSIONS))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        features = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.append(encoder.document(t or ""), encoder.dtype.type(END_ID)) for t in part.column(1).to_pylist()]
                points = np.array([features[i & 0xFFFF].sum(axis=0) / np.sqrt(len(i)) for i in ids], np.float64)
                columns = [part.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, points.T)], names)

    return run


def _pack(dtype: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, tokens, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "ids")), strict=True):
                ids = np.frombuffer(raw, dtype).astype("<u4")
                start = 0
                while start < tokens:
                    taken = min(length - offset, tokens - start)
                    rows.append((doc_id, start, taken, tokens, sequence, offset, ids[start : start + taken].tobytes()))
                    start, offset = start + taken, offset + taken
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                held += tokens
                if held > 1 << 20:
                    yield _pieces(rows)
                    rows, held = [], 0
            if rows:
                yield _pieces(rows)

    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(",")]
    kinds = [pa.int64()] * (len(names) - 1) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, length: int = LENGTH) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) in sequences of ``length`` tokens.

    Every document ends with token 0 and is cut freely; a null text counts as
    empty. Each piece has its ``start`` in the document, its ``sequence_id``,
    its ``offset`` there and its ``ids`` (little-endian unsigned 32-bit).
    Repeated rows are packed as often as they occur. Copies of a text share a
    key, so the id decides between them and a large group is spread over tasks.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "pack")
    shared = spark.sparkContext.broadcast(vocabulary)
    axes = [f"x{i}" for i in range(DIMENSIONS)]
    schema = "doc_id long, tokens long, ids binary, " + ", ".join(f"{x} double" for x in axes)
    encoded = work.write("encoded", docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(shared), schema))
    stats = encoded.agg(F.sum("tokens").alias("tokens"), *[f(x).alias(f"{f.__name__}_{x}") for x in axes for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([stats[f"avg_{x}"] or 0.0 for x in axes])
    width = np.array([stats[f"stddev_pop_{x}"] or 1.0 for x in axes])

    @F.pandas_udf("long")
    def curve_key(*columns: pd.Series) -> pd.Series:
        scaled = (np.stack([c.to_numpy() for c in columns], axis=1) - middle) / width
        even = 1 / (1 + np.exp(-1.7 * scaled))  # close to the share of documents below
        return pd.Series(hilbert_key(np.minimum(even * 2**CURVE_BITS, 2**CURVE_BITS - 1)))

    tasks = max(1, (stats["tokens"] or 0) // TASK_TOKENS)
    along = encoded.withColumn("key", curve_key(*axes)).select("key", "doc_id", "tokens", "ids")
    sorted_ = along.repartitionByRange(tasks, "key", "doc_id").sortWithinPartitions("key", "doc_id", "tokens")
    return sorted_.select("doc_id", "tokens", "ids").mapInArrow(_pack(vocabulary.dtype, length), PIECES)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens.

    ``tokenizer`` is a byte-level BPE ``tokenizer.json``, by default
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Columns: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, source_dir, "documents"), read_vocabulary(path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
