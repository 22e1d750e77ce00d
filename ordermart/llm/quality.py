"""A quality classifier trained without labels.

Several simple checks of a text vote for clean, for junk, or not at all.
Expectation-maximisation over the counts of all vote patterns estimates how
often each check is right, and so how likely a text with given votes is junk.
Those posteriors are the labels from which a linear scorer over hashed
features learns to judge every text, also where the checks are silent.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table

# Hashed features, and the number of texts on which the scorer is trained.
FEATURES, SAMPLE = 4096, 4000
# Texts with at least this probability of being clean are kept.
KEEP_FROM = 0.3
# A check calls at most this share of clean texts junk; without that prior, rare kinds of junk pass for errors.
FALSE_ALARMS = 0.001
# Kinds of bytes: small letters, digits (and all bytes of non-ASCII characters), capitals, white space, the rest.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 0
_KINDS[65:91] = 1
_KINDS[[32, *range(9, 14)]] = 2


def measure(text: str) -> dict[str, float]:
    """Shares that the checks judge; a share that a short text can't show is left out."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    small, capital, _, other = np.bincount(_KINDS[raw], minlength=4)[:4]
    words, shares = text.split(), {}
    if small + capital + other >= 60:
        shares["other"] = other / (small + capital + other)
    if small + capital >= 20:
        shares["capitals"] = capital / (small + capital)
    if len(words) >= 10:
        shares["stutter"] = sum(map(operator.eq, words, words[1:])) / len(words)
        shares["bare"] = sum(len(w) == 1 and not w.isalnum() for w in words) / len(words)
    if len(words) >= 50:
        shares["distinct"] = len(set(words)) / len(words) ** 0.9
    return shares


# Per check: the share up to which a text looks clean, and from which it looks like junk.
LIMITS = {"other": (0.10, 0.20), "capitals": (0.10, 0.30), "stutter": (0.05, 0.15), "bare": (0.05, 0.20), "distinct": (-0.6, -0.4)}


def votes(shares: dict[str, float]) -> str:
    """One character per check: ``+`` clean, ``-`` junk, ``.`` no vote."""

    def vote(check: str) -> str:
        if check not in shares:
            return "."
        value = -shares[check] if check == "distinct" else shares[check]
        clean, junk = LIMITS[check]
        return "+" if value <= clean else "-" if value >= junk else "."

    return "".join(map(vote, LIMITS))


def weigh_votes(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of clean for each vote pattern, by expectation-maximisation over all texts.

    A check that is silent says nothing. At the start one junk vote outweighs
    all clean ones, as each check looks for another kind of junk.
    """
    patterns = list(counts)
    if not patterns:
        return {}
    n = np.array([counts[p] for p in patterns], float)
    seen = np.array([[[c == v for v in "+-"] for c in p] for p in patterns], float)  # pattern, check, vote
    clean = np.array([0.05 if "-" in p else 0.95 for p in patterns])
    for _ in range(rounds):
        score = []
        for share in (clean, 1 - clean):
            weight = n * share
            chance = np.einsum("p,pcv->cv", weight, seen) + 0.5
            chance /= chance.sum(axis=1, keepdims=True)
            if share is clean:
                chance[:, 1] = np.minimum(chance[:, 1], FALSE_ALARMS)
            score.append(np.log(weight.sum() + 1) + np.einsum("pcv,cv->p", seen, np.log(chance)))
        clean = 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50)))
    return dict(zip(patterns, clean.tolist(), strict=True))


def features(text: str, shares: dict[str, float]) -> np.ndarray:
    """Hashed counts of byte triples, scaled to length 1, and hashed steps of the measured shares."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    hashed = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA6B + raw[2:] * 0xC2B2AE35) >> 20
    row = np.sqrt(np.bincount(hashed, minlength=FEATURES).astype(np.float32))
    row /= max(1.0, float(np.linalg.norm(row)))
    for check, value in shares.items():
        row[zlib.crc32(f"{check}:{int(value * 20)}".encode()) % FEATURES] += 1
    return row


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def clean(self, text: str | None) -> float:
        """Probability that a text is clean; 0 for null, empty and blank ones."""
        if text is None or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(text, measure(text)) @ self.weights + self.bias, -50, 50))))


def _texts(column: pd.Series) -> list[str]:
    return [t if isinstance(t, str) else "" for t in column]


def fit_quality(docs: DataFrame, key: str, text: str) -> QualityModel:
    """Weigh the checks on all texts, then train the scorer on at most ``SAMPLE`` of them.

    The sample is the first by a hash of ``key``, and its texts are read whole. Without texts, the model
    finds everything but blank texts clean.
    """

    @F.pandas_udf("string")
    def pattern(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(measure(t)) for t in _texts(texts)], dtype=object)

    body = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where(F.trim("text") != "")
    # At most 3 to the number of checks patterns.
    counts = {r.votes: r["count"] for r in body.groupBy(pattern("text").alias("votes")).count().collect()}
    posterior = weigh_votes(counts)
    chosen = body.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(SAMPLE)

    @F.pandas_udf("votes string, features binary")
    def example(texts: pd.Series) -> pd.DataFrame:
        measured = [(t, measure(t)) for t in _texts(texts)]
        return pd.DataFrame({"votes": [votes(s) for _, s in measured], "features": [features(t, s).tobytes() for t, s in measured]})

    # One text per key. Only votes and features, which have a fixed size, leave the executors.
    texts = body.join(F.broadcast(chosen), "key").groupBy("key").agg(F.min("text").alias("text"))
    sample = texts.select("key", example("text").alias("x")).select("key", "x.*").orderBy("key").collect()
    if not sample:
        return QualityModel(np.zeros(FEATURES, np.float32), 5.0)
    x = np.stack([np.frombuffer(r.features, np.float32) for r in sample])
    y = np.array([posterior.get(r.votes, 0.5) for r in sample], np.float32)
    weights, bias, speed, bias_speed = np.zeros(FEATURES, np.float32), 0.0, np.zeros(FEATURES, np.float32), 0.0
    for _ in range(400):
        error = y - 1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50)))
        speed = 0.9 * speed + 0.5 * (x.T @ error / len(x) - 1e-5 * weights)
        bias_speed = 0.9 * bias_speed + 0.5 * float(error.mean())
        weights, bias = weights + speed, bias + bias_speed
    return QualityModel(weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """``docs`` with ``clean``: the probability that the text is clean. A column of that name is replaced."""

    @F.pandas_udf("double")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.clean(t) for t in _texts(texts)], dtype="float64")

    return docs.withColumn("clean", clean(F.col(f"`{text}`")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``clean`` (a probability) and ``keep``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, "text", fit_quality(docs, "doc_id", "text"))
    return scored.select("doc_id", "clean", (F.col("clean") >= KEEP_FROM).alias("keep"))
