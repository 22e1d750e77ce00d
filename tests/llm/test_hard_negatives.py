"""Hard negatives against all scores, worked out one by one."""

import numpy as np
import pytest

from ordermart.llm import hard_negatives as hn
from pyspark.sql import functions as F


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 35, 37), (70, 64, 130), (40, 100, 41)])
@pytest.mark.parametrize("most", [300, 2**29])
def test_products_are_exact(shape, most):
    n, depth, m = shape
    draw = np.random.default_rng(1)
    a, b = draw.integers(-most, most, (n, depth)), draw.integers(-most, most, (depth, m))
    assert (hn.strassen(a, b) == a @ b).all()


def plain(rows, positives, negatives):
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-score(vector, v), i, lb) for i, lb, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:negatives]
            found |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("block", [hn.BLOCK, 400])
def test_negatives_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    draw = np.random.default_rng(4)
    # A third of all vectors are equal; scores tie often, and label 3 has a single row.
    rows = [(i, int(draw.integers(0, 3)), draw.integers(-4, 9, 5).tolist() if i % 3 else [2, 1, 0, 3, 1]) for i in range(300)] + [(300, 3, [1] * 5)]
    odd = [(None, 1, [1.0] * 5), (310, None, [1.0] * 5), (320, 1, None), (330, 1, [1.0, None] * 2 + [1.0]), (340, 1, [float("nan")] * 5), (350, 1, []), (360, 1, [1.0])]
    every = [(i, lb, [x / 4 + 0.1 for x in v], "x") for i, lb, v in [*rows, *rows[:5]]] + [(*r, "x") for r in odd]
    df = spark.createDataFrame(every, "vec_id long, label int, embedding array<double>, part string")
    got = hn.hard_negatives(df, "vec_id", "embedding", "label", F.col("id") % 10 == 0, steps=4)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == plain(rows, 5, 3)


def test_empty_tables_and_tables_without_anchors(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.7])], "vec_id long, label int, embedding array<double>")
    run = lambda rows, anchor: [tuple(r) for r in hn.hard_negatives(rows, "vec_id", "embedding", "label", anchor, steps=10).collect()]
    assert run(df.limit(0), F.col("id") > 0) == [] == run(df, F.col("id") > 9)
    assert run(df, F.col("id") == 1) == [(1, 2, 1, 3, 100, 70)]
