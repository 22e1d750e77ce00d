"""Importance resampling against a plain version that hashes every word run on its own."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@given(st.text(st.sampled_from("aBz09 .,-_\n\x7f\x00éß語😀")), st.integers(1, 4))
def test_run_checksums_equal_those_of_the_runs_themselves(text, longest):
    n, found = resampling.run_checksums(text.encode(), longest)
    assert (n, found.tolist()) == (runs(text, longest)[0], [zlib.crc32(r) for r in runs(text, longest)[1]])


def test_a_checksum_can_be_shifted_over_any_length():
    for length in (0, 1, 63, 64, 4097, 300_000):
        start, rest = b"any start", bytes(length)
        moved = resampling.shift(np.array([zlib.crc32(start)], np.uint32), np.array([length]))
        assert moved[0] ^ zlib.crc32(rest) == zlib.crc32(start + rest)


def plain(docs, target, per_cent, seed, longest, buckets, min_words):
    found = {key: runs(text, longest) for key, text in docs}
    bucket = lambda run: zlib.crc32(run) % buckets
    s = Counter(bucket(r) for _, text in docs for r in runs(text, longest)[1])
    t = Counter(bucket(r) for text in target for r in runs(text, longest)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = {}
    for key, (_, features) in found.items():
        weight = sum(gain(bucket(r)) for r in features)
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows[key] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in rows if found[k][0] >= min_words), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(able[: len(able) * per_cent // 100], 1):
        rows[key][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


def test_draw_equals_a_plain_version(spark):
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(["Tea", "milk", "c-3", "naïve", "x" * 90, "the"], draw.integers(0, 30))) for _ in range(300)]
    docs = [*enumerate([None, "", " .,", "milk " * 50_000, *["the same text of seven words again " * 3] * 40, *texts])]
    target = [None, "milk naïve milk", "tea with milk"]
    df = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "body string")
    for longest, buckets in ((1, 10_000), (3, 70_000), (2, 7)):
        got = resampling.resample(df, "doc_id", "text", wanted, "body", 30, 7, longest, buckets, min_words=9)
        assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(docs, target, 30, 7, longest, buckets, 9)


def test_empty_tables_repeated_rows_and_null_keys(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    some = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b d")], schema)
    assert resampling.resample(empty, "doc_id", "text", some, "text", 50, 1).count() == 0
    rows = resampling.resample(some, "doc_id", "text", empty, "text", 100, 1, min_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and [r.doc_id for r in rows].count(1) == 2
