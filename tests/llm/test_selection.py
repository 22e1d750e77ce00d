"""Quality, near copies, secrets, mixing and sharding on small texts made up for these tests."""

import itertools
import random
import re

import numpy as np
import pytest

from ordermart.llm import mixing, near_copies, quality, secrets, sharding
from ordermart.llm.components import components
from pyspark.sql import functions as F

DOC = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, ties, a repeated row, and columns that clash with results."""
    rows = [
        (1, None, "a", "x", "s"), (2, "", "a", None, None), (3, "   \n", None, "x", None), (4, "one", "b", None, "s"),
        (5, "word " * 60_000, "b", "x", "s"), (6, "same text of a few words", "c", "x", None), (7, "same text of a few words", "c", "x", None),
        (7, "same text of a few words", "c", "x", None), (8, "ünï " * 40, None, None, None), (9, "a" * 300_000, "a", None, None),
    ]
    return spark.createDataFrame(rows, DOC)


# -- sharding ----------------------------------------------------------------


def test_shards_are_contiguous_balanced_and_gapless(spark, odd_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("weight"))
    rows = sharding.shard_by_bytes(docs, F.col("weight"), 7, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals = [sum(r.weight for r in rows if r.shard == s) for s in range(7)]
    assert max(totals) - min(totals) <= 2 * 90
    for s in range(7):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
    odd = sharding.shard_by_bytes(odd_docs, F.length("text"), 3, ["doc_id"])
    assert odd.count() == 10 and odd.columns[-2:] == ["shard", "slot"]
    assert sharding.shard_by_bytes(odd_docs.limit(0), F.length("text"), 3, ["doc_id"]).count() == 0


# -- mixing ------------------------------------------------------------------


def test_targets_stop_at_the_cap_and_the_excess_is_shared():
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 0}
    targets = mixing.capped_targets(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 3150, 2)
    assert targets == pytest.approx({"a": 200, "b": 2950 / 3, "c": 2950 * 2 / 3, None: 0})


def test_flow_reaches_quotas_through_shared_documents_with_least_repetition():
    # "a" alone has too little; the shared documents must serve it, and "b" use its own.
    patterns = [(["a"], 10), (["a", "b"], 100), (["b"], 100)]
    taken = mixing.route_words(patterns, {"a": 100, "b": 100}, 2)
    assert sum(taken) == 200 and all(t <= words for t, (_, words) in zip(taken, patterns, strict=True))
    assert mixing.route_words([(["a"], 10)], {"a": 100}, 2) == [20]
    assert mixing.route_words([([], 10)], {"a": 100}, 2) == [0]


def test_mix_meets_every_target_and_repeats_itself(spark, odd_docs):
    rows = [(i, ["a", "b", None][i % 3] if i % 2 else "a", 1 + i * i % 97) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    seen = {}
    mix = lambda: mixing.mix_sources(docs, F.array("source"), F.col("words"), lambda s: seen.setdefault("t", mixing.rotating_quotas(s)))
    first = sorted(map(tuple, mix().collect()))
    assert first == sorted(map(tuple, mix().collect()))
    for source, target in seen["t"].items():
        assert abs(sum(w * c for _, s, w, c in first if s == source) - target) <= 3
    assert {c for *_, c in first} <= {0, 1, 2}
    odd = mixing.mix_sources(odd_docs, F.array("source"), F.length("text"), mixing.rotating_quotas)
    assert odd.count() == 10 and odd.columns == [*odd_docs.columns, "copies"]
    assert mixing.mix_sources(odd_docs.limit(0), F.array("source"), F.length("text"), mixing.rotating_quotas).count() == 0


@pytest.mark.parametrize("settle", [mixing.SETTLE_ROWS, 40])
def test_a_giant_document_at_the_cut_is_the_only_one_left_out(spark, monkeypatch, settle):
    monkeypatch.setattr(mixing, "SETTLE_ROWS", settle)
    docs = spark.range(3001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 3000, 1_000_000).otherwise(100 + F.col("id") % 7).alias("words"))
    for seed in (1, 2, 3):
        mixed = mixing.mix_sources(docs, F.array(F.lit("a")), F.col("words"), {"a": 280_000}, seed=seed)
        taken, giants = mixed.agg(F.sum(F.col("words") * F.col("copies")), F.sum(F.when(F.col("doc_id") == 3000, F.col("copies")))).first()
        assert 280_000 - 100 < taken <= 280_000 and giants == 0


# -- near copies -------------------------------------------------------------


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected_groups(docs, words, per_cent):
    sets = {i: shingles(t, words) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= per_cent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("words", "per_cent"), [(3, 90), (5, 80)])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, words, per_cent):
    draw = random.Random(3)
    docs = []
    for _ in range(25):
        base = [f"W{draw.randrange(900)}" for _ in range(draw.choice([2, 9, 12, 40, 150, 700]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 30)):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            docs.append((len(docs), " ".join(copy)))
    docs += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "W1 w2"), (1004, "w1\nW2 ")]
    got = near_copies.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text", words, per_cent)
    assert {tuple(r) for r in got.collect()} == expected_groups(docs, words, per_cent)


@pytest.mark.parametrize("size", [40, 300, 2500])
def test_points_let_only_near_links_through(size):
    draw, similar = np.random.default_rng(7), near_copies.Similarity(80)
    grams = lambda n: draw.integers(0, 1 << 64, n, np.uint64)
    base = grams(size)
    # Sets that share 97 % of one set link with each other; with 79 % they share about two thirds of all n-grams.
    sets = [np.unique(np.concatenate([base[: size * share // 100], grams(size - size * share // 100)])) for share in [97] * 40 + [79] * 40]
    found = {tuple(sorted(map(int, pair))) for pair in near_copies._possible([near_copies.point(s) for s in sets], similar)}
    common = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in itertools.combinations(range(80), 2)}
    linked = {pair for pair, n in common.items() if similar.linked(n, *(len(sets[i]) for i in pair))}
    assert len(linked) == 40 * 39 // 2 and linked <= found
    assert len(found - linked) <= len(common) // 50


def test_near_copies_take_odd_rows(spark, odd_docs):
    got = {(r.doc_id, r.component_id) for r in near_copies.near_copies(odd_docs, "doc_id", "text").collect()}
    assert {(6, 6), (7, 6), (1, 1), (2, 2)} <= got and len(got) == 9
    assert near_copies.near_copies(odd_docs.limit(0), "doc_id", "text").count() == 0
    kept = near_copies.one_per_group(odd_docs, "doc_id", near_copies.near_copies(odd_docs, "doc_id", "text"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (103, 103)]
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


# -- secrets -----------------------------------------------------------------


def expected_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN.replace("((?i:", "((?ai:"), text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_pattern_spans_equal_a_plain_search_and_random_strings_are_added(spark, odd_docs):
    # All credentials are made up for this test.
    texts = [
        'é "password": "hunter22" and Api_Key=abc token=token:abcdefgh', "AKIA" + "Q7" * 8 + " xAKIAAKIA" + "B" * 17, "0123456789abcdef" * 3 + " 😀 secret = zzzzzz",
        "secret=short secret=longer1 passwd: 'a.b-c=d'", "plain words only", "key qZ7xK1vR9mT3wY5pL8nB2cD6fG4hJ0sA end", "internationalization_of_the_customer_names",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = spark.range(400).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"), F.lit(True).alias("random"))
    names = spark.range(400).select(F.element_at(F.array(*map(F.lit, ["customer_name_of_the_order", "the_internal_table_names", "international_station"])), (F.col("id") % 3 + 1).cast("int")).alias("value"), F.lit(False).alias("random"))
    scores = secrets.train_models(digests.unionByName(names))
    found = {r.doc_id: r for r in secrets.find_secrets(docs, "text", scores).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].secrets if s.kind < 3] == expected_spans(text)
    assert [(s.start, s.kind, s.end) for s in found[5].secrets] == [(4, 3, 36)] and not found[6].secrets
    clean = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(docs, "text", scores), "text").collect()}
    assert clean[3] == "secret=short [secret] [secret]'" and clean[4] == texts[4]
    odd = secrets.redact(secrets.find_secrets(odd_docs, "text", secrets.train_models(digests.limit(0))), "text")
    assert odd.count() == 10 and odd.where("text is null").count() == 1


def test_thousands_of_secrets_in_one_text(spark):
    # All credentials are made up for this test.
    text = " é😀 ".join(f"token=abcdefgh{i}" for i in range(5_000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), "text", [0.0] * secrets.SYMBOLS**2)
    row = found.withColumn("whole", F.col("text")).transform(lambda df: secrets.redact(df, "text")).first()
    assert [tuple(s) for s in row.secrets] == expected_spans(row.whole)
    assert row.text == " é😀 ".join(["[secret]"] * 5_000)


def test_dated_paths_and_long_numbers_are_no_secrets(spark):
    # All texts and keys are made up for this test. The documents that train the models have no digit.
    draw = random.Random(2)
    word = lambda: "".join(draw.choice(["the", "ra", "li", "on", "te", "mi", "sa", "ver"]) for _ in range(draw.randrange(1, 4)))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(40))) for i in range(500)], "doc_id long, text string")
    plain = ["see /2024/05/12/the-summer-market for more", "number 40718293650172839465 and 00000000000000000000", "IMG_20240512_183045_terrace", "/list/20417/item/88120934", "TheraliOnteSamiVerli"]
    keys = ["qZ7xK1vR9mT3wY5pL8nB2cD6fG4hJ0sA", "x8k2q9z4w7v1j6t3y5b0"]
    scores = secrets.train_models(secrets.labelled_samples(docs))
    texts = spark.createDataFrame(list(enumerate(plain + keys)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(texts, "text", scores), "text").collect()}
    assert [found[i] for i in range(len(found))] == plain + ["[secret]"] * len(keys)
    # The sample doesn't depend on where the rows lie.
    many = docs.crossJoin(spark.range(20)).select((F.col("doc_id") * 20 + F.col("id")).alias("doc_id"), F.concat_ws(" ", "text", "id").alias("text"))
    sample = lambda df: sorted(map(tuple, secrets.labelled_samples(df).collect()))
    first = sample(many.repartition(3))
    assert first == sample(many.repartition(7, F.col("text")))
    assert 0.8 < sum(r[1] for r in first) / 3 / secrets.SAMPLE < 1.2


# -- quality -----------------------------------------------------------------


def test_classifier_learns_junk_without_labels(spark, odd_docs):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice(["the", "ra", "li", "on", "te", "mi"]) for _ in range(draw.randrange(1, 4)))
    text = lambda: " ".join(word() for _ in range(80)).capitalize() + "."
    junk = [lambda: text().replace(" ", "### "), lambda: text().upper(), lambda: "Buy " * 100, lambda: text().replace(" ", " | ")]
    docs = [(i, junk[i % 4]() if i % 8 < 1 else text(), i % 8 < 1) for i in range(800)]
    df = spark.createDataFrame(docs, "doc_id long, text string, junk boolean")
    scored = quality.score_quality(df, "text", quality.fit_quality(df, "doc_id", "text")).collect()
    right = sum((r.clean < quality.KEEP_FROM) == r.junk for r in scored)
    assert right >= 0.97 * len(docs)
    # Junk that starts after 25,000 characters counts as well. Long texts need many different words to look clean.
    many = lambda: " ".join("".join(draw.choice(["the", "ra", "li", "on", "te", "mi"]) for _ in range(draw.randrange(4, 8))) for _ in range(2_500))
    late = spark.createDataFrame([(1_000 + i, many() + (" ### | " * 9_000 if i % 4 == 0 else ""), i % 4 == 0) for i in range(80)], df.schema)
    judged = quality.score_quality(late, "text", quality.fit_quality(late.unionByName(df), "doc_id", "text")).collect()
    assert sum((r.clean < quality.KEEP_FROM) == r.junk for r in judged) >= 0.97 * len(judged)
    odd = quality.score_quality(odd_docs, "text", quality.fit_quality(odd_docs, "doc_id", "text"))
    assert {r.doc_id for r in odd.where("clean = 0").collect()} >= {1, 2, 3}
    assert quality.score_quality(odd_docs.limit(0), "text", quality.fit_quality(odd_docs.limit(0), "doc_id", "text")).count() == 0
