"""Personal data: fixed patterns against plain searches, and the judged spans on examples made up for these tests."""

import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm import personal_data as pii
from ordermart.llm.boosting import fit_trees
from pyspark.sql import functions as F

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
# Addresses and numbers that belong to nobody.
USUAL = ["jo.d@mail.example.com", "10.20.30.40", "4111 1111 1111 1111", "5500005555555559", "+1 (212) 555-0123", "+49 30 12345678"]


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == 1:
        return all(int(p) <= 255 for p in match.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text) if holds(kind, m.group()))


@given(st.lists(st.one_of(st.sampled_from([*USUAL, "@", ".", "+", "a@b.c_d@e.f", "1.2.3", "😀", "256.1.1.1", "4111111111111112", "-", " "]), st.text("a1.@+- 9é(", max_size=9)), max_size=12).map("".join))
def test_usual_spans_equal_plain_searches(text):
    assert sorted(s for s, good in pii.usual_spans(text) if good) == plain_spans(text)


@pytest.fixture(scope="module")
def model():
    draw = np.random.default_rng(5)
    words = ["the", "of", "and", "naïve", "store", "on", "it", "milk"]
    around = lambda: " ".join(draw.choice(words, 6))
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    samples = []
    for _ in range(250):
        card = number(16)
        spans = [(f"{draw.choice(words)}{number(2)}@mail{number(1)}.example.com", 0), (".".join(map(str, draw.integers(1, 256, 4))), 1), (card, 2), (f"+1 ({number(3)}) 555-{number(4)}", 3)]
        samples += [(around() + " ", body, " " + around(), kind, kind != 2 or pii.passes_luhn(card)) for body, kind in spans]
    return pii.train(samples)


def test_data_in_unusual_forms_is_found_and_ordinary_numbers_are_left(model):
    personal = ["030 123 4567", "(212) 555-0123", "0049 171 5550123", "jo.d (at) example dot com", "4111.1111.1111.1111", "10[.]20[.]30[.]40"]
    ordinary = ["2024-05-12 at 10:30", "20240512143", "1.234.567,89", "1.2.3-4567", "978-3-16-148410-0", "at example.com", "1990-1995", "4111 1111 1111 1112"]
    texts = [f"the milk of {p} and the store" for p in [*personal, *ordinary]]
    found = [[t[s:e] for s, _, e, _ in spans] for t, spans in zip(texts, pii.find_spans(texts, model), strict=True)]
    right = sum(f == [p] for f, p in zip(found, personal, strict=False)) + sum(not f for f in found[len(personal) :])
    assert right >= 0.9 * len(texts), found


def test_columns_of_whole_texts(spark, model):
    texts = [None, "", *USUAL, " and ".join(USUAL) + " 😀 +1 (212) 555-0123 4111 1111 1111 1111", "no data", "12 " * 3]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, found string")
    rows = df.withColumn("spans", pii.personal_spans(F.col("text"), model)).withColumn("clean", pii.redacted(F.col("text"), F.col("spans"))).collect()
    for r in rows:
        spans = [tuple(s) for s in r.spans]
        assert spans == sorted(spans) and [s[:3] for s in spans if s[3]] == plain_spans(r.text or "")
        assert r.clean is None if r.text is None else not plain_spans(r.clean) and ("[phone]" in r.clean) == ("+1 (" in r.text or "+49" in r.text)
    assert rows[6].clean == "[phone]" and rows[-2].clean == "no data"
    assert df.limit(0).select(pii.personal_spans(F.col("text"), model)).count() == 0


def test_training_samples_come_from_whole_texts(spark):
    docs = spark.createDataFrame([(1, "x " * 30_000 + USUAL[0] + " y"), (2, None), (2, "4111 1111 1111 1112")], "doc_id long, text string")
    assert {s[1:] for s in pii.labelled_spans(docs, "doc_id", "text")} == {(USUAL[0], " y", 0, True), ("4111 1111 1111 1112", "", 2, False)}
    assert pii.labelled_spans(docs.limit(0), "doc_id", "text") == []
    nothing = pii.train([])
    assert [s[:3] for s in pii.find_spans([USUAL[1] + " (212) 555-0123"], nothing)[0]] == [(0, 1, 11)]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "1.", "@", "a@", "+1 ", " at ", "(at)a", "+1 (212) 555-0123 x ", "555-0123 "])
def test_time_grows_with_the_text(model, piece):
    start = time.process_time()
    pii.find_spans([piece * (200_000 // len(piece))], model)
    assert time.process_time() - start < 20


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).integers(0, 32, (4000, 5))
    y = ((x[:, 1] > 20) ^ (x[:, 3] > 8)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert ((trees.chance(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert fit_trees(x[:0], y[:0]).chance(x[:2]).tolist() == [0.5, 0.5]
