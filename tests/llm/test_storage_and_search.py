"""WARC archives, packing, token counts and vector search, against plain versions of the same work."""

import gzip
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ordermart.llm import exact_search, learned_search, packing, token_counts, warc
from pyspark.sql import functions as F

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = ["", "Hello  world\n\n new line", "it's 3.5 €, naïve café  x", " leading and trailing ", "😀😀 日本語 text", "tab\t\ttab \x1c odd", "word " * 3000, "<0x41> <|endoftext|> ▁x"]


# -- archives ----------------------------------------------------------------


def test_archives_give_back_every_page(spark, scratch):
    big = "x" * (17 << 20)
    pages = [(1, "http://a.example/ü b", "é" * 60), (2, None, "é" * 60), (3, "u\nv", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", big), (8, "u", "é" * 60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = os.path.join(scratch, "warc")
    warc.write_archives(df, "page_id", F.col("url"), F.col("html").cast("binary"), path)
    rows = warc.read_archives(spark, path).collect()
    assert {r.kind for r in rows} == {"record"}
    got = {r.record_id: r for r in rows}
    for page, _, html in pages:
        r = got[f"urn:page:{page}"]
        payload = (html or "").encode()
        assert r.payload_bytes == len(payload) and (r.payload is None or bytes(r.payload) == payload)
        assert (r.warc_type, r.refers_to) == (("revisit", "urn:page:1") if page in (2, 8) else ("response", None))
    for name in os.listdir(path):
        if name.startswith("part-"):
            with gzip.open(os.path.join(path, name)) as file:
                assert file.read().startswith(b"WARC/1.1\r\n")
    warc.write_archives(df.limit(0), "page_id", F.col("url"), F.col("html").cast("binary"), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def record(number: int, payload: bytes) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:n:{number}>\r\nContent-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, lambda raw: zlib.compress(raw, 6, 31)])
def test_damaged_archives_lose_only_the_damaged_record(pack):
    # The archives are damaged on purpose for this test.
    parts = [pack(record(i, os.urandom(300))) for i in range(5)]
    start = len(parts[0]) + len(parts[1])
    cut = b"".join([*parts[:2], parts[2][:150], *parts[3:]])
    rows = list(warc.salvage(cut))
    assert [r["record_id"] for r in rows if r["kind"] == "record"] == [f"urn:n:{i}" for i in (0, 1, 3, 4)]
    assert [(r["start"], r["end"]) for r in rows if r["kind"] == "gap"] == [(start, start + 150)]
    assert [r["kind"] for r in warc.salvage(b"junk" + cut[:-3])][:3] == ["gap", "record", "record"]
    assert not list(warc.salvage(b"")) and [r["kind"] for r in warc.salvage(b"no archive")] == ["gap"]


@pytest.mark.parametrize("level", [0, 6])
def test_a_damaged_member_gives_back_its_good_records(level):
    # The archives are damaged on purpose for this test.
    parts = [record(i, os.urandom(3000)) for i in range(9)]
    ids = lambda data: [int(r["record_id"][6:]) for r in warc.salvage(data) if r["kind"] == "record"]
    gaps = lambda data: sum(r["kind"] == "gap" for r in warc.salvage(data))
    member = lambda some: zlib.compress(b"".join(some), level, 31)
    bad = member([*parts[:3], parts[3].replace(b"Content-Length: 3", b"Content-Length: 4"), *parts[4:6]])
    assert ids(bad + member(parts[6:])) == [0, 1, 2, 4, 5, 6, 7, 8] and gaps(bad) == 1
    whole = member(parts[:6])
    cut = whole[: len(whole) * 3 // 4]
    assert ids(cut) == [0, 1, 2, 3] and gaps(cut) == 1
    assert ids(cut + member(parts[6:])) == [0, 1, 2, 3, 6, 7, 8]
    assert ids(cut + parts[6] + parts[7]) == [0, 1, 2, 3, 6, 7]
    unchecked = whole[:-8] + bytes(8) + member(parts[6:])
    assert ids(unchecked) == list(range(9)) and gaps(unchecked) == 1


# -- tokens ------------------------------------------------------------------


@needs_tokenizers
def test_packed_tokens_give_back_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None), (100, TEXTS[1])], "doc_id long, text string")
    pieces = packing.pack_documents(docs, packing.read_vocabulary(path), length=256).collect()
    found, filled = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.length == len(p.ids) // 4
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length))
    for doc, text in docs.collect():
        assert found[doc] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    total = sum(map(len, found.values()))
    assert sum(sum(n for _, n in parts) < 256 for parts in filled.values()) == (total % 256 > 0)
    assert packing.pack_documents(docs.limit(0), packing.read_vocabulary(path)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@needs_tokenizers
def test_token_counts_equal_a_full_tokenizer(spark):
    from tokenizers import Tokenizer, models, normalizers

    pieces = token_counts.read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    small = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("▁a", -3.0), ("b▁a", -1.5), ("aab", -3.0)]
    for vocabulary, by_byte, texts in ((pieces, True, TEXTS), (small, False, ["ab", "aabba ab", "abxyab zz", "b a", "xx  a", *TEXTS[:5]])):
        plain = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=by_byte))
        plain.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
        docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, F.col("text"), vocabulary).collect()}
        assert got == {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {99: 0}


# -- vectors -----------------------------------------------------------------


@pytest.fixture(scope="module")
def vectors():
    """Rows with a vector shared by many, ties, and vectors that can't be searched."""
    draw = np.random.default_rng(2)
    rows = [(i, draw.standard_normal(16).astype("float32").tolist()) for i in range(1500)]
    rows += [(i, rows[20][1]) for i in range(1500, 1900)]
    return rows, [*rows, (2000, None), (2020, [0.5, None] * 8), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [float("inf")] * 16), (2100, [])]


def best(rows, step):
    ids, values = np.array([i for i, _ in rows]), step(np.array([v for _, v in rows], float))
    wanted = {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[at]
        order = [j for j in np.lexsort((ids, -np.round(scores, 9))) if ids[j] != ids[at]][:20]
        wanted[int(ids[at])] = [(int(ids[j]), scores[j]) for j in order]
    return wanted


def test_exact_search_equals_all_products(spark, vectors):
    good, every = vectors
    df = spark.createDataFrame(every, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in exact_search.top_products(df, "vec_id", "embedding", F.col("id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == best(good, lambda x: np.floor(64 * x))
    assert exact_search.top_products(df.limit(0), "vec_id", "embedding", F.col("id") % 20 == 0, 20).count() == 0
    assert exact_search.top_products(df.limit(3), "vec_id", "embedding", F.col("id") == 0, 20).count() == 2


def test_learned_search_finds_nine_of_ten_neighbours(spark, vectors):
    good, every = vectors
    df = spark.createDataFrame([*every, (2120, [0.0] * 16)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id): r.score for r in learned_search.near_vectors(df, "vec_id", "embedding", F.col("id") % 20 == 0, 20).collect()}
    wanted = {(q, v): s for q, near in best(good, lambda x: x).items() for v, s in near}
    common = found.keys() & wanted.keys()
    assert len(common) >= 0.9 * len(wanted) and len(found) == len(wanted)
    assert all(found[p] == pytest.approx(wanted[p], abs=1e-9) for p in common)
    assert learned_search.near_vectors(df.limit(0), "vec_id", "embedding", F.col("id") % 20 == 0, 20).count() == 0
