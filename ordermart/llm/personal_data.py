"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way; these spans always
count. Generous generators then propose further, overlapping spans, such as
phone numbers without a country code or addresses with "(at)". Boosted trees
judge them by their format and surroundings, and a threshold per kind, set on
examples that the trees didn't see, decides which are taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.boosting import TOP, BoostedTrees, fit_trees
from ordermart.llm.common import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't start inside a run of digits, so only its first digit is tried.
ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
LONG_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What the generators look for: "at" in brackets or as a word, dots written out, and digits with up to three marks between.
AT = re.compile(r"[(\[{\x20](?:at|AT)[)\]}\x20]")
DOTTED = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[{](?:dot|DOT)[)\]}]\x20?|\x20(?:dot|DOT)\x20)[A-Za-z0-9-]{1,63}){1,5}")
SPLIT_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:[(\[{\x20]{1,2}(?:\.|dot)[)\]}\x20]{1,2}[0-9]{1,3}){3}(?![0-9])")
LOOSE_NUMBER = re.compile(r"[0-9](?:[\x20().\-/]{0,3}[0-9]){6,}+")
GROUP = re.compile(r"[0-9]+")
PHONE_DIGITS, CARD_DIGITS = range(7, 16), range(14, 20)
# Nobody writes a number in more groups than this.
MOST_GROUPS = 7
LETTERS_AND_DIGITS = frozenset(LOCAL) - set("._%+-")

# Words that often stand before a number of each sort, in English, German, French and Spanish.
CUES = {
    1: ("phone", "tel", "call", "mobile", "fax", "telefon", "anruf", "téléphone", "appel", "teléfono", "móvil"),
    2: ("card", "visa", "karte", "carte", "tarjeta"),
    3: ("mail", "contact", "write", "kontakt", "correo"),
    4: ("host", "server", "address", "adresse", "dirección"),
    5: ("order", "invoice", "version", "isbn", "date", "no", "nr", "total", "rechnung", "datum", "facture", "factura", "fecha"),
}
CUE_OF = {word: number for number, words in CUES.items() for word in words}
WORD = re.compile(r"[^\W\d_]+")

# Characters before and after a span that the trees may look at.
AROUND = 40
# About so many texts, chosen by a hash of their key, and at most so many of their spans train the trees.
SAMPLE_TEXTS, SAMPLE_SPANS = 20_000, 4_000
# Share of right answers that a threshold must reach on unseen examples.
PRECISION = 0.98

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(GROUP.findall(text))


def usual_spans(text: str) -> Iterator[tuple[Span, bool]]:
    """Matches of the fixed patterns, kind by kind, and whether each passes its kind's check."""
    low, at = 0, text.find("@")
    while at >= 0:
        name = len(text[low:at]) - len(text[low:at].rstrip(LOCAL))
        host = HOST.match(text, at + 1) if name else None
        if host:
            yield (at - name, EMAIL, host.end()), True
        low = host.end() if host else at + 1
        at = text.find("@", low)
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        yield (m.start(), IP, m.end()), all(len(p) < 4 and int(p or 0) < 256 for p in parts)
    for m in LONG_NUMBER.finditer(text):
        digits = _digits(m.group()) if m.end() - m.start() < 40 else ""
        yield (m.start(), CARD, m.end()), len(digits) in CARD_DIGITS and passes_luhn(digits)
    for m in DIALLED.finditer(text):
        yield (m.start(), PHONE, m.end()), 10 <= len(_digits(m.group())) <= 15


def proposals(text: str) -> Iterator[Span]:
    """Everything that could be personal data, however it is written; spans overlap."""
    low = 0
    for m in AT.finditer(text):
        end = m.start() - text.startswith(" ", m.start() - 1) if m.start() else 0
        before = text[max(low, end - 64) : end]
        name, host = len(before) - len(before.rstrip(LOCAL)), DOTTED.match(text, m.end() + text.startswith(" ", m.end()))
        if name and host:
            yield end - name, EMAIL, host.end()
        low = m.end()
    for m in SPLIT_ADDRESS.finditer(text):
        yield m.start(), IP, m.end()
    for m in LOOSE_NUMBER.finditer(text):
        groups = [g.span() for g in GROUP.finditer(text, m.start(), m.end())]
        for first, (start, _) in enumerate(groups):
            if start and text[start - 1].isalnum():
                continue
            opened = start - 1 if start and text[start - 1] in "(+" else start
            n = 0
            for begin, end in groups[first : first + MOST_GROUPS]:
                n += end - begin
                if n > CARD_DIGITS[-1]:
                    break
                if text[end : end + 1].isalnum():
                    continue
                if n in PHONE_DIGITS:
                    yield opened, PHONE, end
                if n in CARD_DIGITS:
                    yield opened, CARD, end


def describe(text: str, span: Span) -> list[int]:
    """Format and context of a span as whole numbers from 0 to ``TOP``."""
    start, kind, end = span
    body, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]
    groups = [len(g) for g in GROUP.findall(body)] or [0]
    digits = _digits(body)
    words = WORD.findall(before)
    values = [
        kind, len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
        *[body.count(mark) for mark in ".-/ ("],
        len(set(body) - LETTERS_AND_DIGITS), sum(map(body.count, "([{")), body.lower().count("dot"), sum(c in "._0123456789" for c in body.split(" ")[0]),
        2 * body.startswith("+") + digits.startswith("00") + 4 * digits.startswith("0"),
        kind == CARD and passes_luhn(digits),
        int(digits[:1] or 0), sum(map(str.isalpha, body)) // 2,
        CUE_OF.get(words[-1].lower(), 0) if words else 0,
        *[0 if not c else 1 if c.isspace() else 2 if c.isalpha() else 3 if c.isdigit() else 4 if c in ".,;:" else 5 for c in (before[-1:], after[:1])],
        *[len(_digits(side[-12:] if side is before else side[:12])) for side in (before, after)],
    ]
    return [min(TOP, int(v)) for v in values]


# -- training ----------------------------------------------------------------


def _another_way(kind: int, body: str, draw: np.random.Generator) -> str:
    """The same data in a form that the fixed patterns miss."""
    one = lambda *choices: str(choices[draw.integers(len(choices))])
    digits = _digits(body)
    if kind == EMAIL:
        name, host = body.split("@")
        at, dots = ((" at ",), (" dot ",)) if draw.random() < 0.4 else ((" (at) ", " [at] ", "(at)", "[at]"), (".", " dot ", " (dot) ", "[dot]"))
        if draw.random() < 0.5:
            name = re.sub("[0-9]+", "", name) or name
        return name + one(*at) + host.replace(".", one(*dots))
    if kind == IP:
        return body.replace(".", one("[.]", "(.)", "[dot]", " . "))
    if kind == CARD:
        return one(".", "/", " - ", "  ").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, rest = digits[-10:-7], digits[-7:]
    mark = one(" ", "-", ".", "/")
    return one(f"({area}) {rest[:3]}-{rest[3:]}", f"0{area}{mark}{rest}", f"{area}{mark}{rest[:3]}{mark}{rest[3:]}", f"00{digits[:-10]} {area} {rest}", f"0{area} {rest[:3]} {rest[3:5]} {rest[5:]}")


def _ordinary(draw: np.random.Generator) -> str:
    """A number or address that names nobody: a date, an amount, a version, an order number."""
    n = lambda low, high: int(draw.integers(low, high))
    year, month, day, hour, minute = n(1950, 2030), n(1, 13), n(1, 29), n(0, 24), n(0, 60)
    forms = (
        f"{year}-{month:02}-{day:02} {hour:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}", f"{year}{month:02}{day:02}{hour:02}{minute:02}",
        f"{year}-{year + n(1, 9)}", f"{year}/{month:02}/{day:02}", f"{n(1, 999)}.{n(0, 1000):03}.{n(0, 1000):03}", f"{n(1, 999)} {n(0, 1000):03} {n(0, 1000):03}",
        f"{n(1, 30)}.{n(0, 30)}.{n(0, 30)}-{n(1000, 99999)}", f"978-{n(0, 10)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 10)}", f"{n(10**7, 10**9)}", f"{n(10**13, 10**18)}",
        f"{n(1000, 9999)} {n(1000, 9999)} {n(1000, 9999)} {n(1000, 9999)}", f"{n(1, 90)}.{n(1000, 9999)} {n(1, 90)}.{n(1000, 9999)}", " ".join(str(n(1, 100)) for _ in range(n(4, 12))),
        "shop at example.com", "look at home-page.org", "stay at www.example.net",
    )
    return forms[draw.integers(len(forms))]


def _examples(before: str, body: str, after: str, kind: int | None) -> Iterator[tuple[list[int], int, bool]]:
    """Proposals that touch ``body``, described, with their kind and whether they are right: the same span of that kind."""
    text, start = before + body + after, len(before)
    for span in set(proposals(text)):
        if span[0] < start + len(body) and span[2] > start:
            yield describe(text, span), span[1], span == (start, kind, start + len(body))


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: tuple[float, ...]


def train(samples: list[tuple[str, str, str, int, bool]], seed: int = 11) -> PersonalDataModel:
    """Fit the trees and set the thresholds.

    ``samples`` are spans with what stands before and after them, their kind,
    and whether they are personal data. Real ones also serve in other ways of
    writing; ordinary numbers, also made up here, take their places. Without
    samples nothing but the usual spans is found.
    """
    draw = np.random.default_rng(seed)
    cue = lambda *numbers: str(draw.choice([w for n in numbers for w in CUES[n]])) + str(draw.choice([" ", ": ", ". "]))
    own_cues = {EMAIL: 3, IP: 4, CARD: 2, PHONE: 1}
    rows = []  # (features, kind, right, held out)
    for number, (before, body, after, kind, real) in enumerate(samples):
        held_out = number % 3 == 0
        versions = [(body, kind if real else None)]
        if real:
            versions += [(_another_way(kind, body, draw), kind) for _ in range(2)]
        versions += [(_ordinary(draw), None) for _ in range(3)]
        for form, its_kind in versions:
            lead = before
            if draw.random() < 0.4:
                lead += cue(own_cues[its_kind]) if its_kind is not None else cue(5)
            rows += [(*example, held_out) for example in _examples(lead, form, after, its_kind)]
    if not rows:
        return PersonalDataModel(fit_trees(np.zeros((0, 1), int), np.zeros(0)), (2.0,) * len(KINDS))
    x, kinds, right, held_out = (np.array(part) for part in zip(*rows, strict=True))
    trees = fit_trees(x[~held_out], right[~held_out].astype(float))
    thresholds = []
    for kind in range(len(KINDS)):
        unseen = held_out & (kinds == kind)
        chance, truth = trees.chance(x[unseen]), right[unseen]
        order = np.argsort(-chance, kind="stable")
        precision = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(precision >= PRECISION)
        # Few examples prove little, so a threshold is at least a half.
        thresholds.append(max(0.5, float(chance[order[good[-1]]])) if len(good) else 2.0)
    return PersonalDataModel(trees, tuple(thresholds))


def labelled_spans(docs: DataFrame, key: str, text: str) -> list[tuple[str, str, str, int, bool]]:
    """Training samples from about ``SAMPLE_TEXTS`` whole texts: what the fixed patterns match, and whether it passes its check.

    Texts are chosen by a hash of their key, then at most ``SAMPLE_SPANS``
    spans by a hash of themselves, so reruns agree.
    """
    bound = min(2**64 - 1, 2**64 * SAMPLE_TEXTS // max(1, docs.count())) - 2**63
    some = docs.where(F.xxhash64(F.col(f"`{key}`")) <= F.lit(bound)).select(F.col(f"`{text}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"before": t[max(0, s - AROUND) : s], "body": t[s:e], "after": t[e : e + AROUND], "kind": k, "good": good}
                for t in map(lambda v: v.as_py() or "", batch.column(0))
                for (s, k, e), good in usual_spans(t)
                # Short or endless runs of digits are no likely mistakes.
                if good or 12 <= e - s <= 60
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("before", "string"), ("body", "string"), ("after", "string"), ("kind", "int32"), ("good", "bool")]))

    found = some.mapInArrow(cut, "before string, body string, after string, kind int, good boolean").distinct()
    return [tuple(r) for r in found.orderBy(F.xxhash64("before", "body", "after", "kind"), "before", "body", "after", "kind").limit(SAMPLE_SPANS).collect()]


# -- finding -----------------------------------------------------------------


def find_spans(texts: list[str], model: PersonalDataModel) -> list[list[tuple[int, int, int, bool]]]:
    """All spans of each text as (start, kind, end, usual), sorted.

    Further spans touch neither the usual ones nor each other; of overlapping
    proposals the most probable is taken, then the longest.
    """
    found, proposed, covered = [], [], []
    for i, text in enumerate(texts):
        usual = [span for span, good in usual_spans(text) if good]
        further = set(proposals(text))
        covered.append(bytearray(len(text) if further else 0))  # 1 for every character of a taken span
        if further:
            for start, _, end in usual:
                covered[i][start:end] = b"\1" * (end - start)
        found.append([(*span, True) for span in usual])
        proposed += [(i, span) for span in further if covered[i].find(1, span[0], span[2]) < 0]
    if proposed:
        chances = model.trees.chance(np.array([describe(texts[i], span) for i, span in proposed]))
        likely = [(-c, s[0] - s[2], i, s) for c, (i, s) in zip(chances.tolist(), proposed, strict=True) if c >= model.thresholds[s[1]]]
        for _, _, i, (start, kind, end) in sorted(likely):
            if covered[i].find(1, start, end) < 0:
                covered[i][start:end] = b"\1" * (end - start)
                found[i].append((start, kind, end, False))
    return [sorted(spans) for spans in found]


def personal_spans(text: Column, model: PersonalDataModel) -> Column:
    """Spans of personal data in a text as (start, kind, end, usual); positions in code points.

    ``kind`` is a position in ``KINDS``; ``usual`` marks what the fixed
    patterns found. A null text counts as empty and has no spans. Spans of
    different kinds may overlap.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())]))

    @F.arrow_udf("array<struct<start:int,kind:int,end:int,usual:boolean>>")
    def find(column: pa.Array) -> pa.Array:
        found = find_spans([t or "" for t in column.to_pylist()], model)
        names = ("start", "kind", "end", "usual")
        return pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in found], kind)

    return find(text)


def redact(text: str, spans: list[tuple]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become the first one."""
    parts, at = [], 0
    for start, kind, end, *_ in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(chain(parts, [text[at:]]))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` without the personal data at ``spans``; null stays null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t and redact(t, [tuple(s.values()) for s in spans or []]) for t, spans in zip(texts.to_pylist(), found.to_pylist(), strict=True)], pa.string())

    return cut(text, spans)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the usual spans, and all spans.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` (of the spans that the fixed patterns found), ``spans``
    (``kind:start:end``, comma-joined).
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train(labelled_spans(docs, "doc_id", "text"))).alias("found"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    usual = F.filter("found", lambda s: s["usual"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["usual"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)], F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
