"""Find secrets in texts: fixed patterns, and strings that look random rather than written.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A long run of key characters
is reported when the random model explains it better. Everything is built
from Spark SQL expressions; a model is one array of transition scores.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table

# Kinds in the order in which spans with the same start are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Runs of key characters that the models judge.
RUN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6
# Log-likelihood ratio per transition from which a run counts as random.
THRESHOLD = 0.5
# At most so many labelled strings of each class train the models.
SAMPLE = 3_000
# Characters are printable ASCII, numbered from 0; all others share a number.
SYMBOLS = 96
# Weight, in transitions, of single characters' frequencies after each character.
BACKOFF = 10.0
PLACEHOLDER = "[secret]"
# Characters in a block of a text whose secrets are replaced.
BLOCK = 1_000


def _symbol(char: Column) -> Column:
    code = F.ascii(char)
    return F.when(code.between(32, 126), code - 32).otherwise(SYMBOLS - 1)


def _transitions(text: Column) -> Column:
    """Numbers of a string's character pairs."""
    symbols = F.transform(F.split(text, ""), _symbol)
    following = F.slice(symbols, F.lit(2), F.greatest(F.size(symbols) - 1, F.lit(0)))
    pairs = F.zip_with(symbols, following, lambda a, b: a * SYMBOLS + b)
    return F.filter(pairs, lambda pair: pair.isNotNull())


def train_models(samples: DataFrame, value: str = "value", random: str = "random") -> list[float]:
    """Scores of all character transitions: log P(random) - log P(ordinary).

    ``samples`` has strings and whether they are random. Null labels and
    strings of under two characters don't count. Rare transitions fall back on
    how often their second character occurs. Without samples all scores are 0.
    """
    pairs = samples.where((F.length(value) > 1) & F.col(random).isNotNull()).select(
        F.col(random).cast("boolean").alias("random"), F.explode(_transitions(F.col(value))).alias("pair")
    )
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("yes"), F.count_if(~F.col("random")).alias("no")).collect()
    log = []
    for seen in ("yes", "no"):
        table = np.zeros((SYMBOLS, SYMBOLS))
        for r in counts:
            table[r.pair // SYMBOLS, r.pair % SYMBOLS] = r[seen]
        single = table.sum(axis=0) + 0.5
        log.append(np.log((table + BACKOFF * single / single.sum()) / (table.sum(axis=1, keepdims=True) + BACKOFF)))
    return (log[0] - log[1]).ravel().tolist()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running result of ``combine`` (a sum or a maximum of numbers from 0) over an array.

    Each turn combines every value with the one twice as far before it, so the
    time grows with the length times its logarithm.
    """
    powers = F.array(*[F.lit(1 << i) for i in range(31)])

    def earlier(done: Column, step: Column) -> Column:
        return F.concat(F.array_repeat(F.lit(0), step), F.slice(done, F.lit(1), F.size(done) - step))

    return _once(
        numbers,
        lambda values: F.aggregate(
            F.filter(powers, lambda step: step < F.size(values)), values, lambda done, step: F.zip_with(done, earlier(done, step), combine)
        ),
    )


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of a pattern's matches, leftmost first and without overlap; null text has none.

    The text between the matches and the matches themselves give the
    positions: both are cut by the same pattern.
    """

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running(F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match)), operator.add)
        return F.zip_with(ends, found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("text")))

    spans = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    kept = F.filter(spans, keep) if keep else spans
    tagged = F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    return F.when(text.rlike(pattern), tagged).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def find_secrets(docs: DataFrame, text: str, scores: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``secrets``: all spans as (start, kind, end), sorted; positions in code points.

    ``kind`` is a position in ``KINDS``. A null text counts as empty and has
    no spans. Spans of different kinds may overlap. A column named
    ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    table = F.split(F.lit(",".join(f"{s:.4f}" for s in scores)), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        total = F.aggregate(_transitions(span["text"]), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
        return total > threshold * (F.length(span["text"]) - 1)

    def is_long(span: Column) -> Column:
        return F.length(F.regexp_extract(span["text"], ASSIGN, 2)) >= MIN_VALUE

    every = F.concat(
        _spans(body, ASSIGN, "assign", is_long), _spans(body, ACCESS, "access"), _spans(body, HEX, "hex"), _spans(body, RUN, "random", is_random)
    )
    return docs.withColumn("secrets", F.array_sort(every))


def redact(docs: DataFrame, text: str, secrets: str = "secrets") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``[secret]``; overlapping spans become one.

    ``secrets`` lists the spans by their starts. The text is cut into blocks
    first, so that reaching a span doesn't mean counting from the text's start.
    """

    def without(x: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.slice(x["blocks"], first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)

        def pieces(reached: Column) -> Column:
            """The text before each span with the placeholder, and the text after the last one."""
            before = F.concat(F.array(F.lit(0)), F.slice(reached, F.lit(1), F.size(reached) - 1))
            cut = F.zip_with(
                x["spans"], before, lambda s, at: F.when(s["start"] < at, "").otherwise(F.concat(between(at, s["start"]), F.lit(PLACEHOLDER)))
            )
            return F.concat(cut, F.array(between(F.element_at(reached, -1), x["length"])))

        cleaned = F.array_join(_once(_running(F.transform(x["spans"], lambda s: s["end"]), lambda a, b: F.greatest(a, b)), pieces), "")
        return F.when(F.size(x["spans"]) > 0, cleaned).otherwise(x["text"])

    body = F.col(f"`{text}`")
    blocks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    parts = F.struct(F.col(secrets).alias("spans"), blocks.alias("blocks"), F.length(body).alias("length"), body.alias("text"))
    return docs.withColumn(text, _once(parts, without))


def labelled_samples(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Training strings for the models: digests in three alphabets as random, identifiers as ordinary.

    The identifiers are the runs of key characters that texts contain, joined
    in the ways of names and paths, also in capitals and with dates and
    numbers. Runs as long as a key are left out, as they may be secrets. About
    ``SAMPLE`` texts serve, chosen by a hash of their key and first
    characters, so reruns agree.
    """
    long_enough = docs.where(F.length(text) > 20)
    # Hashes are spread evenly over 64 bits.
    bound = min(2**64 - 1, 2**64 * SAMPLE // max(1, long_enough.count())) - 2**63
    some = long_enough.where(F.xxhash64(F.col(f"`{key}`"), F.substring(F.col(text), 1, 400)) <= F.lit(bound))
    runs = F.filter(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z0-9+/_-]{2,}"), F.lit(0)), lambda run: F.length(run) < 20)
    words = F.slice(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z]{2,19}"), F.lit(0)), 1, 4)
    some = some.select(F.sha2(text, 512).alias("digest"), runs.alias("runs"), words.alias("words"))
    secret = F.base64(F.unhex("digest"))
    number = F.conv(F.substring("digest", 1, 15), 16, 10)
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(number.cast("long"), F.lit(20_000)).cast("int"))
    title, name = F.array_join("words", "-"), F.array_join("words", "_")

    def in_turn(turn: int, sep: str, every: int = 4) -> Column:
        """One in ``every`` runs of a text, joined."""
        return F.array_join(F.filter("runs", lambda _, i: i % every == turn), sep)

    random = [secret, F.substring("digest", 1, 40), F.upper(F.substring(secret, 1, 40))]
    ordinary = [
        *[in_turn(turn, sep) for turn, sep in enumerate(("", "_", "-", "/"))],
        F.replace(F.initcap(in_turn(0, " ", every=2)), F.lit(" "), F.lit("")),
        F.upper(in_turn(1, "_")),
        number,
        F.concat(F.lit("/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/"), title),
        F.concat(title, F.lit("-"), F.date_format(day, "yyyy-MM-dd")),
        F.concat(name, F.lit("_"), F.date_format(day, "yyyyMMdd"), F.lit("_"), F.substring(number, 1, 6)),
    ]
    labelled = [F.struct(v.alias("value"), F.lit(label).alias("random")) for label, values in ((True, random), (False, ordinary)) for v in values]
    return some.select(F.explode(F.array(*labelled)).alias("sample")).select("sample.*")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans that the fixed patterns found), ``spans``
    (``kind:start:end``, comma-joined).
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, "text", train_models(labelled_samples(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
