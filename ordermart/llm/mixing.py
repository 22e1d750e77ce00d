"""Mix document sources to target weights by a minimum-cost flow.

Documents may belong to several sources. They are first summed by membership
pattern (the set of sources a document is in), which leaves a graph small
enough for the driver: patterns supply words, sources demand their quotas.
Words flow from patterns to quotas so that as little text as possible is
repeated: every further part of a copy costs more than the part before, so no
text is used twice while fresh text could serve the same quota. Each
pattern's share is then filled with whole documents in a seeded random order.
"""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, free_name, read_table, small_table, word_count

# Documents are ordered by a hash of ORDER_BITS bits, searched LEVEL_BITS at a time.
ORDER_BITS, LEVEL_BITS = 60, 12
# A stretch of the order with at most so many documents is settled document by document.
SETTLE_ROWS = 20_000
# A rest that at most so many documents fill is made up of the largest that fit.
SINGLE_ROWS = 12
# Parts into which a copy is split for the flow; each part costs more than the one before.
COPY_PARTS = 4


def capped_targets(sizes: dict, weights: dict, total: float, max_copies: float) -> dict:
    """Shares of ``total`` by weight, none above ``max_copies`` times its source's size.

    What a full source can't take is shared again among the others by weight.
    """
    targets = {s: 0.0 for s in sizes}
    open_, left = [s for s in sizes if sizes[s] > 0], float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / weight > max_copies * sizes[s]]
        if not full:
            targets.update({s: left * weights[s] / weight for s in open_})
            break
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def route_words(patterns: list[tuple[list, int]], quotas: dict, max_copies: int) -> list[int]:
    """Words to take from each pattern (its sources, its words) at least total repetition cost.

    Costs arise only where a pattern's words are taken and rise with each
    part of a copy. So the cheapest flow is the largest flow with one part of
    each pattern, enlarged with the next part, and so on.
    """
    flow: list[dict] = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    left = {s: int(round(q)) for s, q in quotas.items()}
    users: dict = {}
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            users.setdefault(s, []).append(p)
    for part in range(1, max_copies * COPY_PARTS + 1):
        for p, (_, words) in enumerate(patterns):
            while (room := words * part // COPY_PARTS - sum(flow[p].values())) > 0:
                path = _path_to_quota(p, flow, left, users)
                if not path:
                    break
                moved = min([room, left[path[-1][1]], *(flow[q][s] for (_, s), (q, _) in zip(path, path[1:], strict=False))])
                for q, s in path:
                    flow[q][s] += moved
                for (_, s), (q, _) in zip(path, path[1:], strict=False):
                    flow[q][s] -= moved
                left[path[-1][1]] -= moved
    return [sum(f.values()) for f in flow]


def _path_to_quota(start: int, flow: list[dict], left: dict, users: dict) -> list[tuple]:
    """Shortest way from a pattern to a source with quota left: (pattern, source) steps.

    Between two steps, the second pattern gives up words that it has routed
    to the first step's source.
    """
    came: dict = {}  # source -> the pattern that reached it
    gave: dict = {}  # pattern -> the source from which it was reached
    queue = deque([start])
    while queue:
        p = queue.popleft()
        for s in flow[p]:
            if s in came or s not in left:
                continue
            came[s] = p
            if left[s] > 0:
                path = [(p, s)]
                while p != start:
                    s = gave[p]
                    p = came[s]
                    path.append((p, s))
                return path[::-1]
            for q in users[s]:
                if q != start and q not in gave and flow[q][s] > 0:
                    gave[q] = s
                    queue.append(q)
    return []


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of the order that fill one pattern's rest until no document of a stretch fits, and the words still wanted then.

    All up to the first document that doesn't fit are taken, and again behind
    it. A rest of few documents is made up of the largest that fit, one by one.
    """
    rows = rows.sort_values("place")
    place, words, longest = (rows[c].to_numpy("int64") for c in ("place", "words", "longest"))
    left, runs = int(rows["rest"].iloc[0]), []
    while left > 0:
        # A run's limit tells single rows apart, so rows that repeat can end it.
        open_ = (longest <= left) & (np.cumsum(words <= left) > 0)
        place, words, longest = place[open_], words[open_], longest[open_]
        fits = np.where(words <= left, words, 0)
        if not fits.any():
            break
        whole = int(np.searchsorted(np.cumsum(words), left, "right"))
        taken = slice(0, whole) if whole and (not runs or whole > SINGLE_ROWS) else slice(int(fits.argmax()), int(fits.argmax()) + 1)
        runs.append((place[taken][0], place[taken][-1], left))
        left -= int(words[taken].sum())
        place, words, longest = (np.delete(column, taken) for column in (place, words, longest))
    runs.append((None, None, left))
    return pd.DataFrame([(rows["pattern"].iloc[0], *run) for run in runs], columns=["pattern", "first", "last", "most"], dtype=object)


def _taken_runs(work: WorkTables, sized: DataFrame, rests: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Per pattern, the runs of the seeded order whose documents hold its rest of words.

    A run is its first and last place and the most words that a document in
    it may have. Only documents that don't fit are left out, until none fits.
    The order is searched like a tree:
    sums per stretch find the stretch in which the rest is reached, then that
    stretch is searched, until few enough documents are left. What they leave
    open is searched for behind them. No step sorts or gathers a pattern's
    documents.
    """
    runs: dict[str, list[tuple[int, int, int]]] = {p: [] for p in rests}
    wanted = {p: (0, rest) for p, rest in rests.items() if rest > 0}
    while wanted:
        wanted = _take_until_full(work.spark, sized, wanted, runs)
    return runs


def _take_until_full(spark: SparkSession, sized: DataFrame, wanted: dict[str, tuple[int, int]], runs: dict) -> dict[str, tuple[int, int]]:
    """Add the runs up to where each pattern's rest is reached, and behind it what fits of the next documents.

    ``wanted`` has the place from which to take and the rest; so has the result, for patterns that need more.
    """
    search = {p: (0, rest) for p, (_, rest) in wanted.items()}
    settle: list[tuple] = []
    for level in range(1, ORDER_BITS // LEVEL_BITS + 1):
        if not search:
            break
        shift = ORDER_BITS - LEVEL_BITS * level
        at = small_table(
            spark, [(p, prefix, rest, *wanted[p]) for p, (prefix, rest) in search.items()], "pattern string, prefix long, rest long, since long, most long"
        )
        within = sized.join(at, "pattern").where(
            (F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix")) & (F.col("place") >= F.col("since")) & (F.col("words") <= F.col("most"))
        )
        sums = within.groupBy("pattern", "rest", F.shiftright("place", shift).alias("stretch")).agg(
            F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")
        )
        upto = Window.partitionBy("pattern").orderBy("stretch")
        reached = (
            sums.withColumn("upto", F.sum("words").over(upto))
            .where(F.col("upto") > F.col("rest"))
            .withColumn("near", F.sum("rows").over(upto))
            .groupBy("pattern")
            .agg(
                F.min_by(F.struct("stretch", "words", "upto", "rest"), "stretch").alias("hit"),
                F.max(F.when(F.col("near") <= SETTLE_ROWS, F.col("stretch"))).alias("far"),
            )
        )
        found, far = {}, {}
        for r in reached.collect():
            found[r.pattern], far[r.pattern] = r.hit, r.far
        for p, (prefix, _) in list(search.items()):
            since, most = wanted[p]
            first = max(since, prefix << (shift + LEVEL_BITS))
            hit = found.get(p)
            del search[p]
            if hit is None:  # the rest takes in everything here
                runs[p].append((first, ((prefix + 1) << (shift + LEVEL_BITS)) - 1, most))
                continue
            if (hit.stretch << shift) > first:
                runs[p].append((first, (hit.stretch << shift) - 1, most))
            rest = hit.rest - (hit.upto - hit.words)
            if far[p] is not None or shift == 0:
                # Stretches behind it give more documents to fill up with.
                end = hit.stretch if far[p] is None else far[p]
                settle.append((p, max(since, hit.stretch << shift), ((end + 1) << shift) - 1, rest))
            else:
                search[p] = (hit.stretch, rest)
    if not settle:
        return {}
    ends = {p: high + 1 for p, _, high, _ in settle}
    at = small_table(spark, settle, "pattern string, low long, high long, rest long")
    # A document longer than the rest can't fit.
    last = sized.join(at, "pattern").where(F.col("place").between(F.col("low"), F.col("high")) & (F.col("words") <= F.col("rest")))
    last = last.groupBy("pattern", "place", "rest").agg(F.sum("words").alias("words"), F.max("words").alias("longest"))
    left = {p: rest for p, _, _, rest in settle}
    for r in last.groupBy("pattern").applyInPandas(_fill, "pattern string, first long, last long, most long").collect():
        if r.first is None:
            left[r.pattern] = r.most
        else:
            runs[r.pattern].append((r.first, r.last, r.most))
    return {p: (ends[p], rest) for p, rest in left.items() if rest > 0 and ends[p] < 1 << ORDER_BITS}


def mix_sources(docs: DataFrame, sources: Column, size: Column, quotas, max_copies: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with ``copies``: how often the mix uses each document (0 to ``max_copies``).

    ``sources`` is an array of a document's sources; null is a source like
    any other, an empty array is in none and gets no copies. ``size`` counts
    words (null: 0). ``quotas`` maps a source to the words wanted from it, or
    is a function that gets the words of each source and returns that map.
    The seed and all columns' values decide the order, so reruns agree and
    rows that repeat exactly are taken together. An empty input gives an
    empty result. A column named ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    spark = docs.sparkSession
    work = WorkTables(spark, "mix")
    pattern, place = free_name(docs, "pattern"), free_name(docs, "place")
    key = F.to_json(F.array_sort(F.array_distinct(sources)))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]), 64 - ORDER_BITS)
    length = F.coalesce(size.cast("long"), F.lit(0))
    keyed = docs.withColumns({pattern: F.coalesce(key, F.lit("[]")), place: order})
    sized = work.write(
        "sized",
        keyed.select(F.col(pattern).alias("pattern"), F.col(place).alias("place"), length.alias("words")),
    )
    # One row per membership pattern.
    totals = {r.pattern: r.words for r in sized.groupBy("pattern").agg(F.sum("words").alias("words")).collect()}
    patterns = [(json.loads(p), words) for p, words in sorted(totals.items())]
    if callable(quotas):
        by_source: dict = {}
        for members, words in patterns:
            for s in members:
                by_source[s] = by_source.get(s, 0) + words
        quotas = quotas(by_source)
    take = dict(zip(sorted(totals), route_words(patterns, quotas, max_copies), strict=True))
    whole = {p: take[p] // totals[p] if totals[p] else 0 for p in totals}
    runs = _taken_runs(work, sized, {p: take[p] - whole[p] * totals[p] for p in totals})
    work.remove("sized")

    plan = small_table(
        spark, [(p, int(whole[p]), runs[p]) for p in totals], f"`{pattern}` string, _whole int, _runs array<struct<first:long,last:long,most:long>>"
    )
    more = F.exists("_runs", lambda r: F.col(place).between(r["first"], r["last"]) & (length <= r["most"])).cast("int")
    return keyed.join(plan, pattern).select(*[f"`{c}`" for c in docs.columns], (F.col("_whole") + more).alias("copies"))


# Weights that sources get in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
# Words of the whole mix, as a share of all words, and how often a text may be used.
MIX_SHARE, MAX_COPIES = 1.5, 2


def rotating_quotas(sizes: dict) -> dict:
    """Targets of the sources: weights 3, 1, 2 in turn by name (null last), 150 % of all words in all."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    return capped_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_COPIES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a training mix takes when sources are weighed 3, 1, 2 in turn.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from its source), ``taken`` (words taken, repeats counted).
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    seen: dict = {}

    def quotas(sizes: dict) -> dict:
        seen.update({s: (sizes[s], t) for s, t in rotating_quotas(sizes).items()})
        return {s: t for s, (_, t) in seen.items()}

    mixed = mix_sources(docs, F.array("source"), F.col("size"), quotas, MAX_COPIES)
    per_source = small_table(spark, [(s, n, t) for s, (n, t) in seen.items()], "name string, source_size long, target double")
    return mixed.join(per_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
