"""Find documents whose sets of word n-grams overlap, by an index of group counts.

N-grams are hashed into groups. Two sets that are similar enough differ in
fewer n-grams than there are groups, so at least one group is the same in
both; such groups bring possible partners together, and no link is lost. Each
set is also a point: whether its number of n-grams is odd, for many small
groups. Two sets differ in at least as many n-grams as their points do in
groups, and so do all sets below two tree nodes whose counts of odd groups lie
apart. Every pair must pass this bound before its texts are fetched and
compared in full.

Equal sets are merged first. Then every set is compared with two partners
only, and with two more from clusters other than its own, which joins large
clusters of near copies through few comparisons.
What is still apart after that is searched through the tree of points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables, read_table
from ordermart.llm.components import components

# An odd base makes positions' powers invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Groups above the number that must exist, so that empty groups need no keys of their own.
SPARE_GROUPS = 3
# Rows of one key that one task compares with each other, and points below one tree node.
KEY_BLOCK, NODE = 2000, 32


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of hashed word n-grams. Words are split at ASCII white space; A to Z count as a to z."""

    def __init__(self, words: int):
        self.words, self._powers, self._inverse = words, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self._powers) < n:
            n = 1 << (n - 1).bit_length()
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes; one for a text of fewer words, none without words."""
        words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        raw = np.frombuffer(b" ".join(words), np.uint8)
        self._reach(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self._powers[: len(raw)], out=sums[1:])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        if len(words) > self.words:
            starts, ends = starts[: 1 - self.words or None], ends[self.words - 1 :]
        else:
            starts, ends = starts[:1], ends[-1:]
        return np.unique(_mix((sums[ends] - sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64)))


@dataclass(frozen=True)
class Similarity:
    """Sets link from ``per_cent`` % of n-grams in common (of all in either)."""

    per_cent: int

    def linked(self, common, a, b):
        return 100 * common >= self.per_cent * (a + b - common)

    def near(self, differ, a, b):
        """Whether sets of ``a`` and ``b`` n-grams may link if at least ``differ`` n-grams are in one of them only."""
        return 100 * (a + b - differ) >= self.per_cent * (a + b + differ)

    def apart(self, most: int) -> int:
        """How many n-grams two linked sets of at most ``most`` may have for themselves."""
        return 2 * most * (100 - self.per_cent) // (100 + self.per_cent)

    @cached_property
    def _edges(self) -> np.ndarray:
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(edges[-1] * 100 // self.per_cent + 1)
        return np.array(edges)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """A key for each group's content. Linked sets share a key, unless they are equal.

        Linked sets lie in the same class of sizes or in neighbouring ones,
        so a set has keys for its own class and for the next.
        """
        own = int(np.searchsorted(self._edges, len(grams), "right")) - 1
        found = []
        for size_class in (own, own + 1):
            apart = self.apart(int(self._edges[size_class + 1]) - 1)
            if not len(grams) or not apart:
                continue
            groups = apart + 1 + SPARE_GROUPS
            group = ((grams >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(group, prepend=np.uint64(groups)))
            content, which = np.add.reduceat(_mix(grams), starts), group[starts]
            if groups - len(starts) > SPARE_GROUPS:
                empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), which)
                content, which = np.append(content, np.zeros(len(empty), np.uint64)), np.append(which, empty)
            found.append(_mix(content + _mix(which + np.uint64(size_class << 40))))
        return np.concatenate(found) if found else np.empty(0, np.uint64)


def point(grams: np.ndarray) -> np.ndarray:
    """The number of n-grams, then one bit per group: whether it holds an odd number of them.

    There are two to four times as many groups as n-grams, a power of two, so
    that few n-grams hide each other and points of other sizes can be folded.
    """
    groups = max(64, 2 << len(grams).bit_length())
    odd = np.bincount((grams & np.uint64(groups - 1)).astype(np.int64), minlength=groups) & 1
    return np.concatenate([np.array([len(grams)], "<u8"), np.packbits(odd.astype(np.uint8)).view("<u8")])


def _folded(points: list[np.ndarray]) -> np.ndarray:
    """The bits of all points over the groups of the one with the fewest, a row each."""
    words = min(map(len, points)) - 1
    return np.stack([p[1:] if len(p) == words + 1 else np.bitwise_xor.reduce(p[1:].reshape(-1, words), axis=0) for p in points])


def _possible(points: list[np.ndarray], similar: Similarity) -> Iterator[tuple[int, int]]:
    """Pairs of points that differ in few enough groups for a link, through a tree of two levels.

    Points are taken in the order of their sizes, so the nodes' sizes rule
    out most nodes before any coordinates are compared.
    """
    sizes = np.array([p[0] for p in points], np.int64)
    order = np.argsort(sizes, kind="stable")
    flat, sizes = _folded(points)[order], sizes[order]
    nodes = range(0, len(order), NODE)
    if len(nodes) > 1:
        counts = np.bitwise_count(flat).astype(np.int64)
        least, most = (np.stack([pick(counts[n : n + NODE], axis=0) for n in nodes]) for pick in (np.min, np.max))
    for i, n in enumerate(nodes):
        last = min(n + NODE, len(sizes))
        for j, m in enumerate(nodes[i:], i):
            if sizes[last - 1] * 100 < similar.per_cent * sizes[m]:
                break
            largest = sizes[min(m + NODE, len(sizes)) - 1]
            if j > i and not similar.near(np.maximum(np.maximum(least[i] - most[j], least[j] - most[i]), 0).sum(), sizes[last - 1], largest):
                continue
            for a in range(n, last):
                first = max(m, a + 1)
                differ = np.bitwise_count(flat[a] ^ flat[first : m + NODE]).sum(axis=1, dtype=np.int64)
                for b in np.flatnonzero(similar.near(differ, sizes[a], sizes[first : m + NODE])):
                    yield order[a], order[first + b]


def _search_keys(similar: Similarity):
    """Possible pairs within each group of rows with the same key and blocks; rows come sorted by group."""

    def pairs(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        ids, roots, blocks = (np.array([r[i] for r in rows]) for i in (0, 1, 2))
        one_block = rows[0][4]
        found = _possible([np.frombuffer(r[3], "<u8") for r in rows], similar)
        return [(ids[a], ids[b]) for a, b in found if roots[a] != roots[b] and (one_block or blocks[a] != blocks[b])]

    def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([min(p) for p in found], pa.int64()), pa.array([max(p) for p in found], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            found = []
            for key, low, high, node, root, block, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (key, low, high) != group:
                    found += pairs(rows)
                    group, rows = (key, low, high), []
                rows.append((node, root, block, bits, low == high))
            yield out(found)
        yield out(pairs(rows))

    return run


def _sketch(words: int, similar: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = [shingle(t) for t in part.column(1).to_pylist()]
                keys = [similar.keys(s).view(np.int64) for s in sets]
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))),
                    ],
                    ["node", "size", "content", "keys"],
                )

    return run


def _points(words: int):
    """Each text as (node, point, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                points = [point(shingle(t)).tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(points, pa.binary()), part.column(1)], ["node", "point", "text"])

    return run


def _kept(batch: pa.RecordBatch, linked: list[bool]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _bound(similar: Similarity):
    """Pairs (a, b, point of a, point of b) whose points allow a link."""

    def allowed(a: np.ndarray, b: np.ndarray) -> bool:
        bits_a, bits_b = _folded([a, b])
        return bool(similar.near(int(np.bitwise_count(bits_a ^ bits_b).sum()), int(a[0]), int(b[0])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = ([np.frombuffer(p, "<u8") for p in batch.column(c).to_pylist()] for c in (2, 3))
            yield _kept(batch, [allowed(a, b) for a, b in zip(*points, strict=True)])

    return run


def _compare(words: int, similar: Similarity):
    """Pairs (a, b, text of a, text of b) whose sets link. Texts take less room on their way than sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = lru_cache(256)(Shingler(words))
        for batch in batches:
            kept = []
            for text_a, text_b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = shingle(text_a.as_py()), shingle(text_b.as_py())
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                kept.append(bool(similar.linked(common, len(a), len(b))))
            yield _kept(batch, kept)

    return run


def near_copies(docs: DataFrame, key: str, text: str, words: int = 5, per_cent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link from ``per_cent`` % n-grams of ``words`` words in common;
    ``component_id`` is the smallest key reachable by links. A text of fewer
    words is one n-gram. Texts without words, or null, link with nothing.
    Rows with a null key are returned without a component and link nothing.
    """
    spark, similar = docs.sparkSession, Similarity(per_cent)
    work = WorkTables(spark, "near-copies")
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("node"), F.col(f"`{text}`").alias("text"))
    sketches = work.write("sketches", texts.mapInArrow(_sketch(words, similar), "node long, size long, content binary, keys array<long>"))

    # Sets that occur more than once are represented by their smallest key.
    repeated = work.write(
        "repeated",
        sketches.where("size > 0 and node is not null").groupBy("content").agg(F.min("node").alias("first"), F.count("node").alias("n")).where("n > 1").drop("n"),
    )
    single = sketches.where("size > 0 and node is not null").join(repeated, "content", "left").where("first is null or first = node")
    coded = single.select("node", F.explode("keys").alias("code"))
    # Counted apart, so that the rows of a frequent key are added up where they lie and its join can be split.
    frequent = work.write("frequent", coded.groupBy("code").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    met = work.write("met", coded.join(frequent, "code").select("code", "node", "rows"))
    narrow = work.write("narrow", sketches.select("node", "size", "content"))
    work.remove("sketches", "frequent")

    involved = met.select("node").distinct()
    # One text per node, before its point is worked out, so that only texts are shuffled.
    once = texts.join(involved, "node", "left_semi").dropDuplicates(["node"])
    sets = work.write("sets", once.mapInArrow(_points(words), "node long, point binary, text string"))

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that link. Only those that pass the bound of their points are compared in full."""

        def beside(rows: DataFrame, column: str) -> DataFrame:
            for end in ("a", "b"):
                rows = rows.join(sets.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
            return rows.select("a", "b", f"{column}_a", f"{column}_b")

        possible = work.write(f"{name}_possible", beside(pairs, "point").mapInArrow(_bound(similar), "a long, b long"))
        found = work.write(name, beside(possible, "text").mapInArrow(_compare(words, similar), "a long, b long"))
        work.remove(f"{name}_possible")
        return found

    def most_typical() -> DataFrame:
        """Rows of all keys, each with the key's most typical set as ``partner``: the one whose keys most other sets have.

        Within a group of near copies that is the set closest to all others,
        so what links with any of them most likely links with it.
        """
        typical = met.groupBy("node").agg(F.sum("rows").alias("typical"))
        best = met.join(typical, "node").groupBy("code").agg(F.max(F.struct("typical", "node")).alias("best"))
        return met.join(best, "code").select("node", F.col("best.node").alias("partner"))

    def two_partners(partners: DataFrame) -> DataFrame:
        """Each set with the two partners that it met under most keys."""
        often = Window.partitionBy("node").orderBy(F.desc("keys"), "partner")
        return (
            partners.where("node <> partner")
            .groupBy("node", "partner")
            .agg(F.count(F.lit(1)).alias("keys"))
            .withColumn("rank", F.row_number().over(often))
            .where("rank <= 2")
            .select(F.least("node", "partner").alias("a"), F.greatest("node", "partner").alias("b"))
            .distinct()
        )

    def still_apart(links: DataFrame, name: str) -> DataFrame:
        """Rows of keys that more than one component has, each with a ``partner`` from another component."""
        roots = work.write(f"{name}_roots", components(links))
        placed = met.select("code", "node", "rows").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        placed = work.write(f"{name}_placed", placed)
        end = F.struct("root", F.xxhash64("node", "code").alias("drawn"), "node")
        ends = placed.groupBy("code").agg(F.min(end).alias("low"), F.max(end).alias("high")).where("low.root <> high.root")
        other = F.when(F.col("root") != F.col("low.root"), F.col("low.node")).otherwise(F.col("high.node"))
        return placed.join(work.write(f"{name}_ends", ends), "code").select("code", "node", "rows", "root", other.alias("partner"))

    # First comparisons: with two typical partners, then with two from other components.
    links = verified(two_partners(most_typical()), "first_links")
    links = links.unionByName(verified(two_partners(still_apart(links, "first")), "next_links"))

    # Last comparison: all that share a key but no component yet.
    blocks = F.ceil(F.col("rows") / KEY_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    spread = (
        still_apart(links, "next")
        .withColumns({"block": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .select("code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "root", "block")
        .join(sets.select("node", "point"), "node")
        .select("code", "low", "high", "node", "root", "block", "point")
    )
    grouped = spread.repartition("code", "low", "high").sortWithinPartitions("code", "low", "high")
    second = work.write("second", grouped.mapInArrow(_search_keys(similar), "a long, b long").distinct())
    work.remove("met", *[f"{name}_{part}" for name in ("first", "next") for part in ("roots", "placed", "ends")])
    more = verified(second, "second_links")
    joined = work.write("joined", components(links.unionByName(more)))

    # Every set's component, then every document's.
    reached = joined.withColumnRenamed("node", "first")
    same = work.write("same", repeated.join(reached, "first", "left").select("content", F.coalesce("root", "first").alias("same_root")))
    lone = work.write("lone", joined.withColumnRenamed("root", "own_root"))
    work.remove("sets", "second", "first_links", "next_links", "second_links")
    return (
        narrow.join(same, "content", "left")
        .join(lone, "node", "left")
        .select(
            F.col("node").alias(key),
            F.col("size").alias("n_shingles"),
            F.coalesce("same_root", "own_root", "node").alias("component_id"),
        )
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word shingles in common.

    Columns: ``doc_id``, ``n_shingles`` (distinct) and ``component_id``, the
    smallest ``doc_id`` of the group.
    """
    return near_copies(read_table(spark, source_dir, "documents"), "doc_id", "text", words=3, per_cent=90)


def one_per_group(docs: DataFrame, key: str, copies: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key names their component, and those without a key."""
    others: Column = copies[key] != copies["component_id"]
    return docs.join(copies.where(others).select(key).distinct(), key, "left_anti").select(*docs.columns)
