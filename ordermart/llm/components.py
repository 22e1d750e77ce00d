"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import WorkTables


def _nearest_roots(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``root``: the smallest of a and all its b.

    The smallest are shuffled once more, so that the join stands right on
    shuffles, where Spark can split a hot a.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("root")).repartition("a")
    return links.join(smallest, "a").withColumn("root", F.least("a", "root"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link, so that each neighbour is a root."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.max("end.hangs").alias("hangs"), F.count(F.lit(1)).alias("links"))
    return nodes.agg(F.count(F.when((F.col("hangs") == 1) & (F.col("links") > 1), 1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node in ``links`` (a, b).

    Each round hangs the larger neighbours of a node, then the smaller ones,
    on the smallest neighbour, until only stars are left. Depth halves at
    least each time, so rounds grow with the logarithm of the longest chain.
    """
    work = WorkTables(links.sparkSession, "components")
    edges = work.write("links0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    turn = 0
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _nearest_roots(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = work.write(f"hung{turn}", hung.distinct())
        small = _nearest_roots(hung).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = work.write(f"links{turn + 1}", small.where("a <> b").distinct())
        work.remove(f"hung{turn}", f"links{turn}")
        turn += 1
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
