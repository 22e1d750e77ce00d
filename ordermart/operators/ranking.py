"""Running totals over a whole table without one task sorting it all.

The sort column's approximate quantiles cut the rows into ranges of similar
size. Each range is summed on its own; the totals of the ranges before it,
one number per range, complete the running total. However uneven the cuts
are, the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Into how many ranges rows are cut; also the number of totals the driver adds up.
RANGES = 200


def total_before(
    df: DataFrame, amount: Column, by: str, then: list[str] | None = None, name: str = "total_before", ranges: int = RANGES
) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows before each one.

    Rows are in ascending order of ``by`` (nulls first), then of ``then``. A
    single value of ``by`` is never split, so it should not hold most rows.
    ``df`` is read three times; store it first if it is costly.
    """
    steps = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(by, steps, 10 * ranges).alias("cuts")).first()
    cuts = sorted(set(found.cuts or []))
    kind = df.schema[by].dataType
    place = F.size(F.filter(F.array(*[F.lit(c).cast(kind) for c in cuts]), lambda cut: cut < F.col(by))) if cuts else F.lit(0)
    placed = df.withColumns({"_range": place, "_amount": amount.cast("long")})
    totals = {r["_range"]: r.total for r in placed.groupBy("_range").agg(F.sum("_amount").alias("total")).collect()}
    before, starts = 0, []
    for place_number in range(len(cuts) + 1):
        starts.append(before)
        before += totals.get(place_number) or 0
    earlier = Window.partitionBy("_range").orderBy(by, *(then or [])).rowsBetween(Window.unboundedPreceding, -1)
    start = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_range"))
    return placed.withColumn(name, start + F.coalesce(F.sum("_amount").over(earlier), F.lit(0))).drop("_range", "_amount")
