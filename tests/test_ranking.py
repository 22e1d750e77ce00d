"""Running totals over range-cut tables equal a plain running sum."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.operators.ranking import total_before
from pyspark.sql import functions as F


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 30)), st.integers(0, 9)), max_size=60), st.integers(1, 9))
def test_total_before_equals_a_plain_running_sum(spark, rows, ranges):
    keyed = [(value, amount, i) for i, (value, amount) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "value int, amount int, id int")
    got = {r.id: r.total_before for r in total_before(df, F.col("amount"), "value", ["id"], ranges=ranges).collect()}
    total, wanted = 0, {}
    for value, amount, i in sorted(keyed, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        wanted[i] = total
        total += amount
    assert got == wanted
