"""Source profiling and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value counts as blank when nothing but white space is left of it.
BLANK_PATTERN = r"^\s*$"


def _profile_value(field: T.StructField) -> F.Column:
    """The column as a string that is equal exactly when the values are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and blank strings.

    The table is unpivoted to (column, value) pairs in one scan and grouped
    by pair with map-side partial aggregation, so a low-cardinality column
    costs one partial row per task and a high-cardinality one spreads over
    the shuffle. Columns of an empty table still get a row of zeros.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), _profile_value(f).alias("value")) for f in fields])
    )
    per_value = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").rlike(BLANK_PATTERN), F.col("n"))).alias("blank_strings"),
    )
    columns = spark.createDataFrame(
        [(table_name, f.name, i, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, is_string boolean",
    )
    joined = columns.join(F.broadcast(summary), "column_name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "table_name",
        "column_name",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("nulls").cast("bigint"), zero).alias("nulls"),
        F.coalesce(F.col("distinct_values").cast("bigint"), zero).alias("distinct_values"),
        F.when(F.col("is_string"), F.coalesce(F.col("blank_strings").cast("bigint"), zero)).alias("blank_strings"),
    )


def schema_check(spark: SparkSession, tables: dict[str, T.StructType], listed: dict[str, list[str]]) -> DataFrame:
    """Listed columns against the columns present: 'ok', 'missing' or 'extra', with types.

    Only schemas are read; the rows are built from column metadata.
    """
    rows = []
    for table, schema in tables.items():
        present = {f.name: f.dataType.simpleString() for f in schema.fields}
        wanted = listed.get(table, [])
        for column in wanted:
            rows.append((table, column, present.get(column), "ok" if column in present else "missing"))
        for f in schema.fields:
            if f.name not in wanted:
                rows.append((table, f.name, present[f.name], "extra"))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, status string")
