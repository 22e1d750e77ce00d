"""Data checks on sources and models, and column tags.

A check returns the offending rows (or a count of them); it passes when
nothing comes back. Checks on the same column share one aggregation, so the
declared suite scans each table once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import utc_wall_time

# The key tests declared on the raw sources: (table, column, test).
DECLARED_SOURCE_TESTS = [
    ("shop_customers", "id", "not_null"),
    ("shop_customers", "id", "unique"),
    ("shop_orders", "id", "not_null"),
    ("shop_orders", "id", "unique"),
]

# The freshness rule of the orders source: warn after 7 days, error after 14.
DEFAULT_WARN_DAYS = 7
DEFAULT_ERROR_DAYS = 14


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value that occurs in two or more rows, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def inject_duplicates(df: DataFrame, column: str, value) -> DataFrame:
    """The rows of ``df``, those whose ``column`` equals ``value`` twice (a negative test).

    ``value`` may be a column, such as a scalar subquery. ``df`` is computed once.
    """
    wanted = value if isinstance(value, Column) else F.lit(value)
    times = F.when(F.col(column) == wanted, 2).otherwise(1)
    return df.withColumn("_time", F.explode(F.sequence(F.lit(1), times))).drop("_time")


def key_test_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: rows with a null ``column`` and non-null values that repeat.

    A single ``groupBy(column)`` answers both tests; the counts are summed
    in a second, one-row aggregation.
    """
    per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.count(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), 1)).cast("bigint").alias("unique"),
    )


def check_suite(tables: dict[str, DataFrame], checks: Iterable[tuple[str, str, str]] = DECLARED_SOURCE_TESTS) -> DataFrame:
    """Run key tests and report ``table_name, column_name, check_name, failures, status``.

    ``not_null`` fails on each null row; ``unique`` fails on each distinct
    non-null value found in more than one row. Every test is evaluated,
    whether or not another fails, and all of them in one Spark job.
    """
    checks = list(checks)
    targets: dict[tuple[str, str], list[str]] = {}
    for table, column, name in checks:
        if name not in ("not_null", "unique"):
            raise ValueError(f"unknown check {name}")
        targets.setdefault((table, column), []).append(name)
    parts = []
    for (table, column), names in targets.items():
        counts = key_test_counts(tables[table], column)
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in names])
            ).alias("c")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("c.check_name").alias("check_name"),
                F.col("c.failures").alias("failures"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _as_of_column(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return utc_wall_time(F.current_timestamp())
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of).strip())
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def loaded_at_wall_time(df: DataFrame, column: str) -> Column:
    """The loaded-at column as wall time; a zoned column is read in UTC."""
    if isinstance(df.schema[column].dataType, T.TimestampType):
        return utc_wall_time(F.col(column))
    return F.col(column).cast("timestamp_ntz")


def source_freshness(
    df: DataFrame,
    loaded_at: str,
    warn_after: dt.timedelta = dt.timedelta(days=DEFAULT_WARN_DAYS),
    error_after: dt.timedelta = dt.timedelta(days=DEFAULT_ERROR_DAYS),
    as_of: dt.datetime | str | None = None,
    table_name: str = "",
) -> DataFrame:
    """Grade the age of the newest row: 'pass', 'warn' or 'error'.

    One global aggregation (``max``) over the loaded-at column. The age is in
    whole seconds from the newest value to ``as_of`` (the current UTC wall
    time when not given); exceeding a limit is needed to reach its grade, and
    a table without values is 'error'. Never pass a column that is stamped at
    read time: it is always fresh.
    """
    newest = df.agg(F.max(loaded_at_wall_time(df, loaded_at)).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), _as_of_column(as_of))
    warn_s = int(warn_after.total_seconds())
    error_s = int(error_after.total_seconds())
    return newest.select(
        F.lit(table_name).alias("table_name"),
        F.lit(loaded_at).alias("loaded_at_column"),
        F.col("max_loaded_at"),
        age.cast("bigint").alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("age_seconds").isNull(), "error")
        .when(F.col("age_seconds") > error_s, "error")
        .when(F.col("age_seconds") > warn_s, "warn")
        .otherwise("pass"),
    )


def freshness_report(
    tables: dict[str, tuple[DataFrame, str]],
    as_of: dt.datetime | str | None = None,
    default_rule: tuple[int, int] = (DEFAULT_WARN_DAYS, DEFAULT_ERROR_DAYS),
    overrides: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """``source_freshness`` for every (table -> (DataFrame, loaded-at column)).

    ``default_rule`` and ``overrides`` give (warn days, error days).
    """
    overrides = overrides or {}
    parts = []
    for name, (df, column) in tables.items():
        warn_days, error_days = overrides.get(name, default_rule)
        parts.append(
            source_freshness(df, column, dt.timedelta(days=warn_days), dt.timedelta(days=error_days), as_of, name)
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def column_tags(field: T.StructField) -> list[str]:
    return list(field.metadata.get("tags", []))


def tag_columns(df: DataFrame, tags: dict[str, list[str]]) -> DataFrame:
    """Attach tags to columns in their metadata; renames and joins keep them."""
    for column, names in tags.items():
        field = df.schema[column]
        merged = sorted(set(column_tags(field)) | set(names))
        df = df.withMetadata(column, {**field.metadata, "tags": merged})
    return df


def select_by_tag(df: DataFrame, tag: str, keep: bool = False) -> DataFrame:
    """Keep only the columns with ``tag`` (``keep=True``) or only those without it."""
    chosen = [f.name for f in df.schema.fields if (tag in column_tags(f)) == keep]
    return df.select(*chosen)


def constant_column(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add a constant text column; star projections downstream carry it."""
    return df.withColumn(name, F.lit(value).cast("string"))
