"""Check jobs: key tests, freshness, tags, schema and profile of the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality as q
from ordermart.plans import staging as s
from ordermart.plans.profiling import column_profile, schema_check
from ordermart.session import new_run_path
from ordermart.sources import LISTED_COLUMNS, ShopSources

# Each replicated table and the column its freshness is graded on.
DEFAULT_LOADED_AT = {"shop_orders": "ordered_at", "shop_order_changes": "_synced_at"}

RAW_TABLES = ("customers", "orders", "items", "products", "stores", "supplies", "order_changes")


def check_not_null(spark: SparkSession, source_dir: str, table: str = "shop_order_items", column: str = "sku") -> DataFrame:
    """Every row of ``table`` whose ``column`` is null; the test passes when none come back."""
    return q.check_not_null(ShopSources(spark, source_dir).raw(table), column)


def check_unique(spark: SparkSession, source_dir: str, table: str = "shop_orders", column: str = "id") -> DataFrame:
    """Each non-null value of ``column`` found in more than one row, with its row count."""
    return q.check_unique(ShopSources(spark, source_dir).raw(table), column)


def test_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four declared key tests on customer and order ids, one status row each."""
    src = ShopSources(spark, source_dir)
    tables = {src.identifier(n): src.raw(n) for n in ("customers", "orders")}
    return q.check_suite(tables, q.DECLARED_SOURCE_TESTS)


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | str | None = None,
    loaded_at: str = "ordered_at",
) -> DataFrame:
    """How stale the orders source is: 'warn' past 7 days, 'error' past 14."""
    src = ShopSources(spark, source_dir)
    return q.source_freshness(src.raw("orders"), loaded_at, as_of=as_of, table_name=src.identifier("orders"))


def freshness_report(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | str | None = None,
    loaded_at: dict[str, str] | None = None,
    overrides: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """The 7 / 14 day freshness rule for every source with a loaded-at column."""
    src = ShopSources(spark, source_dir)
    mapping = DEFAULT_LOADED_AT if loaded_at is None else loaded_at
    tables = {name: (src.raw(name), column) for name, column in mapping.items()}
    return q.freshness_report(tables, as_of, overrides=overrides)


def drop_pii_columns(spark: SparkSession, source_dir: str, keep: bool = False) -> DataFrame:
    """Staged customers without their pii-tagged columns (or only those, with ``keep``)."""
    staged = s.stg_customers(ShopSources(spark, source_dir).raw("customers"))
    return q.select_by_tag(staged, s.PII, keep)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table against the columns staging lists: 'ok', 'missing' or 'extra'."""
    src = ShopSources(spark, source_dir)
    schemas = {src.identifier(n): src.raw(n).schema for n in LISTED_COLUMNS}
    listed = {src.identifier(n): cols for n, cols in LISTED_COLUMNS.items()}
    return schema_check(spark, schemas, listed)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and blank strings of every raw column."""
    src = ShopSources(spark, source_dir)
    out = None
    for name in RAW_TABLES:
        part = column_profile(src.raw(name), src.identifier(name))
        out = part if out is None else out.unionByName(part)
    return out


def order_amount_check(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Split order rows into a clean table and a quarantine of rows whose total does not add up.

    The split is one write partitioned by ``valid``: ``<target>/valid=true``
    is the clean table and ``<target>/valid=false`` the quarantine. The
    returned rows are read back from that write, so the check runs once. An
    existing ``target`` is never overwritten: each run needs a new one.
    """
    path = target or new_run_path(spark, "order_amount_check")
    checked = amount_check(ShopSources(spark, source_dir).raw("orders"))
    checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def amount_check(orders: DataFrame) -> DataFrame:
    """Order rows with ``expected_total = subtotal + tax_paid`` (null tax as 0) and ``valid``."""
    cols = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total"]
    expected = F.col("subtotal") + F.coalesce(F.col("tax_paid"), F.lit(0))
    out = orders.select(*cols).withColumn("expected_total", expected)
    return out.withColumn("valid", F.coalesce(F.col("order_total") == F.col("expected_total"), F.lit(False)))


CHECK_NOT_NULL_SQL = "SELECT * FROM shop_order_items WHERE sku IS NULL"

CHECK_UNIQUE_SQL = """
SELECT id AS unique_field, count(*) AS n_records
FROM shop_orders WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""


def _key_test_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) AS failures
FROM {table} WHERE id IS NULL
UNION ALL
SELECT '{table}', 'id', 'unique', count(*)
FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


TEST_SOURCES_SQL = f"""
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_key_test_sql('shop_customers')} UNION ALL {_key_test_sql('shop_orders')})
"""

DROP_PII_COLUMNS_SQL = "SELECT id AS customer_id FROM shop_customers"

ORDER_AMOUNT_CHECK_SQL = """
SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total,
       subtotal + coalesce(tax_paid, 0) AS expected_total,
       coalesce(order_total = subtotal + coalesce(tax_paid, 0), false) AS valid
FROM shop_orders
"""


def freshness_sql(as_of: str, table: str = "shop_orders", column: str = "ordered_at", zoned: bool = False) -> str:
    """Reference SQL of the freshness grade for a fixed ``as_of``."""
    value = f"timezone('UTC', {column})" if zoned else column
    return f"""
WITH m AS (SELECT max({value}) AS max_loaded_at FROM {table}),
a AS (SELECT max_loaded_at,
             CAST(trunc((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
      FROM m)
SELECT '{table}' AS table_name, '{column}' AS loaded_at_column, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 1209600 THEN 'error'
            WHEN age_seconds > 604800 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""
