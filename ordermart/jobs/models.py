"""Jobs that stage the raw tables and build the three models."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.quality import check_unique, constant_column, inject_duplicates
from ordermart.plans import models as m
from ordermart.plans import staging as s
from ordermart.plans.views import VIEWS
from ordermart.session import new_run_path, storage_root
from ordermart.sinks import VersionedTable, live_view, load_checked, materialize_table, materialize_view, small_incremental
from ordermart.sources import LISTED_COLUMNS, ShopSources

# The dormant staging column of the order fact and its value.
CONSTANT_COLUMN_NAME = "column_to_be_deleted"
CONSTANT_COLUMN_VALUE = "shop"

# Staged columns that must be filled before a table is published.
DECLARED_NOT_NULL = {"stg_customers": ["customer_id"], "stg_orders": ["order_id"]}


class Staged:
    """The six staged relations, each read and staged on first use."""

    def __init__(self, spark: SparkSession, source_dir: str | None, now: dt.datetime | None = None):
        self.sources = ShopSources(spark, source_dir)
        self.now = now

    @cached_property
    def customers(self) -> DataFrame:
        return s.stg_customers(self.sources.raw("customers"))

    @cached_property
    def orders(self) -> DataFrame:
        return s.stg_orders(self.sources.raw("orders"), self.now)

    @cached_property
    def items(self) -> DataFrame:
        return s.stg_order_items(self.sources.raw("items"))

    @cached_property
    def products(self) -> DataFrame:
        return s.stg_products(self.sources.raw("products"))

    @cached_property
    def stores(self) -> DataFrame:
        return s.stg_stores(self.sources.raw("stores"))

    @cached_property
    def supplies(self) -> DataFrame:
        return s.stg_supplies(self.sources.raw("supplies"))


def stage(spark: SparkSession, source_dir: str | None, now: dt.datetime | None = None) -> Staged:
    """Stage the raw tables (``source_dir=None`` reads the session catalog)."""
    return Staged(spark, source_dir, now)


# -- staging -------------------------------------------------------------

def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(spark, source_dir).customers


def stg_orders(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return stage(spark, source_dir, now).orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(spark, source_dir).items


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(spark, source_dir).products


def stg_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(spark, source_dir).stores


def stg_supplies(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(spark, source_dir).supplies


def load_staged_tables(
    spark: SparkSession, source_dir: str, not_null: dict[str, list[str]] | None = None, target: str | None = None
) -> DataFrame:
    """Store the six staged tables; one row per table and column with the rows and nulls that were written.

    ``not_null`` declares columns that must be filled. A table with a null in
    one of them is not published: its former version stays as it was. The
    tables lie in ``<target>/<name>``.
    """
    st = stage(spark, source_dir)
    staged = {
        "stg_customers": st.customers,
        "stg_orders": st.orders,
        "stg_order_items": st.items,
        "stg_products": st.products,
        "stg_stores": st.stores,
        "stg_supplies": st.supplies,
    }
    declared = DECLARED_NOT_NULL if not_null is None else not_null
    root = target or new_run_path(spark, "staged")
    rows = []
    for name, df in staged.items():
        counts, published = load_checked(df, VersionedTable(spark, f"{root}/{name}"), declared.get(name, []))
        rows += [(name, column, counts["rows"], counts[f"null_{column}"], published) for column in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, rows bigint, nulls bigint, published boolean")


STG_CUSTOMERS_SQL = "SELECT id AS customer_id, name AS customer_name FROM shop_customers"
STG_ORDER_ITEMS_SQL = "SELECT id AS order_item_id, order_id, sku AS product_id FROM shop_order_items"
STG_PRODUCTS_SQL = """
SELECT sku AS product_id, name AS product_name, type AS product_type,
       price AS product_price, description AS product_description
FROM shop_products
"""
STG_STORES_SQL = "SELECT id AS store_id, name, opened_at, tax_rate FROM shop_stores"
STG_SUPPLIES_SQL = "SELECT id AS product_id, name, cost AS supply_cost, perishable, sku FROM shop_supplies"


# -- models --------------------------------------------------------------

def int_order_items(spark: SparkSession, source_dir: str, supply_key: str = "id") -> DataFrame:
    st = stage(spark, source_dir)
    return m.int_order_items(st.items, st.orders, st.products, st.supplies, supply_key)


def int_order_items_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return int_order_items(spark, source_dir, supply_key="sku")


def fct_orders(spark: SparkSession, source_dir: str, supply_key: str = "id", now: dt.datetime | None = None) -> DataFrame:
    st = stage(spark, source_dir, now)
    items = m.int_order_items(st.items, st.orders, st.products, st.supplies, supply_key)
    return m.fct_orders(st.orders, items)


def fct_orders_by_sku(spark: SparkSession, source_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return fct_orders(spark, source_dir, supply_key="sku", now=now)


def dim_customers(spark: SparkSession, source_dir: str, spend: str = "per_item", supply_key: str = "id") -> DataFrame:
    st = stage(spark, source_dir)
    items = m.int_order_items(st.items, st.orders, st.products, st.supplies, supply_key)
    return m.dim_customers(st.customers, m.fct_orders(st.orders, items), items, spend)


def dim_customers_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customers(spark, source_dir, spend="per_order")


def supply_cost_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.supply_cost_by_product(stage(spark, source_dir).supplies)


def order_cost_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.order_cost_by_order(int_order_items(spark, source_dir))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    st = stage(spark, source_dir)
    items = m.int_order_items(st.items, st.orders, st.products, st.supplies)
    return m.customer_order_summary(m.fct_orders(st.orders, items), items)


def customer_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and returning customers of the dimension, with their lifetime spend."""
    dim = dim_customers(spark, source_dir)
    return dim.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("count_lifetime_orders").alias("with_orders"),
        F.sum("lifetime_spend").alias("lifetime_spend"),
    )


def orders_with_constant_column(
    spark: SparkSession,
    source_dir: str,
    name: str = CONSTANT_COLUMN_NAME,
    value: str = CONSTANT_COLUMN_VALUE,
) -> DataFrame:
    """The order fact with a constant column added at staging and carried through."""
    st = stage(spark, source_dir)
    orders = constant_column(st.orders, name, value)
    items = m.int_order_items(st.items, st.orders, st.products, st.supplies)
    return m.fct_orders(orders, items)


def duplicate_injection_test(spark: SparkSession, source_dir: str, item_id: str | None = None) -> DataFrame:
    """Negative test: repeat one item's rows in the order-item table, then test uniqueness.

    With ``item_id=None`` the smallest item id is used, so the injected
    duplicate always exists.
    """
    items = int_order_items(spark, source_dir)
    if item_id is None:
        item_id = ShopSources(spark, source_dir).raw("items").agg(F.min("id")).scalar()
    return check_unique(inject_duplicates(items, "order_item_id", item_id), "order_item_id")


def order_items_table(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the order-item table once as a new table version and return the stored rows."""
    table = VersionedTable(spark, target or new_run_path(spark, "order_items"))
    return materialize_table(int_order_items(spark, source_dir), table)


def build_models(spark: SparkSession, source_dir: str | None, incremental_target: str | None = None) -> DataFrame:
    """Build and publish every model, update ``small_incremental``, return the customer dimension.

    The six staged relations and the three models become session views under
    their model names. They are planned anew at every read, so each shows the
    raw tables as they are by then. A raw table that lacks a listed column
    fails the run before anything is published. ``small_incremental`` lives in
    one place per storage folder (or in ``incremental_target``), so each run
    updates what the last one left.
    """
    sources = ShopSources(spark, source_dir)
    for name in LISTED_COLUMNS:
        sources.listed(name)
    tables = {name: sources.sql_name(name) for name in LISTED_COLUMNS}
    for name, text in VIEWS.items():
        live_view(spark, name, text.format(**tables))
    target = VersionedTable(spark, incremental_target or f"{storage_root(spark)}/ordermart/small_incremental", key="id")
    materialize_view(small_incremental(spark, target), "small_incremental")
    return spark.table("dim_customers")


INT_ORDER_ITEMS_SQL = """
WITH costs AS (
    SELECT id AS product_id, CAST(sum(cost) AS BIGINT) AS supply_cost FROM shop_supplies GROUP BY id
)
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, p.price AS product_price,
       c.supply_cost, o.ordered_at, o.order_total
FROM shop_order_items i
LEFT JOIN shop_orders o ON i.order_id = o.id
LEFT JOIN shop_products p ON i.sku = p.sku
LEFT JOIN costs c ON i.sku = c.product_id
"""

INT_ORDER_ITEMS_BY_SKU_SQL = """
WITH costs AS (
    SELECT sku AS product_id, CAST(sum(cost) AS BIGINT) AS supply_cost FROM shop_supplies GROUP BY sku
)
SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, p.price AS product_price,
       c.supply_cost, o.ordered_at, o.order_total
FROM shop_order_items i
LEFT JOIN shop_orders o ON i.order_id = o.id
LEFT JOIN shop_products p ON i.sku = p.sku
LEFT JOIN costs c ON i.sku = c.product_id
"""

SUPPLY_COST_BY_PRODUCT_SQL = """
SELECT id AS product_id, CAST(sum(cost) AS BIGINT) AS supply_cost FROM shop_supplies GROUP BY id
"""

ORDER_COST_BY_ORDER_SQL = f"""
SELECT order_id, CAST(sum(supply_cost) AS BIGINT) AS order_cost
FROM ({INT_ORDER_ITEMS_SQL}) AS items
GROUP BY order_id
"""


def _customer_summary_sql(spend: str) -> str:
    if spend == "per_item":
        return f"""
SELECT o.customer_id,
       count(DISTINCT o.order_id) AS count_lifetime_orders,
       count(DISTINCT o.order_id) > 1 AS is_repeat_buyer,
       min(o.ordered_at) AS first_ordered_at,
       max(o.ordered_at) AS last_ordered_at,
       CAST(sum(i.product_price) AS BIGINT) AS lifetime_spend_pretax,
       CAST(sum(o.order_total) AS BIGINT) AS lifetime_spend
FROM (SELECT id AS order_id, customer AS customer_id, ordered_at, order_total FROM shop_orders) o
LEFT JOIN ({INT_ORDER_ITEMS_SQL}) i ON o.order_id = i.order_id
GROUP BY o.customer_id
"""
    return f"""
WITH joined AS (
    SELECT o.customer_id, o.order_id, o.ordered_at, i.product_price
    FROM (SELECT id AS order_id, customer AS customer_id, ordered_at FROM shop_orders) o
    LEFT JOIN ({INT_ORDER_ITEMS_SQL}) i ON o.order_id = i.order_id
), measures AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS count_lifetime_orders,
           min(ordered_at) AS first_ordered_at,
           max(ordered_at) AS last_ordered_at,
           CAST(sum(product_price) AS BIGINT) AS lifetime_spend_pretax
    FROM joined GROUP BY customer_id
), spend AS (
    SELECT customer AS customer_id, CAST(sum(order_total) AS BIGINT) AS lifetime_spend
    FROM shop_orders GROUP BY customer
)
SELECT m.*, m.count_lifetime_orders > 1 AS is_repeat_buyer, s.lifetime_spend
FROM measures m JOIN spend s ON m.customer_id IS NOT DISTINCT FROM s.customer_id
"""


CUSTOMER_ORDER_SUMMARY_SQL = _customer_summary_sql("per_item")


def _dim_customers_sql(spend: str) -> str:
    return f"""
SELECT c.id AS customer_id, c.name AS customer_name, s.count_lifetime_orders,
       s.first_ordered_at, s.last_ordered_at, s.lifetime_spend_pretax, s.lifetime_spend,
       CASE WHEN s.is_repeat_buyer THEN 'returning' ELSE 'new' END AS customer_type
FROM shop_customers c
LEFT JOIN ({_customer_summary_sql(spend)}) s ON c.id = s.customer_id
"""


DIM_CUSTOMERS_SQL = _dim_customers_sql("per_item")
DIM_CUSTOMERS_PER_ORDER_SQL = _dim_customers_sql("per_order")
BUILD_MODELS_SQL = DIM_CUSTOMERS_SQL

CUSTOMER_TYPE_SUMMARY_SQL = f"""
SELECT customer_type, count(*) AS customers, count(count_lifetime_orders) AS with_orders,
       CAST(sum(lifetime_spend) AS BIGINT) AS lifetime_spend
FROM ({DIM_CUSTOMERS_SQL}) d
GROUP BY customer_type
"""

DUPLICATE_INJECTION_TEST_SQL = f"""
WITH items AS ({INT_ORDER_ITEMS_SQL}),
injected AS (
    SELECT * FROM items
    UNION ALL
    SELECT * FROM items WHERE order_item_id = (SELECT min(id) FROM shop_order_items)
)
SELECT order_item_id AS unique_field, count(*) AS n_records
FROM injected WHERE order_item_id IS NOT NULL
GROUP BY order_item_id HAVING count(*) > 1
"""

ORDER_ITEMS_TABLE_SQL = INT_ORDER_ITEMS_SQL
