"""The three models: a worked example, DuckDB reference SQL and properties."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, normalize, sf_dir
from fixtures import raw_tables, ts
from pyspark.sql import functions as F

from ordermart.jobs import models as jm
from ordermart.plans import models as m
from ordermart.plans import staging as s
from ordermart.sinks import VersionedTable


@pytest.fixture(scope="module")
def staged(spark):
    raw = raw_tables(spark)
    return {
        "customers": s.stg_customers(raw["customers"]),
        "orders": s.stg_orders(raw["orders"], now=ts("2024-02-01 00:00:00")),
        "items": s.stg_order_items(raw["items"]),
        "products": s.stg_products(raw["products"]),
        "supplies": s.stg_supplies(raw["supplies"]),
    }


def items_of(st, supply_key="id"):
    return m.int_order_items(st["items"], st["orders"], st["products"], st["supplies"], supply_key)


@pytest.mark.parametrize(
    "supply_key, expected",
    [
        ("id", {"i1": None, "i2": 55, "i3": None, "i4": 55, "i5": 55, "i6": None, "i7": None, "i8": None}),
        ("sku", {"i1": 125, "i2": 20, "i3": 125, "i4": 20, "i5": 20, "i6": None, "i7": 50, "i8": 125}),
    ],
)
def test_order_items_supply_cost(staged, supply_key, expected):
    rows = items_of(staged, supply_key).collect()
    assert len(rows) == 8
    assert {r.order_item_id: r.supply_cost for r in rows} == expected
    by_id = {r.order_item_id: r for r in rows}
    assert by_id["i6"].product_price is None
    assert by_id["i8"].ordered_at is None and by_id["i8"].order_total is None
    assert by_id["i7"].order_total == 770


def test_order_items_columns(staged):
    assert items_of(staged).columns == m.INT_ORDER_ITEMS_COLUMNS


@pytest.mark.parametrize(
    "supply_key, expected",
    [("id", {"o1": 55, "o2": None, "o3": 110, "o4": None, "o5": None}),
     ("sku", {"o1": 145, "o2": 125, "o3": 40, "o4": None, "o5": 50})],
)
def test_order_fact_cost(staged, supply_key, expected):
    fct = m.fct_orders(staged["orders"], items_of(staged, supply_key))
    assert fct.columns == staged["orders"].columns + ["order_cost"]
    assert {r.order_id: r.order_cost for r in fct.collect()} == expected


@pytest.mark.parametrize("spend, c1, c2", [("per_item", 2310, 2970), ("per_order", 1430, 990)])
def test_customer_dimension(staged, spend, c1, c2):
    items = items_of(staged)
    dim = m.dim_customers(staged["customers"], m.fct_orders(staged["orders"], items), items, spend)
    assert dim.columns == m.DIM_CUSTOMERS_COLUMNS
    rows = {r.customer_id: r for r in dim.collect()}
    assert set(rows) == {"c1", "c2", "c3", "c4"}
    assert (rows["c1"].count_lifetime_orders, rows["c1"].lifetime_spend_pretax, rows["c1"].lifetime_spend) == (2, 1300, c1)
    assert rows["c1"].first_ordered_at == ts("2024-01-01 10:00:00")
    assert rows["c1"].last_ordered_at == ts("2024-01-05 12:00:00")
    assert rows["c1"].customer_type == "returning"
    assert (rows["c2"].count_lifetime_orders, rows["c2"].lifetime_spend_pretax, rows["c2"].lifetime_spend) == (1, 600, c2)
    assert (rows["c3"].lifetime_spend_pretax, rows["c3"].lifetime_spend, rows["c3"].customer_type) == (None, 110, "new")
    c4 = rows["c4"]
    assert (c4.count_lifetime_orders, c4.first_ordered_at, c4.lifetime_spend, c4.customer_type) == (None, None, None, "new")


def test_repeated_product_multiplies_items(spark, staged):
    extra = spark.createDataFrame([("C", "pie", "food", 650, None)], staged["products"].schema)
    items = m.int_order_items(staged["items"], staged["orders"], staged["products"].union(extra), staged["supplies"])
    rows = items.collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r.order_item_id == "i7") == 2


def test_staging_tags_and_types(staged):
    field = staged["customers"].schema["customer_name"]
    assert field.metadata["tags"] == ["pii"]
    assert staged["orders"].columns[-1] == "updated_at"
    assert dict(staged["orders"].dtypes)["updated_at"] == "timestamp"


def test_updated_at_is_one_read_time(spark):
    orders = jm.stg_orders(spark, sf_dir("sf0.001"))
    assert orders.select("updated_at").distinct().count() == 1


MODEL_CASES = [
    ("stg_customers", jm.STG_CUSTOMERS_SQL),
    ("stg_order_items", jm.STG_ORDER_ITEMS_SQL),
    ("stg_products", jm.STG_PRODUCTS_SQL),
    ("stg_stores", jm.STG_STORES_SQL),
    ("stg_supplies", jm.STG_SUPPLIES_SQL),
    ("int_order_items", jm.INT_ORDER_ITEMS_SQL),
    ("int_order_items_by_sku", jm.INT_ORDER_ITEMS_BY_SKU_SQL),
    ("dim_customers", jm.DIM_CUSTOMERS_SQL),
    ("dim_customers_per_order", jm.DIM_CUSTOMERS_PER_ORDER_SQL),
    ("supply_cost_by_product", jm.SUPPLY_COST_BY_PRODUCT_SQL),
    ("order_cost_by_order", jm.ORDER_COST_BY_ORDER_SQL),
    ("customer_order_summary", jm.CUSTOMER_ORDER_SUMMARY_SQL),
    ("customer_type_summary", jm.CUSTOMER_TYPE_SUMMARY_SQL),
    ("duplicate_injection_test", jm.DUPLICATE_INJECTION_TEST_SQL),
    ("order_items_table", jm.ORDER_ITEMS_TABLE_SQL),
    ("build_models", jm.BUILD_MODELS_SQL),
]


@pytest.mark.parametrize("name, sql", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_models_match_reference_sql(spark, name, sql, folder):
    assert_same_rows(getattr(jm, name)(spark, sf_dir(folder)), sql, sf_dir(folder))


@pytest.mark.parametrize("name", ["fct_orders", "fct_orders_by_sku"])
def test_order_fact_matches_costs(spark, name):
    folder = sf_dir("odd")
    supply_sql = jm.INT_ORDER_ITEMS_SQL if name == "fct_orders" else jm.INT_ORDER_ITEMS_BY_SKU_SQL
    sql = f"""
    SELECT o.id AS order_id, o.customer AS customer_id, o.ordered_at, o.store_id, o.subtotal, o.tax_paid,
           o.order_total, (SELECT CAST(sum(i.supply_cost) AS BIGINT) FROM ({supply_sql}) i WHERE i.order_id = o.id) AS order_cost
    FROM shop_orders o
    """
    assert_same_rows(getattr(jm, name)(spark, folder), sql, folder, drop=("updated_at",))


def test_constant_column_is_carried(spark):
    fct = jm.orders_with_constant_column(spark, sf_dir("odd"))
    assert fct.columns[-3:] == ["updated_at", "column_to_be_deleted", "order_cost"]
    assert fct.where(F.col("column_to_be_deleted") != "shop").count() == 0
    assert fct.count() == jm.fct_orders(spark, sf_dir("odd")).count()


def test_results_do_not_depend_on_partitioning(spark, staged):
    items = items_of(staged)
    a = m.dim_customers(staged["customers"], staged["orders"], items).collect()
    b = m.dim_customers(
        staged["customers"].repartition(3), staged["orders"].repartition(5), items.repartition(7)
    ).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_missing_listed_column_fails(spark, staged):
    from ordermart.sources import MissingColumnsError

    raw = raw_tables(spark)["orders"].drop("tax_paid")
    with pytest.raises(MissingColumnsError):
        s.stg_orders(raw)


def copied_source(spark, scratch) -> str:
    """The shop tables as folders that the test may add files to."""
    for name in ("customers", "orders", "order_items", "products", "stores", "supplies"):
        spark.read.parquet(f"{sf_dir('odd')}/shop_{name}.parquet").write.parquet(f"{scratch}/shop_{name}.parquet")
    return scratch


def test_published_views_show_later_changes_of_every_table(spark, scratch):
    folder = copied_source(spark, scratch)
    jm.build_models(spark, folder, f"{scratch}/small")
    views = ["stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_stores", "stg_supplies", "int_order_items", "fct_orders", "dim_customers"]
    read = lambda: {v: normalize(spark.table(v).drop("updated_at").collect()) for v in views}
    readers = {
        "customers": {"stg_customers", "dim_customers"},
        "orders": {"stg_orders", "int_order_items", "fct_orders", "dim_customers"},
        "order_items": {"stg_order_items", "int_order_items", "dim_customers"},
        "products": {"stg_products", "int_order_items", "dim_customers"},
        "stores": {"stg_stores"},
        "supplies": {"stg_supplies"},
    }
    before = read()
    for table, expected in readers.items():
        path = f"{folder}/shop_{table}.parquet"
        spark.read.parquet(f"{sf_dir('odd')}/shop_{table}.parquet").sample(0.5, seed=1).write.mode("append").parquet(path)
        after = read()
        assert expected <= {v for v in views if after[v] != before[v]} <= expected | {"fct_orders", "int_order_items"}, table
        before = after
    for view in views:
        assert before[view] == normalize(getattr(jm, view)(spark, folder).drop("updated_at").collect()), view


def test_staged_tables_are_published_only_if_filled(spark, scratch):
    folder = copied_source(spark, scratch)
    load = lambda declared=None: {(r.table_name, r.column_name): (r.rows, r.nulls, r.published) for r in jm.load_staged_tables(spark, folder, declared, f"{scratch}/staged").collect()}
    first = load()
    for name in ("customers", "orders", "order_items", "products", "stores", "supplies"):
        staged = getattr(jm, f"stg_{name}")(spark, folder)
        for column in staged.columns:
            counts = (staged.count(), staged.where(F.col(column).isNull()).count(), True)
            assert first[f"stg_{name}", column] == counts
    customers = VersionedTable(spark, f"{scratch}/staged/stg_customers")
    stored = normalize(customers.read().collect())
    spark.createDataFrame([(None, "No One")], "id string, name string").write.mode("append").parquet(f"{folder}/shop_customers.parquet")
    second = load({"stg_customers": ["customer_id"], "stg_products": ["product_description"]})
    held = {name for (name, _), (_, _, published) in second.items() if not published}
    assert held == {"stg_customers", "stg_products"} and second["stg_customers", "customer_id"][1] == 1
    customers.refresh()
    assert normalize(customers.read().collect()) == stored and len(customers.commits()) == 1
