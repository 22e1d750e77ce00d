"""A small hand-made shop with the awkward cases the models must get right.

All names and ids are made up for the tests. Customer c4 has no orders,
order o4 has no items, customer c9, order o9 and product Z do not exist,
and supply id B collides with product code B.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [("c1", "Ada"), ("c2", "Bo"), ("c3", "Cy"), ("c4", "Di")]
ORDERS = [
    ("o1", "c1", ts("2024-01-01 10:00:00"), "s1", 800, 80, 880),
    ("o2", "c1", ts("2024-01-05 12:00:00"), "s1", 500, 50, 550),
    ("o3", "c2", ts("2024-01-03 09:00:00"), "s1", 900, 90, 990),
    ("o4", "c3", ts("2024-01-04 08:00:00"), "s1", 100, 10, 110),
    ("o5", "c9", ts("2024-01-02 07:00:00"), "s1", 700, 70, 770),
]
ITEMS = [
    ("i1", "o1", "A"),
    ("i2", "o1", "B"),
    ("i3", "o2", "A"),
    ("i4", "o3", "B"),
    ("i5", "o3", "B"),
    ("i6", "o3", "Z"),
    ("i7", "o5", "C"),
    ("i8", "o9", "A"),
]
PRODUCTS = [("A", "toast", "food", 500, "plain"), ("B", "tea", "drink", 300, None), ("C", "pie", "food", 700, "apple")]
STORES = [("s1", "North", dt.date(2020, 1, 1), 0.1)]
SUPPLIES = [
    ("X1", "flour", 100, True, "A"),
    ("X2", "napkin", 20, False, "A"),
    ("X2", "napkin", 20, False, "B"),
    ("B", "syrup", 50, True, "C"),
    ("B", "syrup", 5, True, "A"),
]

SCHEMAS = {
    "customers": "id string, name string",
    "orders": "id string, customer string, ordered_at timestamp_ntz, store_id string, subtotal bigint, tax_paid bigint, order_total bigint",
    "items": "id string, order_id string, sku string",
    "products": "sku string, name string, type string, price bigint, description string",
    "stores": "id string, name string, opened_at date, tax_rate double",
    "supplies": "id string, name string, cost bigint, perishable boolean, sku string",
}

ROWS = {
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "items": ITEMS,
    "products": PRODUCTS,
    "stores": STORES,
    "supplies": SUPPLIES,
}


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(ROWS[name], SCHEMAS[name]) for name in ROWS}
