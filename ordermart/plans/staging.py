"""Staging: rename raw columns to the model vocabulary, nothing else.

Values are copied unchanged: no trimming, case folding, casts or
deduplication. Each function reads only the listed columns, so a missing one
fails at once and an extra one is dropped; Catalyst folds the renames into
the scan's projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import audit_timestamp
from ordermart.sources import read_listed

PII = "pii"


def stg_customers(raw: DataFrame) -> DataFrame:
    """``id`` -> ``customer_id``, ``name`` -> ``customer_name`` (tagged pii)."""
    src = read_listed(raw, "customers")
    return src.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name", metadata={"tags": [PII]}),
    )


def stg_orders(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """``id`` -> ``order_id``, ``customer`` -> ``customer_id``; adds the read time."""
    src = read_listed(raw, "orders")
    renamed = src.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        "ordered_at",
        "store_id",
        "subtotal",
        "tax_paid",
        "order_total",
    )
    return audit_timestamp(renamed, now)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """``id`` -> ``order_item_id``, ``sku`` -> ``product_id``; one row per unit."""
    src = read_listed(raw, "items")
    return src.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        F.col("sku").alias("product_id"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """``sku`` -> ``product_id``; name, type, price, description get a ``product_`` prefix."""
    src = read_listed(raw, "products")
    return src.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("price").alias("product_price"),
        F.col("description").alias("product_description"),
    )


def stg_stores(raw: DataFrame) -> DataFrame:
    """``id`` -> ``store_id``; name, opening day and tax rate kept."""
    src = read_listed(raw, "stores")
    return src.select(F.col("id").alias("store_id"), "name", "opened_at", "tax_rate")


def stg_supplies(raw: DataFrame) -> DataFrame:
    """The supply's own ``id`` becomes ``product_id``; ``cost`` -> ``supply_cost``.

    The raw ``sku`` is kept but is not the join key of the default models:
    they match supply cost on this ``product_id``, which equals a product
    code only when a supply was recorded under one.
    """
    src = read_listed(raw, "supplies")
    return src.select(
        F.col("id").alias("product_id"),
        "name",
        F.col("cost").alias("supply_cost"),
        "perishable",
        "sku",
    )
