"""The order-item table, the order fact and the customer dimension.

Join shape: order items are the large side. Items meet orders in a shuffle
join on ``order_id``; the product catalog and the per-product supply cost are
small lookups that Spark broadcasts by their measured size, so a hot product
code never lands in one task. Aggregations run before joins wherever the
result allows (supply cost per product, order cost per order, per-order item
totals before the customer roll-up), which keeps the shuffled data small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import customer_type, repeat_buyer_flag
from ordermart.operators.joins import star_extend

INT_ORDER_ITEMS_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "product_price",
    "supply_cost",
    "ordered_at",
    "order_total",
]

DIM_CUSTOMERS_COLUMNS = [
    "customer_id",
    "customer_name",
    "count_lifetime_orders",
    "first_ordered_at",
    "last_ordered_at",
    "lifetime_spend_pretax",
    "lifetime_spend",
    "customer_type",
]

SUPPLY_KEYS = ("id", "sku")
SPEND_MODES = ("per_item", "per_order")


def supply_cost_by_product(supplies: DataFrame, supply_key: str = "id") -> DataFrame:
    """Total supply cost per ``product_id``.

    ``supply_key="id"`` groups on the staged ``product_id``, which is the raw
    supply id; ``"sku"`` groups on the product the supply is used for.
    """
    if supply_key not in SUPPLY_KEYS:
        raise ValueError(f"supply_key must be one of {SUPPLY_KEYS}")
    key = "product_id" if supply_key == "id" else "sku"
    return supplies.groupBy(F.col(key).alias("product_id")).agg(F.sum("supply_cost").alias("supply_cost"))


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with the ``ordered_at`` and ``order_total`` of every matching order row."""
    return star_extend(items, orders, "order_id", ["ordered_at", "order_total"])


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each item with the ``product_price`` of every matching product row."""
    prices = products.select("product_id", "product_price")
    return star_extend(items, prices, "product_id", ["product_price"])


def join_items_supply_cost(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Each item with the summed ``supply_cost`` of its product id."""
    return star_extend(items, costs, "product_id", ["supply_cost"])


def int_order_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    supplies: DataFrame,
    supply_key: str = "id",
) -> DataFrame:
    """Order items with product price, supply cost, order time and order total.

    Left joins keep every item: an unknown order or product gives nulls, and
    a repeated order or product row repeats the item. Supply cost is matched
    on the supply's own id by default (``supply_key="sku"`` matches on the
    supply's product instead).
    """
    costs = supply_cost_by_product(supplies, supply_key)
    joined = join_items_orders(items, orders)
    joined = join_items_products(joined, products)
    joined = join_items_supply_cost(joined, costs)
    return joined.select(*INT_ORDER_ITEMS_COLUMNS)


def order_cost_by_order(order_items: DataFrame) -> DataFrame:
    """Total item supply cost per order id, as ``order_cost``."""
    return order_items.groupBy("order_id").agg(F.sum("supply_cost").alias("order_cost"))


def join_orders_cost(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Each order row with its ``order_cost``."""
    return star_extend(orders, costs, "order_id", ["order_cost"])


def fct_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Staged orders, every column in order, plus ``order_cost``.

    The cost is aggregated per order before the join, and the aggregation
    reuses the ``order_id`` partitioning that the item-order join produced.
    """
    return join_orders_cost(orders, order_cost_by_order(order_items))


def item_totals_by_order(order_items: DataFrame) -> DataFrame:
    """Per order id: joined item rows and their summed list price."""
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("product_price").alias("items_price"),
    )


def join_orders_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with their item totals: one row per order row.

    This is the one-to-many join of orders and their items, folded per order
    before the join: an order row that would meet ``k`` item rows carries
    ``item_rows = k`` (0 when it has none) and the sum of their prices. The
    customer measures are then exact functions of these two numbers, and
    the shuffle carries one row per order instead of one per item.
    """
    totals = item_totals_by_order(order_items)
    base = orders.select("order_id", "customer_id", "ordered_at", "order_total")
    return base.join(totals, "order_id", "left").withColumn("item_rows", F.coalesce("item_rows", F.lit(0)))


def customer_order_count(order_id: str = "order_id") -> Column:
    """Exact distinct orders, as ``count_lifetime_orders``."""
    return F.count_distinct(F.col(order_id)).alias("count_lifetime_orders")


def customer_first_last_order(ordered_at: str = "ordered_at") -> list[Column]:
    """``first_ordered_at`` and ``last_ordered_at``."""
    return [F.min(ordered_at).alias("first_ordered_at"), F.max(ordered_at).alias("last_ordered_at")]


def customer_spend_pretax(items_price: str = "items_price") -> Column:
    """Summed item list prices (not the order subtotal), as ``lifetime_spend_pretax``."""
    return F.sum(items_price).alias("lifetime_spend_pretax")


def customer_lifetime_spend(spend: str = "per_item") -> Column:
    """Summed order totals, as ``lifetime_spend``.

    ``per_item`` counts an order once per joined item row (once when it has
    none), as summing over the order-item join does; ``per_order`` counts
    each order row once.
    """
    if spend not in SPEND_MODES:
        raise ValueError(f"spend must be one of {SPEND_MODES}")
    total = F.col("order_total")
    if spend == "per_item":
        total = total * F.greatest(F.col("item_rows"), F.lit(1))
    return F.sum(total).alias("lifetime_spend")


def customer_order_summary(orders: DataFrame, order_items: DataFrame, spend: str = "per_item") -> DataFrame:
    """Lifetime measures per customer id of the orders, guests and unknown ids included.

    ``lifetime_spend`` with ``spend="per_item"`` sums the order total once
    per joined item row (an order without items once), which is what summing
    over the order-item join gives; ``"per_order"`` sums each order row once.
    The order count is an exact distinct count.
    """
    rows = join_orders_items(orders, order_items)
    return rows.groupBy("customer_id").agg(
        customer_order_count(),
        repeat_buyer_flag().alias("is_repeat_buyer"),
        *customer_first_last_order(),
        customer_spend_pretax(),
        customer_lifetime_spend(spend),
    )


def join_customers_summary(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Every customer row with its measures; a customer without orders gets nulls."""
    return customers.join(summary, "customer_id", "left")


def dim_customers(customers: DataFrame, orders: DataFrame, order_items: DataFrame, spend: str = "per_item") -> DataFrame:
    """The customer dimension: lifetime order count, first and last order, spend, type.

    ``orders`` is the order fact (or staged orders); only its id, customer,
    time and total are read, so Catalyst drops the unused cost join.
    """
    summary = customer_order_summary(orders, order_items, spend)
    joined = join_customers_summary(customers, summary)
    return joined.withColumn("customer_type", customer_type(F.col("is_repeat_buyer"))).select(*DIM_CUSTOMERS_COLUMNS)
