"""Reports over the raw shop tables.

Most reports start from the current version of each order (the row synced
last) or from order items with exact repeats removed. Spark chooses each join
by the measured size of its sides: lookups against small catalog tables
(products, stores, supplies) become broadcasts. Aggregations
keep map-side partial aggregation, and customer-level work first reduces
orders to (customer, month) pairs, so one very large account cannot make a
single task hold a third of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import exact_decimal, month_start, months_between_months, round_half_away, utc_wall_time
from ordermart.operators.versions import current_orders, latest_per_key

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000


def unique_items(items: DataFrame) -> DataFrame:
    """Order items with exact repeats removed (copies share their id)."""
    return items.select("id", "order_id", "sku").distinct()


def product_prices(products: DataFrame) -> DataFrame:
    """Per product code, its smallest non-null list price."""
    return products.groupBy("sku").agg(F.min("price").alias("price"))


def clean_text(col: str) -> F.Column:
    """Trim outer white space and lower-case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def order_subtotal_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each current order's subtotal against the summed list prices of its items."""
    cur = current_orders(orders, "subtotal").select(F.col("id").alias("order_id"), "subtotal")
    priced = unique_items(items).join(product_prices(products), "sku", "left")
    per_order = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_items"),
        F.sum("price").alias("items_price"),
    )
    out = cur.join(per_order, "order_id", "left").select(
        "order_id",
        "subtotal",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("unpriced_items", F.lit(0)).cast("bigint").alias("unpriced_items"),
        F.coalesce("items_price", F.lit(0)).cast("bigint").alias("items_price"),
    )
    return out.withColumn("difference", F.col("subtotal") - F.col("items_price"))


def store_daily_revenue(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Current orders and their money per store and calendar day."""
    daily = (
        current_orders(orders, "store_id", "ordered_at", "subtotal", "tax_paid", "order_total")
        .groupBy("store_id", F.to_date("ordered_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("subtotal").alias("subtotal"),
            F.sum("tax_paid").alias("tax_paid"),
            F.sum("order_total").alias("order_total"),
        )
    )
    names = stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    return daily.join(names, "store_id", "left").select(
        "store_id", "order_date", "store_name", "orders", "subtotal", "tax_paid", "order_total"
    )


def product_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, orders and ordering customers per product code.

    Each number is counted over its own distinct pairs, so items are not
    repeated per number; the three sets of counts are small and are summed
    per code, a missing code included.
    """
    buyers = orders.where(F.col("customer").isNotNull()).select(F.col("id").alias("order_id"), "customer")
    baskets = items.select("sku", "order_id").distinct()
    counted = {
        "units": items.select("sku", F.col("id").alias("what")),
        "orders": baskets.select("sku", F.col("order_id").alias("what")),
        "customers": baskets.join(buyers, "order_id").select("sku", F.col("customer").alias("what")),
    }
    parts = [
        pairs.distinct().groupBy("sku").agg(*[(F.count("what") if n == name else F.lit(0).cast("bigint")).alias(n) for n in counted])
        for name, pairs in counted.items()
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("sku").agg(*[F.sum(n).alias(n) for n in counted])


def revenue_by_product_type(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and list-price revenue per cleaned product category and month."""
    months = current_orders(orders, "ordered_at").select(F.col("id").alias("order_id"), month_start("ordered_at").alias("month"))
    catalog = products.groupBy("sku").agg(
        F.min("price").alias("price"),
        F.min(clean_text("type")).alias("product_type"),
    )
    joined = unique_items(items).join(months, "order_id").join(catalog, "sku")
    return joined.groupBy("product_type", "month").agg(
        F.count_distinct("id").alias("units"),
        F.sum("price").alias("revenue"),
    )


def product_margin(products: DataFrame, supplies: DataFrame) -> DataFrame:
    """List price, supply cost (matched on the supply's product) and margin per code."""
    prices = product_prices(products)
    costs = supplies.groupBy("sku").agg(F.sum("cost").alias("supply_cost"))
    return prices.join(costs, "sku", "left").withColumn("margin", F.col("price") - F.col("supply_cost"))


def ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``limit`` rows per partition, so only those reach one task.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_units(items: DataFrame, limit: int = 10) -> DataFrame:
    """The product codes with most distinct items, ties by code."""
    units = unique_items(items).where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count_distinct("id").alias("units"))
    return ranked(units, [F.col("units").desc(), F.col("sku").asc()], limit).select("rank", "sku", "units")


def top_customers_by_spend(orders: DataFrame, customers: DataFrame, limit: int = 100) -> DataFrame:
    """The customers with the highest total over current orders, ties by id."""
    spend = (
        current_orders(orders, "customer", "order_total")
        .where(F.col("customer").isNotNull())
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(F.sum("order_total").alias("spend"), F.count(F.lit(1)).alias("orders"))
    )
    top = ranked(spend, [F.col("spend").desc(), F.col("customer_id").asc()], limit)
    ids = F.broadcast(top.select("customer_id"))
    names = (
        customers.select(F.col("id").alias("customer_id"), "name")
        .join(ids, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.max("name").alias("name"))
    )
    return top.join(names, "customer_id", "left").select("rank", "customer_id", "name", "orders", "spend")


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many current orders have each number of distinct items."""
    ids = orders.select(F.col("id").alias("order_id")).distinct()
    sizes = items.groupBy("order_id").agg(F.count_distinct("id").alias("items"))
    per_order = ids.join(sizes, "order_id", "left").select(F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
    return per_order.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs(items: DataFrame) -> DataFrame:
    """Unordered pairs of distinct codes bought in one order, with their order count.

    Items are first reduced to distinct (order, code) pairs, so an order
    contributes at most one row per code it contains; the self join then
    emits one row per pair of distinct codes in an order, which the catalog
    size bounds, and the pair counts aggregate map-side.
    """
    basket = items.where(F.col("sku").isNotNull()).select("order_id", "sku").distinct()
    a = basket.select("order_id", F.col("sku").alias("sku_a"))
    b = basket.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    return pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs of current orders with the customer's first month."""
    pairs = (
        current_orders(orders, "customer", "ordered_at")
        .where(F.col("customer").isNotNull())
        .select("customer", month_start("ordered_at").alias("month"))
        .distinct()
    )
    return pairs.withColumn("first_month", F.min("month").over(Window.partitionBy("customer")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order-month cohort and months since that month."""
    cm = customer_months(orders).withColumn("month_offset", months_between_months(F.col("month"), F.col("first_month")))
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size.cast("bigint")).select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    )


def monthly_new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per month: current orders, ordering customers, first-time and returning customers."""
    per_month = current_orders(orders, "ordered_at").groupBy(month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    people = customer_months(orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_customers"),
    )
    out = per_month.join(people, "month", "left").select(
        "month",
        "orders",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
    )
    return out.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per customer: current orders, first and last order and mean days between orders."""
    g = (
        current_orders(orders, "customer", "ordered_at")
        .where(F.col("customer").isNotNull())
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )
    span_days = F.timestamp_diff("MICROSECOND", F.col("first_ordered_at"), F.col("last_ordered_at")) / F.lit(MICROS_PER_DAY)
    return g.withColumn(
        "mean_gap_days", F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1)).cast("double")
    )


def late_arrival_report(orders: DataFrame) -> DataFrame:
    """Per UTC sync day: rows, rows over a day late and the worst lateness in seconds."""
    synced = utc_wall_time("_synced_at")
    rows = orders.select(
        F.to_date(synced).alias("sync_date"),
        F.timestamp_diff("SECOND", F.col("ordered_at"), synced).alias("lateness"),
    )
    return rows.groupBy("sync_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness") > SECONDS_PER_DAY, 1)).alias("late_rows"),
        F.max("lateness").cast("bigint").alias("max_lateness_seconds"),
    )


def product_sku_conflicts(products: DataFrame, items: DataFrame) -> DataFrame:
    """Codes listed more than once in the catalog and the item rows they multiply."""
    repeated = (
        products.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("product_rows"), F.count_distinct("price").alias("distinct_prices"))
        .where(F.col("product_rows") >= 2)
    )
    hits = (
        items.join(repeated.select("sku"), "sku", "left_semi")
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("item_rows"))
    )
    return repeated.join(hits, "sku", "left").select(
        "sku", "product_rows", "distinct_prices", F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows")
    )


def supply_code_collisions(supplies: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Supply ids equal to a product code: their summed cost and the item rows they reach."""
    codes = products.select(F.col("sku").alias("supply_id")).distinct()
    colliding = (
        supplies.select(F.col("id").alias("supply_id"), "cost")
        .join(codes, "supply_id", "left_semi")
        .groupBy("supply_id")
        .agg(F.sum("cost").alias("supply_cost"))
    )
    hits = (
        items.select(F.col("sku").alias("supply_id"))
        .join(colliding.select("supply_id"), "supply_id", "left_semi")
        .groupBy("supply_id")
        .agg(F.count(F.lit(1)).alias("item_rows"))
    )
    return colliding.join(hits, "supply_id", "left").select(
        "supply_id", "supply_cost", F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows")
    )


def replica_duplicates(tables: dict[str, DataFrame], id_column: str = "id") -> DataFrame:
    """Per table: rows, distinct rows, surplus, distinct ids, conflicting ids, null ids.

    Rows are grouped by every column (nulls equal) and then by id, so the
    whole report is two aggregations per table with no join.
    """
    parts = []
    for name, df in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = distinct_rows.groupBy(id_column).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_n").alias("_rows")
        )
        summary = per_id.agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum("_versions").cast("bigint").alias("distinct_rows"),
            F.count(id_column).alias("distinct_ids"),
            F.count(F.when(F.col(id_column).isNotNull() & (F.col("_versions") >= 2), 1)).alias("conflicting_ids"),
            F.coalesce(F.sum(F.when(F.col(id_column).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("surplus_rows"),
                "distinct_ids",
                "conflicting_ids",
                "null_ids",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def change_batch_summary(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per change batch: rows, orders, new orders, revised orders and resent rows.

    A row is resent when an earlier change (smaller change id) carries the
    same order columns; an order is new in the first batch that sends it if
    the replicated orders never had it.
    """
    content = [c for c in changes.columns if c not in ("change_id", "batch_id")]
    known = orders.select("id").distinct().withColumn("_known", F.lit(True))
    marked = (
        changes.withColumn("_first_change", F.min("change_id").over(Window.partitionBy(*content)))
        .withColumn("_first_batch", F.min("batch_id").over(Window.partitionBy("id")))
        .join(known, "id", "left")
    )
    is_new = (F.col("batch_id") == F.col("_first_batch")) & F.col("_known").isNull()
    out = marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("orders"),
        F.count_distinct(F.when(is_new, F.col("id"))).alias("new_orders"),
        F.count(F.when(F.col("change_id") > F.col("_first_change"), 1)).alias("resent_rows"),
    )
    return out.select(
        "batch_id", "rows", "orders", "new_orders", (F.col("orders") - F.col("new_orders")).alias("revised_orders"), "resent_rows"
    )


def store_tax_check(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and month: tax collected against subtotal times the store's rate."""
    rates = stores.select(F.col("id").alias("store_id"), "tax_rate")
    joined = current_orders(orders, "store_id", "ordered_at", "subtotal", "tax_paid").join(rates, "store_id")
    expected = round_half_away(F.col("subtotal") * exact_decimal("tax_rate", 20, 10))
    out = joined.groupBy("store_id", month_start("ordered_at").alias("month")).agg(
        F.sum("subtotal").alias("subtotal"),
        F.sum("tax_paid").alias("tax_paid"),
        F.sum(expected).alias("expected_tax"),
    )
    return out.withColumn("difference", F.col("tax_paid") - F.col("expected_tax"))


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose order or product cannot be found, with which one is missing."""
    known_orders = orders.select(F.col("id").alias("order_id")).distinct().withColumn("_order", F.lit(True))
    known_skus = products.select("sku").distinct().withColumn("_product", F.lit(True))
    joined = items.select("id", "order_id", "sku").join(known_orders, "order_id", "left").join(known_skus, "sku", "left")
    flagged = joined.select(
        "id",
        "order_id",
        "sku",
        F.col("_order").isNull().alias("missing_order"),
        F.col("_product").isNull().alias("missing_product"),
    )
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with no customer ('guest') or an id with no customer row ('unknown').

    Guests are split off before the join, so null keys never meet in one
    shuffle partition.
    """
    cols = ["id", "customer", "ordered_at", "order_total"]
    guests = orders.where(F.col("customer").isNull()).select(*cols, F.lit("guest").alias("reason"))
    known = customers.select(F.col("id").alias("customer"))
    unknown = (
        orders.where(F.col("customer").isNotNull())
        .select(*cols)
        .join(known, "customer", "left_anti")
        .select(*cols, F.lit("unknown").alias("reason"))
    )
    return guests.unionByName(unknown)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customer ids that no order names, with their greatest name."""
    ordering = orders.where(F.col("customer").isNotNull()).select(F.col("customer").alias("id")).distinct()
    return customers.join(ordering, "id", "left_anti").groupBy("id").agg(F.max("name").alias("name"))


def store_hour_of_day_load(orders: DataFrame) -> DataFrame:
    """Current orders and their sales per store and hour of the day, over all days together."""
    cur = current_orders(orders, "store_id", "ordered_at", "order_total")
    return cur.groupBy("store_id", F.hour("ordered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("sales")
    )


def store_monthly_profit(orders: DataFrame, items: DataFrame, supplies: DataFrame) -> DataFrame:
    """Sales before tax, supply cost of the items sold and what is left, per store and month.

    Items are folded to one row per order first, so each order's subtotal
    counts once. A product without supplies costs 0.
    """
    costs = supplies.groupBy("sku").agg(F.sum("cost").alias("cost"))
    per_order = (
        unique_items(items)
        .join(costs, "sku", "left")
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("cost").alias("cost"))
    )
    out = (
        current_orders(orders, "store_id", "ordered_at", "subtotal")
        .join(per_order, "id", "left")
        .groupBy("store_id", month_start("ordered_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
            F.sum("subtotal").alias("sales"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast("bigint").alias("supply_cost"),
        )
    )
    return out.withColumn("profit", F.col("sales") - F.col("supply_cost"))


def store_supply_usage(orders: DataFrame, items: DataFrame, supplies: DataFrame) -> DataFrame:
    """Units and cost of each supply that a store used per week, which starts on Monday.

    Items are counted per store, week and product before they meet the
    supplies, so the join doesn't multiply single items.
    """
    week = F.trunc("ordered_at", "week").alias("week")
    placed = current_orders(orders, "store_id", "ordered_at").select(F.col("id").alias("order_id"), "store_id", week)
    sold = unique_items(items).join(placed, "order_id").groupBy("store_id", "week", "sku").agg(F.count(F.lit(1)).alias("n"))
    used = supplies.select(F.col("id").alias("supply_id"), "sku", "cost").distinct()
    return (
        sold.join(used, "sku")
        .groupBy("store_id", "week", "supply_id")
        .agg(F.sum("n").alias("units"), F.sum(F.col("n") * F.col("cost")).cast("bigint").alias("cost"))
    )


def event_rows(orders: DataFrame, changes: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Everything that was sent about orders, repeats included.

    ``source`` is 0 for a replicated order, 1 for a change and 2 for a
    cancellation, which has no order values.
    """
    values = ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total", "_synced_at"]
    first = orders.select(*values, F.lit(0).alias("source"), F.lit(0).cast("bigint").alias("change_id"))
    changed = changes.select(*values, F.lit(1).alias("source"), "change_id")
    cancelled = cancellations.select("id", "_synced_at", F.lit(2).alias("source"), F.lit(0).cast("bigint").alias("change_id"))
    return first.unionByName(changed).unionByName(cancelled, allowMissingColumns=True)


def order_events(orders: DataFrame, changes: DataFrame, cancellations: DataFrame) -> DataFrame:
    """What happened to each order, one event per order id and sync time.

    At the same time a cancellation beats a change, a change beats the order,
    and the last change wins.
    """
    return latest_per_key(event_rows(orders, changes, cancellations), ["id", "_synced_at"], ["source", "change_id"])


def order_history(orders: DataFrame, changes: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Every version of every order, with the time it became valid and the time it was replaced or cancelled."""
    following = F.lead("_synced_at").over(Window.partitionBy("id").orderBy("_synced_at"))
    dated = order_events(orders, changes, cancellations).withColumn("valid_to", following)
    return dated.where("source < 2").drop("source").withColumnRenamed("_synced_at", "valid_from").select(
        "id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total", "valid_from", "valid_to"
    )


def revenue_restatement(orders: DataFrame, changes: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Revenue per store and month as first reported, and after later changes and cancellations.

    An order counts on each side in the store and month that this side gives
    it, so one that moved lowers one month and raises another.
    """
    columns = ["store_id", "ordered_at", "order_total"]
    reported = current_orders(orders, *columns).select(*columns, F.lit(True).alias("first"))
    latest = latest_per_key(
        order_events(orders, changes, cancellations).select("id", "_synced_at", "source", *columns), "id", ["_synced_at"]
    )
    restated = latest.where("source < 2").select(*columns, F.lit(False).alias("first"))
    total = {"reported": F.col("first"), "restated": ~F.col("first")}
    out = (
        reported.unionByName(restated)
        .groupBy("store_id", month_start("ordered_at").alias("month"))
        .agg(
            *[F.count(F.when(side, 1)).alias(f"{name}_orders") for name, side in total.items()],
            *[F.sum(F.when(side, F.col("order_total")).otherwise(0)).alias(name) for name, side in total.items()],
        )
    )
    return out.withColumn("difference", F.col("restated") - F.col("reported"))


def orders_before_store_opened(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Order rows dated before their store's opening day, with the days early."""
    opened = stores.select(F.col("id").alias("store_id"), "opened_at")
    joined = orders.select("id", "store_id", "ordered_at").join(opened, "store_id")
    day = F.to_date("ordered_at")
    return joined.where(day < F.col("opened_at")).select(
        "id", "store_id", "ordered_at", "opened_at", F.datediff(F.col("opened_at"), day).cast("int").alias("days_early")
    )
