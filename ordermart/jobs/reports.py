"""Report jobs over the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.versions import current_orders as latest_orders
from ordermart.plans import reports as r
from ordermart.sources import ShopSources


def _src(spark: SparkSession, source_dir: str) -> ShopSources:
    return ShopSources(spark, source_dir)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order id: its replicated row synced last."""
    return latest_orders(_src(spark, source_dir).raw("orders"))


def order_subtotal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.order_subtotal_reconciliation(s.raw("orders"), s.raw("items"), s.raw("products"))


def store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.store_daily_revenue(s.raw("orders"), s.raw("stores"))


def product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.product_demand(s.raw("items"), s.raw("orders"))


def revenue_by_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.revenue_by_product_type(s.raw("items"), s.raw("orders"), s.raw("products"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.product_margin(s.raw("products"), s.raw("supplies"))


def top_products_by_units(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    return r.top_products_by_units(_src(spark, source_dir).raw("items"), limit)


def top_customers_by_spend(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    s = _src(spark, source_dir)
    return r.top_customers_by_spend(s.raw("orders"), s.raw("customers"), limit)


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.order_size_distribution(s.raw("orders"), s.raw("items"))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.product_pairs(_src(spark, source_dir).raw("items"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.customer_cohort_retention(_src(spark, source_dir).raw("orders"))


def monthly_new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.monthly_new_vs_returning(_src(spark, source_dir).raw("orders"))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.customer_order_gaps(_src(spark, source_dir).raw("orders"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.late_arrival_report(_src(spark, source_dir).raw("orders"))


def product_sku_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.product_sku_conflicts(s.raw("products"), s.raw("items"))


def supply_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.supply_code_collisions(s.raw("supplies"), s.raw("products"), s.raw("items"))


def replica_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.replica_duplicates({s.identifier(n): s.raw(n) for n in ("customers", "orders", "items")})


def change_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.change_batch_summary(s.raw("order_changes"), s.raw("orders"))


def store_tax_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.store_tax_check(s.raw("orders"), s.raw("stores"))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.orphan_order_items(s.raw("items"), s.raw("orders"), s.raw("products"))


def orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.orders_without_customer(s.raw("orders"), s.raw("customers"))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.customers_without_orders(s.raw("customers"), s.raw("orders"))


def orders_before_store_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.orders_before_store_opened(s.raw("orders"), s.raw("stores"))


def store_hour_of_day_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.store_hour_of_day_load(_src(spark, source_dir).raw("orders"))


def store_monthly_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.store_monthly_profit(s.raw("orders"), s.raw("items"), s.raw("supplies"))


def store_supply_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.store_supply_usage(s.raw("orders"), s.raw("items"), s.raw("supplies"))


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.order_history(s.raw("orders"), s.raw("order_changes"), s.raw("shop_order_cancellations"))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return r.revenue_restatement(s.raw("orders"), s.raw("order_changes"), s.raw("shop_order_cancellations"))


# The current version of every order, as SQL.
CURRENT_ORDERS_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced_at DESC) = 1
"""

_CUR = f"cur AS ({CURRENT_ORDERS_SQL})"

ORDER_SUBTOTAL_RECONCILIATION_SQL = f"""
WITH {_CUR},
items AS (SELECT DISTINCT id, order_id, sku FROM shop_order_items),
prices AS (SELECT sku, min(price) AS price FROM shop_products GROUP BY sku),
per_order AS (
    SELECT i.order_id, count(DISTINCT i.id) AS item_count,
           count(DISTINCT i.id) FILTER (WHERE p.price IS NULL) AS unpriced_items,
           CAST(sum(p.price) AS BIGINT) AS items_price
    FROM items i LEFT JOIN prices p ON i.sku = p.sku
    GROUP BY i.order_id
)
SELECT c.id AS order_id, c.subtotal,
       coalesce(po.item_count, 0) AS item_count,
       coalesce(po.unpriced_items, 0) AS unpriced_items,
       coalesce(po.items_price, 0) AS items_price,
       c.subtotal - coalesce(po.items_price, 0) AS difference
FROM cur c LEFT JOIN per_order po ON c.id = po.order_id
"""

STORE_DAILY_REVENUE_SQL = f"""
WITH {_CUR}
SELECT c.store_id, CAST(c.ordered_at AS DATE) AS order_date, s.name AS store_name,
       count(*) AS orders, CAST(sum(c.subtotal) AS BIGINT) AS subtotal,
       CAST(sum(c.tax_paid) AS BIGINT) AS tax_paid, CAST(sum(c.order_total) AS BIGINT) AS order_total
FROM cur c LEFT JOIN shop_stores s ON c.store_id = s.id
GROUP BY c.store_id, CAST(c.ordered_at AS DATE), s.name
"""

PRODUCT_DEMAND_SQL = """
WITH items AS (SELECT DISTINCT id, order_id, sku FROM shop_order_items)
SELECT i.sku, count(DISTINCT i.id) AS units, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT o.customer) AS customers
FROM items i LEFT JOIN shop_orders o ON o.id = i.order_id
GROUP BY i.sku
"""

REVENUE_BY_PRODUCT_TYPE_SQL = rf"""
WITH {_CUR},
items AS (SELECT DISTINCT id, order_id, sku FROM shop_order_items),
catalog AS (
    SELECT sku, min(price) AS price,
           min(lower(regexp_replace(type, '^\s+|\s+$', '', 'g'))) AS product_type
    FROM shop_products GROUP BY sku
)
SELECT k.product_type, CAST(date_trunc('month', c.ordered_at) AS DATE) AS month,
       count(DISTINCT i.id) AS units, CAST(sum(k.price) AS BIGINT) AS revenue
FROM items i JOIN cur c ON i.order_id = c.id JOIN catalog k ON i.sku = k.sku
GROUP BY 1, 2
"""

PRODUCT_MARGIN_SQL = """
WITH p AS (SELECT sku, min(price) AS price FROM shop_products GROUP BY sku),
c AS (SELECT sku, CAST(sum(cost) AS BIGINT) AS supply_cost FROM shop_supplies GROUP BY sku)
SELECT p.sku, p.price, c.supply_cost, p.price - c.supply_cost AS margin
FROM p LEFT JOIN c ON p.sku = c.sku
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, sku) AS INTEGER) AS rank, sku, units
FROM (SELECT sku, count(DISTINCT id) AS units FROM shop_order_items WHERE sku IS NOT NULL GROUP BY sku)
ORDER BY units DESC, sku
LIMIT 10
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_CUR},
spend AS (
    SELECT customer AS customer_id, CAST(sum(order_total) AS BIGINT) AS spend, count(*) AS orders
    FROM cur WHERE customer IS NOT NULL GROUP BY customer
),
top AS (
    SELECT *, row_number() OVER (ORDER BY spend DESC, customer_id) AS rank FROM spend
    QUALIFY rank <= 100
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id,
       (SELECT max(c.name) FROM shop_customers c WHERE c.id = top.customer_id) AS name,
       orders, spend
FROM top
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
WITH ids AS (SELECT DISTINCT id FROM shop_orders),
sizes AS (SELECT order_id, count(DISTINCT id) AS n FROM shop_order_items GROUP BY order_id)
SELECT coalesce(sizes.n, 0) AS items, count(*) AS orders
FROM ids LEFT JOIN sizes ON ids.id = sizes.order_id
GROUP BY 1
"""

PRODUCT_PAIRS_SQL = """
WITH basket AS (SELECT DISTINCT order_id, sku FROM shop_order_items WHERE sku IS NOT NULL)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_CUR},
cm AS (
    SELECT DISTINCT customer, CAST(date_trunc('month', ordered_at) AS DATE) AS month
    FROM cur WHERE customer IS NOT NULL
),
firsts AS (SELECT customer, min(month) AS cohort_month FROM cm GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, cm.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM cm JOIN firsts f USING (customer) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""

MONTHLY_NEW_VS_RETURNING_SQL = f"""
WITH {_CUR},
m AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, customer FROM cur),
firsts AS (SELECT customer, min(month) AS first_month FROM m WHERE customer IS NOT NULL GROUP BY customer)
SELECT m.month, count(*) AS orders, count(DISTINCT m.customer) AS customers,
       count(DISTINCT CASE WHEN f.first_month = m.month THEN m.customer END) AS new_customers,
       count(DISTINCT m.customer)
         - count(DISTINCT CASE WHEN f.first_month = m.month THEN m.customer END) AS returning_customers
FROM m LEFT JOIN firsts f ON m.customer = f.customer
GROUP BY m.month
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH {_CUR}
SELECT customer AS customer_id, count(*) AS orders,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(ordered_at)) - epoch_us(min(ordered_at))) / 86400000000.0 / (count(*) - 1)
       END AS mean_gap_days
FROM cur WHERE customer IS NOT NULL
GROUP BY customer
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
    SELECT CAST(timezone('UTC', _synced_at) AS DATE) AS sync_date,
           CAST(trunc((epoch_us(timezone('UTC', _synced_at)) - epoch_us(ordered_at)) / 1000000.0) AS BIGINT) AS lateness
    FROM shop_orders
)
SELECT sync_date, count(*) AS rows, count(*) FILTER (WHERE lateness > 86400) AS late_rows,
       max(lateness) AS max_lateness_seconds
FROM r GROUP BY sync_date
"""

PRODUCT_SKU_CONFLICTS_SQL = """
SELECT p.sku, count(*) AS product_rows, count(DISTINCT p.price) AS distinct_prices,
       (SELECT count(*) FROM shop_order_items i WHERE i.sku = p.sku) AS item_rows
FROM shop_products p
GROUP BY p.sku HAVING count(*) >= 2
"""

SUPPLY_CODE_COLLISIONS_SQL = """
SELECT s.id AS supply_id, CAST(sum(s.cost) AS BIGINT) AS supply_cost,
       (SELECT count(*) FROM shop_order_items i WHERE i.sku = s.id) AS item_rows
FROM shop_supplies s
WHERE s.id IN (SELECT sku FROM shop_products)
GROUP BY s.id
"""


def _replica_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS surplus_rows,
       (SELECT count(DISTINCT id) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {table}) WHERE id IS NOT NULL
                              GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids,
       (SELECT count(*) FROM {table} WHERE id IS NULL) AS null_ids
"""


REPLICA_DUPLICATES_SQL = "\nUNION ALL\n".join(
    _replica_sql(t) for t in ("shop_customers", "shop_orders", "shop_order_items")
)

CHANGE_BATCH_SUMMARY_SQL = """
WITH c AS (
    SELECT *,
           min(change_id) OVER (PARTITION BY id, customer, ordered_at, store_id, subtotal, tax_paid,
                                             order_total, _synced_at) AS first_change,
           min(batch_id) OVER (PARTITION BY id) AS first_batch,
           EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = shop_order_changes.id) AS known
    FROM shop_order_changes
)
SELECT batch_id, count(*) AS rows, count(DISTINCT id) AS orders,
       count(DISTINCT CASE WHEN batch_id = first_batch AND NOT known THEN id END) AS new_orders,
       count(DISTINCT id)
         - count(DISTINCT CASE WHEN batch_id = first_batch AND NOT known THEN id END) AS revised_orders,
       count(*) FILTER (WHERE change_id > first_change) AS resent_rows
FROM c GROUP BY batch_id
"""

STORE_TAX_CHECK_SQL = f"""
WITH {_CUR},
j AS (
    SELECT c.store_id, CAST(date_trunc('month', c.ordered_at) AS DATE) AS month, c.subtotal, c.tax_paid,
           CAST(round(c.subtotal * CAST(CAST(s.tax_rate AS VARCHAR) AS DECIMAL(20, 10))) AS BIGINT) AS expected
    FROM cur c JOIN shop_stores s ON c.store_id = s.id
)
SELECT store_id, month, CAST(sum(subtotal) AS BIGINT) AS subtotal, CAST(sum(tax_paid) AS BIGINT) AS tax_paid,
       CAST(sum(expected) AS BIGINT) AS expected_tax,
       CAST(sum(tax_paid) AS BIGINT) - CAST(sum(expected) AS BIGINT) AS difference
FROM j GROUP BY store_id, month
"""

ORPHAN_ORDER_ITEMS_SQL = """
WITH f AS (
    SELECT i.id, i.order_id, i.sku,
           NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id) AS missing_order,
           (i.sku IS NULL OR NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.sku = i.sku)) AS missing_product
    FROM shop_order_items i
)
SELECT * FROM f WHERE missing_order OR missing_product
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT id, customer, ordered_at, order_total,
       CASE WHEN customer IS NULL THEN 'guest' ELSE 'unknown' END AS reason
FROM shop_orders o
WHERE customer IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT id, max(name) AS name FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer = c.id)
GROUP BY id
"""

ORDERS_BEFORE_STORE_OPENED_SQL = """
SELECT o.id, o.store_id, o.ordered_at, s.opened_at,
       CAST(date_diff('day', CAST(o.ordered_at AS DATE), s.opened_at) AS INTEGER) AS days_early
FROM shop_orders o JOIN shop_stores s ON o.store_id = s.id
WHERE CAST(o.ordered_at AS DATE) < s.opened_at
"""

STORE_HOUR_OF_DAY_LOAD_SQL = f"""
WITH {_CUR}
SELECT store_id, CAST(extract(hour FROM ordered_at) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(order_total) AS BIGINT) AS sales
FROM cur GROUP BY 1, 2
"""

STORE_MONTHLY_PROFIT_SQL = f"""
WITH {_CUR},
items AS (SELECT DISTINCT id, order_id, sku FROM shop_order_items),
costed AS (
    SELECT i.order_id, coalesce((SELECT sum(s.cost) FROM shop_supplies s WHERE s.sku = i.sku), 0) AS cost FROM items i
),
per_order AS (SELECT order_id, count(*) AS n, sum(cost) AS cost FROM costed GROUP BY order_id)
SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS items, CAST(sum(subtotal) AS BIGINT) AS sales,
       CAST(coalesce(sum(cost), 0) AS BIGINT) AS supply_cost,
       CAST(sum(subtotal) - coalesce(sum(cost), 0) AS BIGINT) AS profit
FROM cur LEFT JOIN per_order p ON cur.id = p.order_id
GROUP BY 1, 2
"""

ORDER_HISTORY_SQL = """
WITH versions AS (
    SELECT *, 0 AS source, 0 AS change_id FROM shop_orders
    UNION ALL
    SELECT id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, _synced_at, 1, change_id
    FROM shop_order_changes
), one AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id, _synced_at ORDER BY source DESC, change_id DESC) = 1
), times AS (
    SELECT id, _synced_at FROM versions UNION SELECT id, _synced_at FROM shop_order_cancellations
), periods AS (
    SELECT id, _synced_at, lead(_synced_at) OVER (PARTITION BY id ORDER BY _synced_at) AS valid_to FROM times
)
SELECT o.id, customer, ordered_at, store_id, subtotal, tax_paid, order_total, o._synced_at AS valid_from, valid_to
FROM one o JOIN periods p ON o.id = p.id AND o._synced_at = p._synced_at
WHERE NOT EXISTS (SELECT 1 FROM shop_order_cancellations c WHERE c.id = o.id AND c._synced_at = o._synced_at)
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH {_CUR},
before AS (
    SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS n, sum(order_total) AS total
    FROM cur GROUP BY 1, 2
), after AS (
    SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS n, sum(order_total) AS total
    FROM ({ORDER_HISTORY_SQL}) h WHERE valid_to IS NULL GROUP BY 1, 2
)
SELECT coalesce(b.store_id, a.store_id) AS store_id, coalesce(b.month, a.month) AS month,
       coalesce(b.n, 0) AS reported_orders, coalesce(a.n, 0) AS restated_orders,
       CAST(coalesce(b.total, 0) AS BIGINT) AS reported, CAST(coalesce(a.total, 0) AS BIGINT) AS restated,
       CAST(coalesce(a.total, 0) - coalesce(b.total, 0) AS BIGINT) AS difference
FROM before b FULL JOIN after a ON b.store_id IS NOT DISTINCT FROM a.store_id AND b.month = a.month
"""

STORE_SUPPLY_USAGE_SQL = f"""
WITH {_CUR},
items AS (SELECT DISTINCT id, order_id, sku FROM shop_order_items),
supplies AS (SELECT DISTINCT id, sku, cost FROM shop_supplies)
SELECT o.store_id, CAST(date_trunc('week', o.ordered_at) AS DATE) AS week, s.id AS supply_id,
       count(*) AS units, CAST(sum(s.cost) AS BIGINT) AS cost
FROM items i JOIN cur o ON i.order_id = o.id JOIN supplies s ON i.sku = s.sku
GROUP BY o.store_id, week, s.id
"""
