"""The nine models as SQL views.

A view made from a DataFrame keeps the file list of the moment when it was
made. Views made from text are planned anew at every read, so they always show
the tables as they are. ``{customers}``, ``{orders}`` and so on stand for the
raw tables. The texts state the same models as the DataFrame plans.
"""

VIEWS = {
    "stg_customers": "SELECT id AS customer_id, name AS customer_name FROM {customers}",
    "stg_orders": """
SELECT id AS order_id, customer AS customer_id, ordered_at, store_id, subtotal, tax_paid, order_total,
       current_timestamp() AS updated_at
FROM {orders}
""",
    "stg_order_items": "SELECT id AS order_item_id, order_id, sku AS product_id FROM {items}",
    "stg_products": """
SELECT sku AS product_id, name AS product_name, type AS product_type, price AS product_price,
       description AS product_description
FROM {products}
""",
    "stg_stores": "SELECT id AS store_id, name, opened_at, tax_rate FROM {stores}",
    "stg_supplies": "SELECT id AS product_id, name, cost AS supply_cost, perishable, sku FROM {supplies}",
    "int_order_items": """
SELECT i.order_item_id, i.order_id, i.product_id, p.product_price, c.supply_cost, o.ordered_at, o.order_total
FROM stg_order_items i
LEFT JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN (SELECT product_id, sum(supply_cost) AS supply_cost FROM stg_supplies GROUP BY product_id) c
    ON i.product_id = c.product_id
""",
    "fct_orders": """
SELECT o.*, c.order_cost
FROM stg_orders o
LEFT JOIN (SELECT order_id, sum(supply_cost) AS order_cost FROM int_order_items GROUP BY order_id) c
    ON o.order_id = c.order_id
""",
    # Items are folded per order first; an order's total counts once per item row, and once without items.
    "dim_customers": """
WITH totals AS (
    SELECT order_id, count(*) AS item_rows, sum(product_price) AS items_price FROM int_order_items GROUP BY order_id
), summary AS (
    SELECT o.customer_id, count(DISTINCT o.order_id) AS count_lifetime_orders,
           min(o.ordered_at) AS first_ordered_at, max(o.ordered_at) AS last_ordered_at,
           sum(t.items_price) AS lifetime_spend_pretax,
           sum(o.order_total * coalesce(t.item_rows, 1)) AS lifetime_spend
    FROM fct_orders o LEFT JOIN totals t ON o.order_id = t.order_id
    GROUP BY o.customer_id
)
SELECT c.customer_id, c.customer_name, s.count_lifetime_orders, s.first_ordered_at, s.last_ordered_at,
       s.lifetime_spend_pretax, s.lifetime_spend,
       CASE WHEN s.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
FROM stg_customers c LEFT JOIN summary s ON c.customer_id = s.customer_id
""",
}
