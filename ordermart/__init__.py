"""ordermart: order analytics for a café chain on Spark.

The package stages raw shop tables, builds an order-item table, an order
fact and a customer dimension, checks its sources, keeps keyed tables up to
date with batch and streaming upserts, and reports on orders, products and
customers. Everything is expressed with the DataFrame API so that Catalyst
plans the work and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
