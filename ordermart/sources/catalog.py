"""The six raw shop tables and the order change feed.

Each source has a logical name (``orders``) and a physical identifier
(``shop_orders``). Staging reads a source by its listed columns only, so a
missing column fails early with a clear message and extra columns never reach
the models. Tables are read from a folder of Parquet files or, when no folder
is given, from the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Logical source name -> physical table identifier.
PHYSICAL_NAMES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "items": "shop_order_items",
    "products": "shop_products",
    "stores": "shop_stores",
    "supplies": "shop_supplies",
    "order_changes": "shop_order_changes",
    "order_cancellations": "shop_order_cancellations",
}

# The columns that staging reads from each raw table, in order.
LISTED_COLUMNS = {
    "customers": ["id", "name"],
    "orders": ["id", "customer", "ordered_at", "store_id", "subtotal", "tax_paid", "order_total"],
    "items": ["id", "order_id", "sku"],
    "products": ["sku", "name", "type", "price", "description"],
    "stores": ["id", "name", "opened_at", "tax_rate"],
    "supplies": ["id", "name", "cost", "perishable", "sku"],
}


class MissingColumnsError(ValueError):
    """A raw table lacks columns that staging needs."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"table {table} lacks listed columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


class ShopSources:
    """Resolves logical source names to DataFrames.

    ``root`` is a folder holding ``<identifier>.parquet`` for every table; with
    ``root=None`` the identifiers are looked up in the session catalog. Reads
    are lazy: nothing is scanned until an action, and Catalyst prunes the
    columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, names: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.names = dict(PHYSICAL_NAMES if names is None else names)

    def identifier(self, name: str) -> str:
        """Physical identifier of a logical name; an identifier maps to itself."""
        return self.names.get(name, name)

    def logical(self, name: str) -> str:
        """Logical name of an identifier; a logical name maps to itself."""
        for logical, identifier in self.names.items():
            if identifier == name:
                return logical
        return name

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("catalog sources have no path")
        return f"{self.root}/{self.identifier(name)}.parquet"

    def raw(self, name: str) -> DataFrame:
        """The whole raw table, every column."""
        if self.root is None:
            return self.spark.table(self.identifier(name))
        return self.spark.read.parquet(self.path(name))

    def sql_name(self, name: str) -> str:
        """What stands for the raw table in the FROM clause of a query."""
        if self.root is None:
            return self.identifier(name)
        path = self.path(name).replace("`", "``")
        return f"parquet.`{path}`"

    def listed(self, name: str) -> DataFrame:
        """The raw table reduced to the columns staging lists."""
        return read_listed(self.raw(name), name, self.identifier(name))


def read_listed(raw: DataFrame, name: str, table: str | None = None) -> DataFrame:
    """Select the listed columns of ``name``; fail if any is missing."""
    wanted = LISTED_COLUMNS[name]
    present = set(raw.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnsError(table or name, missing)
    return raw.select(*wanted)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows built from constants, with no input table.

    Each row becomes one ``select`` of literals over a one-row range, so the
    plan is a constant that Catalyst folds; rows are concatenated by position.
    """
    names = [part.strip().split()[0] for part in schema.split(",")]
    types = [part.strip().split()[1] for part in schema.split(",")]
    frames = [
        spark.range(1).select(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(row, names, types)])
        for row in rows
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out
