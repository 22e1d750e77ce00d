"""Raw sources: the shop tables by logical name, their listed columns, literal rows."""

from ordermart.sources.catalog import (
    LISTED_COLUMNS,
    PHYSICAL_NAMES,
    MissingColumnsError,
    ShopSources,
    literal_rows,
    read_listed,
)

__all__ = [
    "LISTED_COLUMNS",
    "PHYSICAL_NAMES",
    "MissingColumnsError",
    "ShopSources",
    "literal_rows",
    "read_listed",
]
