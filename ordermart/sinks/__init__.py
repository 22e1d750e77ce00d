"""Publishing results: session views, versioned Parquet tables and keyed loads."""

from ordermart.sinks.materialize import (
    incremental_load,
    incremental_upsert,
    live_view,
    load_checked,
    materialize_table,
    materialize_view,
    merge_newer,
    small_incremental,
)
from ordermart.sinks.versioned import VersionedTable

__all__ = [
    "VersionedTable",
    "incremental_load",
    "incremental_upsert",
    "live_view",
    "load_checked",
    "materialize_table",
    "materialize_view",
    "merge_newer",
    "small_incremental",
]
