"""Column expressions shared by the models and reports (all built-in, JVM-side)."""

from ordermart.functions.expressions import (
    CUSTOMER_TYPE_NEW,
    CUSTOMER_TYPE_RETURNING,
    audit_timestamp,
    customer_type,
    exact_decimal,
    month_start,
    months_between_months,
    repeat_buyer_flag,
    round_half_away,
    utc_wall_time,
    wall_micros,
)

__all__ = [
    "CUSTOMER_TYPE_NEW",
    "CUSTOMER_TYPE_RETURNING",
    "audit_timestamp",
    "customer_type",
    "exact_decimal",
    "month_start",
    "months_between_months",
    "repeat_buyer_flag",
    "round_half_away",
    "utc_wall_time",
    "wall_micros",
]
