"""Scalar expressions.

Every helper returns a ``Column`` made of built-in functions, so it stays in
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two customer types of the customer dimension.
CUSTOMER_TYPE_RETURNING = "returning"
CUSTOMER_TYPE_NEW = "new"


def audit_timestamp(df: DataFrame, now: dt.datetime | None = None, name: str = "updated_at") -> DataFrame:
    """Add the clock time of the read as ``updated_at``.

    With ``now=None`` it is ``current_timestamp()``, fixed once per query, so
    every row of one read carries the same value; it says when the row was
    read, not when it changed. Pass ``now`` for reproducible output.
    """
    clock = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(name, clock)


def repeat_buyer_flag(order_id: str = "order_id") -> Column:
    """Aggregate: more than one distinct order."""
    return F.count_distinct(F.col(order_id)) > 1


def customer_type(flag: Column) -> Column:
    """'returning' when the flag is true, 'new' when it is false or null."""
    return F.when(flag, F.lit(CUSTOMER_TYPE_RETURNING)).otherwise(F.lit(CUSTOMER_TYPE_NEW))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def utc_wall_time(zoned: Column | str) -> Column:
    """A zoned TIMESTAMP as the wall-clock time it shows in UTC (TIMESTAMP_NTZ).

    Casting to TIMESTAMP_NTZ gives the wall time in the session zone, and
    ``convert_timezone`` moves that wall time to UTC, so the result does not
    depend on the session's time zone.
    """
    col = F.col(zoned) if isinstance(zoned, str) else zoned
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def exact_decimal(rate: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """A DOUBLE as the exact decimal it prints as (0.0825, not 0.08249999...)."""
    col = F.col(rate) if isinstance(rate, str) else rate
    return col.cast("string").cast(f"decimal({precision},{scale})")


def round_half_away(value: Column) -> Column:
    """Round a DECIMAL to a whole number, halves away from zero, as BIGINT."""
    return F.round(value, 0).cast("bigint")


def wall_micros(wall: Column | str) -> Column:
    """A TIMESTAMP_NTZ as microseconds since 1970 on its own clock, whatever the session's time zone."""
    col = F.col(wall) if isinstance(wall, str) else wall
    seconds = F.unix_date(F.to_date(col)) * 86_400 + F.hour(col) * 3_600 + F.minute(col) * 60
    return (seconds.cast("bigint") * 1_000_000 + F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
