"""Aggregates and time buckets shared by the reports and the streaming totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    negative,
    pmod,
    struct,
    trunc,
    unix_seconds,
    when,
)

from tillstream.schemas import BATCH_SECONDS, MONEY


def line_amount() -> Column:
    """Return the exact product of quantity and unit price; null if either is null."""
    return expr("quantity * unit_price")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def cast_money(amount: Column) -> Column:
    """Cast an amount to a maximum-precision decimal with a scale of 2."""
    return amount.cast(MONEY.simpleString())


def revenue() -> Column:
    """Return the exact sum of a group's line amounts, or 0 if there are none."""
    return cast_money(sum_or_zero(line_amount()))


def most_frequent(value: Column, count_col: str) -> Column:
    """Return a group's non-null value with the highest count; ties go to the smallest value.

    This takes pre-aggregated counts and tracks a single candidate, whereas ``mode`` would buffer
    all of a group's values in one task.
    """
    candidate = struct(negative(count_col).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def invoice_month() -> Column:
    """Truncate ``invoice_date`` to the first day of its month."""
    return trunc(col("invoice_date").cast("date"), "month").alias("invoice_month")


def interval_start(interval_seconds: int = BATCH_SECONDS) -> Column:
    """Return the start of the epoch-aligned interval containing ``broker_ts``, in epoch seconds."""
    epoch_seconds = unix_seconds("broker_ts")
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))
