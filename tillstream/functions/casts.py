"""Lenient casts to and from strings: unparseable values become null instead of failing the job.

Spark's built-in casts accept formats that are invalid in a sales file (exponents, partial dates,
time zones), so every cast is guarded by a regex. Results don't depend on ANSI mode or the session
time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    isnan,
    java_method,
    left,
    length,
    lit,
    overlay,
    repeat,
    replace,
    rint,
    rpad,
    substring_index,
    transform,
    when,
)

from tillstream.schemas import PRICE

_NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_ROW_INDEX_PATTERN = r"\A[0-9]{1,18}\z"

# Decimals with up to this many significant digits map to distinct doubles.
_SAFE_DIGITS = 15
# Before Java 19, casting a double to a string may emit extra digits. Jackson, which ships with
# Spark, doesn't.
_DOUBLE_TO_STRING_METHOD = "com.fasterxml.jackson.core.io.NumberOutput", "toString"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number.cast("double")) < math.inf


def to_int(text: Column) -> Column:
    """Parse a number as an int, truncating toward zero; null on 32-bit overflow."""
    return when(
        text.rlike(_NUMBER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def to_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to cents; null if it overflows the price type."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(PRICE.simpleString()))


def to_float(text: Column) -> Column:
    """Parse a single-precision float; null on overflow."""
    number = text.try_cast("float")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def to_local_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_row_index(text: Column) -> Column:
    """Parse a digits-only string of up to 18 characters as a long."""
    return when(text.rlike(_ROW_INDEX_PATTERN), text.try_cast("bigint"))


def to_customer_id(text: Column) -> Column:
    """Strip the trailing ``.0`` added when an ID is stored in a numeric spreadsheet cell."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def format_local_time(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, avoiding the time zone conversion in ``date_format``."""
    return substring_index(timestamp.cast("string"), ".", 1)


def number_text(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with a fractional part and no exponent.

    NaN becomes null, and infinities become ``inf`` and ``-inf``. Prices and IDs take the two fast
    paths; only very long, large or small numbers take the slow path.
    """
    text = number.cast("string")
    magnitude = F.abs(number)
    sign = when(number < 0, "-").otherwise("")
    is_short = ~text.contains("E") & (length(text) <= _SAFE_DIGITS + 1)
    is_safe_integer = (magnitude < 10.0**_SAFE_DIGITS) & (number == rint(number))
    return (
        when(number.isNull() | isnan(number), None)
        .when(magnitude == math.inf, concat(sign, lit("inf")))
        .when(is_short, text)
        .when(
            is_safe_integer, concat(number.try_cast("bigint").cast("string"), lit(".0"))
        )
        .otherwise(
            concat(
                sign,
                transform(
                    array(_format_shortest_double(magnitude)), _to_plain_notation
                )[0],
            )
        )
    )


def _format_shortest_double(magnitude: Column) -> Column:
    """Format a positive double with the fewest digits, possibly in scientific notation.

    Java emits at least two digits, so the single-digit form is checked separately.
    """
    one_digit = format_string("%.0E", magnitude)
    formatted = java_method(*map(lit, _DOUBLE_TO_STRING_METHOD), magnitude, lit(True))
    return when(one_digit.cast("double") == magnitude, one_digit).otherwise(formatted)


def _to_plain_notation(text: Column) -> Column:
    digits = replace(substring_index(text, "E", 1), lit("."), lit(""))
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    return (
        when(~text.contains("E"), text)
        .when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(
            decimal_pos >= length(digits),
            concat(rpad(digits, decimal_pos, "0"), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
