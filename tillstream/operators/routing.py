"""Route invoice lines to the home, other or rejects table, or drop them."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tillstream.operators.conform import constraint_violations
from tillstream.schemas import HOME_COUNTRY

NULL_COUNTRY_REASON = "null_country"


def route(
    home_value: str = HOME_COUNTRY, column: str = "country", missing: str = "rejects"
) -> Column:
    """Return ``home`` if ``column`` equals ``home_value``, ``missing`` if null, else ``other``."""
    value = col(column)
    return (
        when(value.isNull(), missing)
        .when(value == home_value, "home")
        .otherwise("other")
    )


def filter_home_market(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Keep the lines for ``home_country``. The match is case- and whitespace-sensitive."""
    return lines.filter(col("country") == home_country)


def drop_null_descriptions(lines: DataFrame) -> DataFrame:
    """Drop lines with a null description, since they don't represent sales."""
    return lines.filter("description IS NOT NULL")


def with_destination(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Add the ``destination`` and rejection ``reason`` columns to parsed lines.

    The destination is ``dropped`` if the description is null, ``rejects`` if the country is null
    or a serving table constraint is violated, and otherwise ``home`` or ``other``.
    """
    validated = lines.withColumn("reason", _reject_reason())
    return validated.withColumn("destination", _destination(home_country))


@cache
def _reject_reason() -> Column:
    return when(isnull("country"), NULL_COUNTRY_REASON).otherwise(
        constraint_violations()
    )


@cache
def _destination(home_country: str) -> Column:
    return (
        when(isnull("description"), "dropped")
        .when(col("reason") != "", "rejects")
        .otherwise(route(home_country))
    )
