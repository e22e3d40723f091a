"""Validate typed lines against the serving tables' constraints before they reach the database."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    isnan,
    isnull,
    length,
    when,
)

from tillstream.operators.joins import split_hot_keys
from tillstream.schemas import KEY, MAX_LENGTHS, PRICE, REQUIRED_COLUMNS

_KEY_IN_BATCH = [*KEY, "batch_no"]


def constraint_violations(**extra_rules: Column) -> Column:
    """Return the comma-separated names of the rules a line violates, or an empty string if valid.

    ``extra_rules`` are named violation conditions, listed after the not-null and length checks.
    """
    rules = {f"null_{name}": isnull(name) for name in REQUIRED_COLUMNS}
    rules |= {
        f"long_{name}": length(name) > limit for name, limit in MAX_LENGTHS.items()
    }
    rules |= extra_rules
    return concat_ws(
        ",", *(when(is_violated, rule) for rule, is_violated in rules.items())
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def conform(pending_df: DataFrame) -> DataFrame:
    """Deduplicate pending lines, round prices to cents, and add a ``violations`` column.

    Values are never truncated. A NaN price is treated as null, and a price that overflows the
    declared type is a violation. Distinct lines that share a key within a batch are all flagged,
    since there is no way to tell which is correct.
    """
    price = col("unit_price")
    decimal_price = price.try_cast(PRICE.simpleString())
    violations = constraint_violations(
        price_range=price.isNotNull() & ~isnan(price) & decimal_price.isNull(),
        duplicate_key=col("variants") > 1,
    )
    lines_df = _deduplicate_with_variant_counts(pending_df)
    return lines_df.withColumns(
        {"unit_price": decimal_price, "violations": violations}
    ).drop("variants")


def _deduplicate_with_variant_counts(pending_df: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``variants``, the number of distinct lines per key and batch.

    Both steps share one shuffle by key. To avoid skew, lines with a hot key are partitioned by all
    columns instead, and only their counts are aggregated by key.
    """
    regular_df, hot_df, _ = split_hot_keys(pending_df, _KEY_IN_BATCH)
    variant_count = count("*").over(Window.partitionBy(*_KEY_IN_BATCH))
    counted_df = (
        regular_df.repartition(*_KEY_IN_BATCH)
        .distinct()
        .withColumn("variants", variant_count)
    )
    distinct_hot_df = hot_df.distinct()
    hot_counts_df = distinct_hot_df.groupBy(*_KEY_IN_BATCH).agg(
        count("*").alias("variants")
    )
    return counted_df.unionByName(
        distinct_hot_df.join(broadcast(hot_counts_df), _KEY_IN_BATCH)
    )
