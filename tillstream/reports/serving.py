"""Reports across both serving tables: sales by market, duplicate sales and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillstream.clustering.assign import has_features, tally, with_prediction
from tillstream.clustering.model import Model, total_points
from tillstream.functions.measures import (
    invoice_month,
    line_amount,
    cast_money,
    revenue,
    sum_or_zero,
)
from tillstream.operators.offsets import (
    highest_offsets,
    with_unread_flag,
    without_keys_of,
)
from tillstream.runtime import create_local_df
from tillstream.schemas import (
    DOUBLE,
    HOME_COUNTRY,
    INT,
    KEY,
    LINE_COLUMNS,
    build_schema,
)
from tillstream.sources.paths import materialize


def summarize_markets(
    home_lines: DataFrame, other_lines: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Aggregate line, invoice and customer counts and revenue by country and month.

    A message present in both tables is counted once, as a home line.
    """
    lines = (
        home_lines.withColumn("country", lit(home_country))
        .drop("prediction")
        .unionByName(without_keys_of(other_lines, home_lines))
        .withColumn("invoice_month", invoice_month())
    )
    markets = lines.groupBy("country", "invoice_month").agg(
        count("*").alias("line_count"),
        countDistinct("invoice_no").alias("invoices"),
        countDistinct("customer_id").alias("customers"),
        revenue().alias("revenue"),
        cast_money(sum_or_zero(when(col("quantity") < 0, line_amount()))).alias(
            "returned_revenue"
        ),
    )
    markets = materialize(markets, "market-months")
    # Use a broadcast join instead of a window: months are few, but countries are unbounded.
    by_month = markets.groupBy(col("invoice_month").alias("month"))
    monthly_totals = by_month.agg(F.sum("line_count").alias("lines"))
    return (
        markets.join(broadcast(monthly_totals), expr("invoice_month <=> month"))
        .withColumn("line_share", expr("line_count / lines"))
        .drop("month", "lines")
    )


def compare_market_mixes(
    home_lines: DataFrame, other_lines: DataFrame, model: Model
) -> DataFrame:
    """Compare each non-home country's share of lines per ``model`` cluster with the home share."""
    [home_stats] = tally(home_lines, [model])
    home_line_count = total_points(home_stats)

    def get_home_share(cluster_no: int) -> float | None:
        points = home_stats[cluster_no].points if cluster_no in home_stats else 0
        return points / home_line_count if home_line_count else None

    cluster_numbers = [cluster.number for cluster in model]
    home_shares = create_local_df(
        home_lines.sparkSession,
        [(cluster_no, get_home_share(cluster_no)) for cluster_no in cluster_numbers],
        build_schema(cluster_no=INT, home_share=DOUBLE),
    )
    return (
        with_prediction(other_lines.filter(has_features()), model)
        .groupBy("country", "prediction")
        .agg(count("*").alias("lines"))
        .dropna()
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("prediction", "lines"))).alias("mix"),
            F.sum("lines").alias("country_lines"),
        )
        .withColumn("cluster_no", explode(lit(cluster_numbers).cast("array<int>")))
        .withColumn("line_count", zeroifnull(try_element_at("mix", "cluster_no")))
        .join(broadcast(home_shares), "cluster_no")
        .selectExpr(
            "country",
            "cluster_no",
            "line_count",
            "line_count / country_lines AS line_share",
            "home_share",
            "try_divide(line_count / country_lines, home_share) AS lift",
        )
    )


def find_duplicate_sales(stored_lines: DataFrame) -> DataFrame:
    """Find sales duplicated within a table, with their first occurrence and excess revenue."""
    return (
        stored_lines.groupBy(*LINE_COLUMNS, "target")
        .agg(
            count("*").alias("copies"),
            F.min(struct("batch_no", *KEY)).alias("first_row"),
        )
        .filter("copies > 1")
        .select(
            "target",
            *(f"first_row.{name}" for name in KEY),
            *LINE_COLUMNS,
            "copies",
            cast_money(line_amount() * (col("copies") - 1)).alias("excess_revenue"),
        )
    )


def measure_lag(deliveries: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, message count, consumer lag and resume offset."""
    max_offsets = highest_offsets(stored_lines)
    messages = deliveries.selectExpr(
        *KEY, "octet_length(msg_value) AS bytes"
    ).distinct()
    partition_stats = (
        with_unread_flag(messages, max_offsets)
        .groupBy("src_partition")
        .agg(
            expr("min(src_offset) AS first_offset"),
            expr("max(src_offset) AS last_offset"),
            expr("count(*) AS messages"),
            expr("count_if(is_unread) AS unread"),
            expr("sum(bytes) FILTER (WHERE is_unread) AS unread_bytes"),
            expr("min(src_offset) FILTER (WHERE is_unread) AS resume_offset"),
        )
    )
    count_columns = ["messages", "unread", "unread_bytes"]
    return max_offsets.join(partition_stats, "src_partition", "full").fillna(
        0, count_columns
    )
