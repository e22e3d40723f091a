"""Customer-level aggregations of the line-level cluster assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from tillstream.functions.measures import invoice_month, most_frequent, revenue


def customer_mixes(home_df: DataFrame) -> DataFrame:
    """Return each known customer's main cluster and the entropy of their cluster distribution."""
    customer_clusters_df = (
        home_df.dropna(subset=["customer_id", "prediction"])
        .groupBy("customer_id", "prediction")
        .agg(count("*").alias("lines"), revenue().alias("revenue"))
    )
    customer_line_count = F.sum("lines").over(Window.partitionBy("customer_id"))
    return (
        customer_clusters_df.withColumn("share", col("lines") / customer_line_count)
        .groupBy("customer_id")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").cast("int").alias("clusters_used"),
            most_frequent(col("prediction"), "lines").alias("main_cluster"),
            F.max("share").alias("main_share"),
            expr("0 - sum(share * ln(share)) AS entropy"),
            F.sum("revenue").alias("revenue"),
        )
    )


def customer_migration(home_df: DataFrame) -> DataFrame:
    """Count customer transitions between main clusters from one active month to the next.

    Lines are aggregated first, so the window processes only one row per customer and month.
    """
    active_months_df = (
        home_df.dropna(subset=["customer_id", "prediction", "invoice_date"])
        .groupBy("customer_id", invoice_month(), "prediction")
        .agg(count("*").alias("lines"))
        .repartition("customer_id")
        .groupBy("customer_id", "invoice_month")
        .agg(most_frequent(col("prediction"), "lines").alias("to_cluster"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_month")
    from_cluster_window = Window.partitionBy("invoice_month", "from_cluster")
    return (
        active_months_df.withColumn(
            "from_cluster", lag("to_cluster").over(customer_window)
        )
        .filter("from_cluster IS NOT NULL")
        .groupBy("invoice_month", "from_cluster", "to_cluster")
        .agg(count("*").alias("customers"))
        .withColumn(
            "move_share",
            col("customers") / F.sum("customers").over(from_cluster_window),
        )
    )
