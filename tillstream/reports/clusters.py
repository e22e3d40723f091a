"""Descriptive reports on the stored clusters of home-market lines.

The cluster key has low cardinality and is skewed: one cluster holds most lines. To avoid shuffling
lines by cluster, each report aggregates first or ranks with a limit that Spark applies before the
shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, DateType

from tillstream.clustering.assign import squared_distance_sql, with_double_features
from tillstream.clustering.evaluation import filter_labelled, compute_cluster_moments
from tillstream.functions.measures import (
    invoice_month,
    cast_money,
    most_frequent,
    revenue,
)
from tillstream.operators.numbering import with_total_before
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, FEATURES, INT, KEY, LONG, build_schema

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_REACH_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice_no",
    "products": "stock_code",
}

REACH_SKETCHES_SCHEMA = build_schema(
    prediction=INT,
    invoice_month=DateType(),
    line_count=LONG,
    **dict.fromkeys(_REACH_COLUMNS, BinaryType()),
)
_CENTROIDS_SCHEMA = build_schema(
    prediction=INT, middle_quantity=DOUBLE, middle_price=DOUBLE, cost=DOUBLE
)


def profile_clusters(home_df: DataFrame) -> DataFrame:
    """Return each cluster's size, distinct counts, revenue, and feature means and exact medians.

    Unlabelled lines form a separate group.
    """
    stats_df = home_df.groupBy("prediction").agg(
        count("*").alias("line_count"),
        expr("count_if(quantity < 0) AS return_lines"),
        countDistinct("invoice_no").alias("invoices"),
        countDistinct("customer_id").alias("customers"),
        revenue().alias("revenue"),
        expr("sum(quantity) / nullif(count(quantity), 0) AS mean_quantity"),
        expr("double(sum(unit_price)) / nullif(count(unit_price), 0) AS mean_price"),
    )
    return stats_df.join(
        _medians(home_df), expr("prediction <=> cluster_no"), "left"
    ).selectExpr(
        "prediction",
        "line_count",
        "line_count / sum(line_count) OVER () AS line_share",
        "return_lines",
        "invoices",
        "customers",
        "revenue",
        "mean_quantity",
        "median_quantity",
        "mean_price",
        "median_price",
    )


def top_products(home_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cluster's top products by revenue, with their most frequent description and lift."""
    labelled_df = filter_labelled(home_df)
    products_df = (
        labelled_df.groupBy("stock_code", "description")
        .agg(count("*").alias("lines"))
        .groupBy("stock_code")
        .agg(
            most_frequent(col("description"), "lines").alias("description"),
            F.sum("lines").alias("product_lines"),
        )
    )
    cluster_counts_df = (
        labelled_df.groupBy("prediction")
        .agg(count("*").alias("cluster_lines"))
        .selectExpr("*", "sum(cluster_lines) OVER () AS all_lines")
    )
    revenue_df = labelled_df.groupBy("prediction", "stock_code").agg(
        count("*").alias("line_count"), revenue().alias("revenue")
    )
    return (
        _top_n_per_cluster(revenue_df, top_n, desc("revenue"), "stock_code")
        .join(products_df, "stock_code")
        .join(cluster_counts_df, "prediction")
        .selectExpr(
            "prediction",
            "place",
            "stock_code",
            "description",
            "line_count",
            "revenue",
            "(line_count / cluster_lines) / (product_lines / all_lines) AS lift",
        )
    )


def monthly_trend(home_df: DataFrame) -> DataFrame:
    """Return each cluster's line share, revenue and feature means by month.

    Every month in the data has a row for every cluster, even one with no lines that month.
    """
    grouped = (
        filter_labelled(home_df)
        .filter("invoice_date IS NOT NULL")
        .groupBy(invoice_month(), "prediction")
    )
    metrics_df = grouped.agg(
        struct(
            count("*").alias("lines"),
            revenue().alias("revenue"),
            expr("sum(quantity) / count(*) AS mean_quantity"),
            expr("double(sum(unit_price)) / count(*) AS mean_price"),
        ).alias("cell")
    )
    # From here on there is only one row per month, or per month and cluster.
    monthly_df = metrics_df.groupBy("invoice_month").agg(
        map_from_entries(collect_list(struct("prediction", "cell"))).alias("cells"),
        F.sum("cell.lines").alias("month_lines"),
    )
    month_window = Window.orderBy("invoice_month")
    is_consecutive = lag("invoice_month").over(month_window) == add_months(
        "invoice_month", -1
    )

    def get_cluster_revenue(metrics_map_col: str) -> Column:
        return zeroifnull(try_element_at(metrics_map_col, "prediction")["revenue"])

    revenue_change = when(
        isnotnull("previous"),
        get_cluster_revenue("cells") - get_cluster_revenue("previous"),
    )
    return (
        monthly_df.withColumn(
            "previous", when(is_consecutive, lag("cells").over(month_window))
        )
        .selectExpr("*", "collect_set(map_keys(cells)) OVER () AS cluster_sets")
        .selectExpr("*", "explode(array_distinct(flatten(cluster_sets))) AS prediction")
        .withColumn("cell", try_element_at("cells", "prediction"))
        .select(
            "invoice_month",
            "prediction",
            expr("zeroifnull(cell.lines) AS line_count"),
            expr("zeroifnull(cell.lines) / month_lines AS line_share"),
            cast_money(get_cluster_revenue("cells")).alias("revenue"),
            cast_money(revenue_change).alias("revenue_change"),
            "cell.mean_quantity",
            "cell.mean_price",
        )
    )


def find_cluster_outliers(home_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the lines farthest from each cluster's centroid, with their share of its cost."""
    rows = [
        (label, *moments.mean, moments.points * moments.variance)
        for label, moments in compute_cluster_moments(home_df).items()
    ]
    centroids_df = create_local_df(home_df.sparkSession, rows, _CENTROIDS_SCHEMA)
    points_df, feature_cols = with_double_features(filter_labelled(home_df), FEATURES)
    squared_distance = squared_distance_sql(
        feature_cols, ["middle_quantity", "middle_price"]
    )
    distances_df = points_df.join(broadcast(centroids_df), "prediction").selectExpr(
        "prediction",
        *KEY,
        "invoice_no",
        "stock_code",
        *FEATURES,
        f"sqrt({squared_distance}) AS distance",
        f"try_divide({squared_distance}, cost) AS cost_share",
    )
    ranked_df = _top_n_per_cluster(distances_df, top_n, desc("distance"), *KEY)
    return ranked_df.select("prediction", "place", *distances_df.columns[1:])


def sample_clusters(
    home_df: DataFrame, sample_size: int = 200, seed: int = 1
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` lines per cluster and add their sampling weights.

    Lines are selected by a seeded hash of their key, so the sample is independent of row order
    and partitioning.
    """
    sampled_df = _top_n_per_cluster(
        home_df, sample_size, xxhash64(lit(seed), *KEY), *KEY
    )
    cluster_counts_df = home_df.groupBy(col("prediction").alias("cluster_no")).agg(
        count("*").alias("group_rows")
    )
    return sampled_df.join(
        cluster_counts_df, expr("prediction <=> cluster_no")
    ).selectExpr(
        *home_df.columns,
        "group_rows",
        f"group_rows / least(group_rows, {sample_size}) AS sample_weight",
    )


def feature_quantiles(
    home_df: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate each feature's percentiles per stored batch, using sketches that merge map-side."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in FEATURES
    ]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        home_df.groupBy("batch_no")
        .agg(array(*summaries).alias("summaries"))
        .select("batch_no", inline("summaries"))
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("batch_no", "feature", "pct", "value_count", "estimate")
    )


def reach_sketches(home_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers, invoices and products per cluster and month."""

    def build_sketch(column: str) -> Column:
        # Hash the value first because HLL sketches ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    return (
        home_df.dropna(subset=["prediction", "invoice_date"])
        .groupBy("prediction", invoice_month())
        .agg(
            count("*").alias("line_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in _REACH_COLUMNS.items()
            ),
        )
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts from `reach_sketches`; a null cluster or month marks a subtotal."""
    return sketches_df.cube("prediction", "invoice_month").agg(
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _REACH_COLUMNS
        ),
    )


def _top_n_per_cluster(df: DataFrame, top_n: int, *order_by: Column | str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("prediction").orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def _medians(home_df: DataFrame) -> DataFrame:
    """Compute exact medians per ``cluster_no`` from cumulative counts of the distinct values."""
    unpivoted_df = home_df.selectExpr(
        "prediction AS cluster_no",
        "stack(2, 'units', bigint(quantity), 'cents', bigint(unit_price * 100)) AS (unit, value)",
    )
    value_counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("cluster_no", "unit", "value")
        .agg(count("*").alias("lines"))
    )
    # The column types allow 2^35 values, so neither block size nor block count exceeds 2^21.
    cumulative_df = with_total_before(
        value_counts_df,
        ["cluster_no", "unit"],
        "value",
        col("lines"),
        "below",
        block_bits=[14],
    )
    return (
        cumulative_df.filter(
            "2 * below <= group_total AND 2 * (below + lines) >= group_total"
        )
        .groupBy("cluster_no")
        .agg(
            expr("avg(value) FILTER (WHERE unit = 'units') AS median_quantity"),
            expr("avg(value) FILTER (WHERE unit = 'cents') / 100 AS median_price"),
        )
    )
