"""Cluster, customer and market analytics over the serving tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.clustering.saved import load_model
from tillstream.reports import clusters, customers, returns, serving
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.paths import run_folder
from tillstream.sources.shop_data import read_table


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster's size, customers, revenue and typical quantity and price."""
    return clusters.profile_clusters(read_table(spark, data_dir, "home_lines"))


def cluster_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten products by revenue, with their lift."""
    return clusters.top_products(read_table(spark, data_dir, "home_lines"))


def cluster_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's monthly share, revenue and centroid to show seasonality and drift."""
    return clusters.monthly_trend(read_table(spark, data_dir, "home_lines"))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 lines in each cluster that are farthest from its centroid."""
    return clusters.find_cluster_outliers(read_table(spark, data_dir, "home_lines"))


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 lines per cluster for inspection or plotting."""
    return clusters.sample_clusters(read_table(spark, data_dir, "home_lines"))


def cluster_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products by cluster and month from saved sketches."""
    sketches = FolderTable(
        spark, run_folder(spark, "reach-sketches"), clusters.REACH_SKETCHES_SCHEMA
    )
    sketches.replace(clusters.reach_sketches(read_table(spark, data_dir, "home_lines")))
    return clusters.estimate_reach(sketches.read())


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity and price percentiles per stored batch to monitor tails and drift."""
    return clusters.feature_quantiles(read_table(spark, data_dir, "home_lines"))


def customer_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each home-market customer's main cluster and line distribution across clusters."""
    return customers.customer_mixes(read_table(spark, data_dir, "home_lines"))


def customer_cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions of home-market customers between main clusters."""
    return customers.customer_migration(read_table(spark, data_dir, "home_lines"))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by country and month."""
    home_lines = read_table(spark, data_dir, "home_lines")
    return serving.summarize_markets(
        home_lines, read_table(spark, data_dir, "other_lines")
    )


def market_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each foreign market's cluster mix with the home market's, using the current model."""
    return serving.compare_market_mixes(
        read_table(spark, data_dir, "home_lines"),
        read_table(spark, data_dir, "other_lines"),
        load_model(read_table(spark, data_dir, "saved_models")),
    )


def returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each home-market return to its original sale and compute that sale's net quantity."""
    return returns.match_returns_to_sales(read_table(spark, data_dir, "home_lines"))
