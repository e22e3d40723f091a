"""Audit the serving tables against the topic for missing, extra or modified records."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.reconciliation import reconcile
from tillstream.operators.offsets import find_offset_gaps
from tillstream.reports.serving import find_duplicate_sales, measure_lag
from tillstream.sources.paths import run_folder
from tillstream.sources.shop_data import read_table, read_stored_lines


def log_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's reconciliation status, such as ok, missing, misplaced or unread."""
    return reconcile(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "home_lines"),
        read_table(spark, data_dir, "other_lines"),
        run_folder(spark, "reconciliation"),
    )


def stored_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both tables and count the replayable messages in each."""
    return find_offset_gaps(
        read_stored_lines(spark, data_dir),
        read_table(spark, data_dir, "topic_messages"),
    )


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the serving tables' lag and the resume offset for each topic partition."""
    return measure_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_stored_lines(spark, data_dir),
    )


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales stored under different offsets and the resulting excess revenue."""
    return find_duplicate_sales(read_stored_lines(spark, data_dir))
