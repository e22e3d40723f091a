"""Queries that decode topic messages, parse their fields and report on cast results."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.parsing import (
    distinct_messages,
    parse_legacy_messages,
    parse_messages,
)
from tillstream.operators.routing import drop_null_descriptions, route
from tillstream.reports.data_quality import (
    count_cast_failures,
    compare_dialects,
    unstored_messages,
)
from tillstream.sources.paths import run_folder
from tillstream.sources.shop_data import open_recorded_topic
from tillstream.streaming.feeds import LiveFeed
from tillstream.streaming.routing import archive_deliveries


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivery into an archive as decoded text, and return the archive."""
    archive_dir = run_folder(spark, "archive")
    feed = LiveFeed(open_recorded_topic(spark, data_dir).stream())
    return archive_deliveries(feed, f"{archive_dir}/deliveries", f"{archive_dir}/state")


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct message into a typed invoice line, respecting CSV quoting."""
    return parse_messages(
        distinct_messages(open_recorded_topic(spark, data_dir).read())
    )


def message_parse_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, filter and route each distinct message using the legacy comma-split logic."""
    lines = parse_legacy_messages(
        distinct_messages(open_recorded_topic(spark, data_dir).read())
    )
    return drop_null_descriptions(lines).withColumn("route", route(missing="lost"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each message field that the lenient casts convert to null."""
    return count_cast_failures(open_recorded_topic(spark, data_dir).read())


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dropped or rejected message with its reason and payload."""
    return unstored_messages(open_recorded_topic(spark, data_dir).read())


def legacy_route_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message counts and revenue that are rerouted when the legacy parser is retired."""
    return compare_dialects(open_recorded_topic(spark, data_dir).read())
