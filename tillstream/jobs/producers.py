"""Producers that publish sales files or stored rows to the topic without rate limiting."""

from pyspark.sql import DataFrame

from tillstream.operators.encoding import (
    file_line_payloads,
    place_anywhere,
    place_in_order,
    stored_line_payloads,
)
from tillstream.schemas import HOME_COUNTRY
from tillstream.sources.topics import Topic


def publish_file_lines(file_lines_df: DataFrame, topic: Topic) -> None:
    """Publish all lines after the header, preserving each file's line order within a partition."""
    payloads_df = file_line_payloads(file_lines_df)
    topic.publish(
        place_in_order(payloads_df, ["file_id", "line_no"], topic.partition_count())
    )


def publish_stored_lines(
    stored_df: DataFrame, topic: Topic, home_country: str = HOME_COUNTRY
) -> None:
    """Republish rows from the serving tables to replay history the topic no longer retains."""
    payloads_df = stored_line_payloads(stored_df, home_country)
    topic.publish(place_anywhere(payloads_df, topic.partition_count()))
