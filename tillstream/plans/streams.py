"""Streaming jobs other than the main processor: routing, scoring and running totals.

Jobs that read the topic consume it in batches of ``spark.tillstream.batch.bytes``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.clustering.saved import load_model
from tillstream.functions.csv_fields import decode_utf8
from tillstream.runtime import tuned_session
from tillstream.schemas import KEY
from tillstream.sources.paths import run_folder
from tillstream.sources.shop_data import read_table, open_recorded_topic
from tillstream.streaming import totals
from tillstream.streaming.feeds import LiveFeed, ReplayFeed
from tillstream.streaming.routing import route_to_tables, score_home_lines


def micro_batch_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route pending batches to the home, other and rejects tables, and return their union."""
    feed = ReplayFeed.by_batch_no(read_table(spark, data_dir, "pending_lines"))
    outputs = route_to_tables(feed, *new_output_and_state_paths(spark, "fan-out"))
    routed_dfs = (
        table.read().selectExpr(f"'{name}' AS route", "*")
        for name, table in outputs.items()
    )
    return reduce(DataFrame.union, routed_dfs)


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's home-market lines with the current model, without updating it."""
    model = load_model(read_table(spark, data_dir, "saved_models"))
    feed = _topic_feed(spark, data_dir)
    table = score_home_lines(
        feed, model, *new_output_and_state_paths(spark, "scored-lines")
    )
    return table.opened_in(spark).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by payload, returning each first occurrence and its send count."""
    feed = _topic_feed(spark, data_dir)
    table = totals.keep_first_sends(
        feed, *new_output_and_state_paths(spark, "first-sends")
    )
    payload = decode_utf8(col("msg_value")).alias("payload")
    first_send_key_cols = (f"first_send.{name}" for name in KEY)
    return table.opened_in(spark).read().select(*first_send_key_cols, payload, "sends")


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per country, counting late-arriving invoices on their invoice date."""
    feed = _topic_feed(spark, data_dir)
    table = totals.keep_market_totals(
        feed, *new_output_and_state_paths(spark, "market-totals")
    )
    return table.opened_in(spark).read()


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines across batches into one up-to-date row per invoice."""
    feed = _topic_feed(spark, data_dir)
    table = totals.keep_invoice_totals(
        feed, *new_output_and_state_paths(spark, "invoice-totals")
    )
    return table.opened_in(spark).read()


def message_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages dropped, rejected or routed to each table per 15-second batch."""
    feed = _topic_feed(spark, data_dir)
    ledger = totals.maintain_ledger(feed, *new_output_and_state_paths(spark, "ledger"))
    return totals.ledger_by_batch(ledger.opened_in(spark).read())


def new_output_and_state_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return new output and state paths for one run of a streaming job."""
    run_dir = run_folder(spark, purpose)
    return f"{run_dir}/output", f"{run_dir}/state"


def _topic_feed(spark: SparkSession, data_dir: str) -> LiveFeed:
    return LiveFeed(open_recorded_topic(tuned_session(spark), data_dir).stream())
