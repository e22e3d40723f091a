"""Stateful aggregations over the message stream. Late data is never dropped.

Deduplication keys and running totals live in Spark's state store, which each batch reads and
writes by key. The aggregates updated by a batch are upserted into a table. Results do not depend
on batch boundaries or arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, mode, struct
from pyspark.sql.types import BinaryType, DateType, TimestampNTZType, TimestampType

from tillstream.functions.measures import interval_start, revenue, sum_or_zero
from tillstream.operators.numbering import with_row_index
from tillstream.operators.parsing import deduplicate_stream, parse_messages
from tillstream.operators.routing import (
    NULL_COUNTRY_REASON,
    drop_null_descriptions,
    with_destination,
)
from tillstream.schemas import (
    BATCH_SECONDS,
    HOME_COUNTRY,
    KEY,
    LONG,
    MESSAGE_KEY_SCHEMA,
    MONEY,
    TEXT,
    build_schema,
)
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming.feeds import Feed, Transformation

_MARKET_DAY_KEY = ["country", "invoice_day"]
_MARKET_MEASURES = {
    "line_count": LONG,
    "return_lines": LONG,
    "units": LONG,
    "revenue": MONEY,
}
MARKET_TOTALS = build_schema(country=TEXT, invoice_day=DateType(), **_MARKET_MEASURES)

INVOICES = build_schema(
    invoice_no=TEXT,
    line_count=LONG,
    products=LONG,
    revenue=MONEY,
    invoice_date=TimestampNTZType(),
    customer_id=TEXT,
    country=TEXT,
)

FIRST_SENDS = build_schema(
    msg_value=BinaryType(),
    first_send=build_schema(
        build_schema(broker_ts=TimestampType()), MESSAGE_KEY_SCHEMA
    ),
    sends=LONG,
)

# SQL predicate for each ledger count, evaluated on deduplicated messages.
_LEDGER_CONDITIONS = {
    "messages": "true",
    "no_description": "destination = 'dropped'",
    "no_country": f"destination = 'rejects' AND reason = '{NULL_COUNTRY_REASON}'",
    "violating": f"destination = 'rejects' AND reason <> '{NULL_COUNTRY_REASON}'",
    "home_rows": "destination = 'home'",
    "other_rows": "destination = 'other'",
    "unlabelled_rows": "destination = 'home' AND (quantity IS NULL OR unit_price IS NULL)",
}
_LEDGER_COUNTS = ["deliveries", *_LEDGER_CONDITIONS]
LEDGER = build_schema(interval_start=LONG, **dict.fromkeys(_LEDGER_COUNTS, LONG))

# The schema and key columns of each table.
AGGREGATE_TABLES = {
    "market-totals": (MARKET_TOTALS, _MARKET_DAY_KEY),
    "invoice-totals": (INVOICES, ["invoice_no"]),
    "first-sends": (FIRST_SENDS, ["msg_value"]),
    "ledger": (LEDGER, ["interval_start"]),
}


def open_aggregate_table(spark: SparkSession, table_name: str, path: str) -> KeyedTable:
    """Open one of the `AGGREGATE_TABLES`."""
    return KeyedTable(spark, path, *AGGREGATE_TABLES[table_name])


def keep_market_totals(feed: Feed, path: str, state: str) -> KeyedTable:
    """Maintain line counts, return counts, units and revenue per country and invoice day."""

    def aggregate_by_market_and_day(deliveries_df: DataFrame) -> DataFrame:
        return (
            drop_null_descriptions(parse_messages(deduplicate_stream(deliveries_df)))
            .filter("country IS NOT NULL")
            .groupBy("country", expr("date(invoice_date) AS invoice_day"))
            .agg(
                expr("count(*) AS line_count"),
                expr("count_if(quantity < 0) AS return_lines"),
                sum_or_zero("quantity").alias("units"),
                revenue().alias("revenue"),
            )
        )

    return _maintain_aggregate_table(
        "market-totals", aggregate_by_market_and_day, feed, path, state
    )


def keep_invoice_totals(feed: Feed, path: str, state: str) -> KeyedTable:
    """Maintain one row of totals per invoice, whose lines may span partitions and batches.

    An invoice's state holds its distinct products, customers and countries, not its lines.
    """

    def aggregate_by_invoice(deliveries_df: DataFrame) -> DataFrame:
        return (
            drop_null_descriptions(parse_messages(deduplicate_stream(deliveries_df)))
            .filter("invoice_no IS NOT NULL")
            .groupBy("invoice_no")
            .agg(
                expr("count(*) AS line_count"),
                expr("size(collect_set(stock_code)) AS products"),
                revenue().alias("revenue"),
                expr("min(invoice_date) AS invoice_date"),
                mode("customer_id", deterministic=True).alias("customer_id"),
                mode("country", deterministic=True).alias("country"),
            )
        )

    return _maintain_aggregate_table(
        "invoice-totals", aggregate_by_invoice, feed, path, state
    )


def keep_first_sends(feed: Feed, path: str, state: str) -> KeyedTable:
    """Maintain the earliest send and the send count for each distinct payload.

    A restarted producer resends identical bytes, including the row index. A genuine repeat sale
    has a different index, so it is not treated as a duplicate.
    """

    def aggregate_by_payload(deliveries_df: DataFrame) -> DataFrame:
        sends_df = deduplicate_stream(
            deliveries_df.filter("msg_value IS NOT NULL"), "broker_ts"
        )
        first_send = F.min(struct("broker_ts", *KEY))
        send_count = count("*").alias("sends")
        return sends_df.groupBy("msg_value").agg(
            first_send.alias("first_send"), send_count
        )

    return _maintain_aggregate_table(
        "first-sends", aggregate_by_payload, feed, path, state
    )


def maintain_ledger(
    feed: Feed,
    path: str,
    state: str,
    home_country: str = HOME_COUNTRY,
    interval_seconds: int = BATCH_SECONDS,
) -> KeyedTable:
    """Maintain message counts by processing outcome for each broker timestamp interval."""
    count_exprs = [
        expr(f"count_if(destination IS NOT NULL AND {condition}) AS {name}")
        for name, condition in _LEDGER_CONDITIONS.items()
    ]

    def aggregate_by_interval(deliveries_df: DataFrame) -> DataFrame:
        lines_df = parse_messages(deduplicate_stream(deliveries_df, "broker_ts"))
        # Add a null-destination row per delivery so the delivery count includes duplicates.
        return (
            with_destination(lines_df, home_country)
            .unionByName(deliveries_df.select("broker_ts"), allowMissingColumns=True)
            .groupBy(interval_start(interval_seconds).alias("interval_start"))
            .agg(expr("count_if(destination IS NULL) AS deliveries"), *count_exprs)
        )

    return _maintain_aggregate_table("ledger", aggregate_by_interval, feed, path, state)


def ledger_by_batch(ledger_df: DataFrame) -> DataFrame:
    """Assign each ledger row (one per interval) the batch number it would have in a replay."""
    return with_row_index(ledger_df, "interval_start", "batch_no").select(
        "batch_no", *_LEDGER_COUNTS
    )


def _maintain_aggregate_table(
    table_name: str, aggregate: Transformation, feed: Feed, path: str, state: str
) -> KeyedTable:
    table = open_aggregate_table(feed.rows.sparkSession, table_name, path)
    feed.run(table.upsert, state, path, through=aggregate)
    return table
