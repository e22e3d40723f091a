"""Reconcile topic messages against the serving tables and list those that need repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tillstream.functions.csv_fields import decode_utf8
from tillstream.operators.offsets import (
    highest_offsets,
    semi_join_on_message_key,
    with_unread_flag,
)
from tillstream.operators.parsing import distinct_messages, parse_messages
from tillstream.operators.routing import with_destination
from tillstream.schemas import (
    HOME_COUNTRY,
    KEY,
    LINE_COLUMNS,
    MESSAGE_KEY_SCHEMA,
    SALE_COLUMNS,
    TEXT,
    build_schema,
)
from tillstream.sources.folder_table import FolderTable

FINDINGS_SCHEMA = build_schema(
    MESSAGE_KEY_SCHEMA, expected=TEXT, found=TEXT, status=TEXT
)
REPAIR_LIST_SCHEMA = build_schema(FINDINGS_SCHEMA, payload=TEXT)

_FOUND_SQL = """CASE
    WHEN in_home IS NOT NULL AND in_other IS NOT NULL THEN 'both'
    WHEN in_home IS NOT NULL THEN 'home'
    WHEN in_other IS NOT NULL THEN 'other'
    ELSE 'none' END"""
_STATUS_SQL = f"""CASE
    WHEN is_unread THEN 'unread'
    WHEN found = 'none' AND expected = 'none' THEN 'skipped'
    WHEN found = 'none' THEN 'missing'
    WHEN found <> expected THEN 'misplaced'
    WHEN in_home <=> struct({", ".join(SALE_COLUMNS)}) THEN 'ok'
    WHEN in_other <=> struct({", ".join(LINE_COLUMNS)}) THEN 'ok'
    ELSE 'changed' END"""


def reconcile(
    deliveries: DataFrame,
    home_df: DataFrame,
    other_df: DataFrame,
    path: str,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return each message's ``expected`` table, the table it was ``found`` in, and its ``status``.

    Missing, misplaced and changed messages are written to ``repair_list`` under ``path``, with
    their payload, and the rest to ``in_order``. Stored rows whose messages are no longer in the
    topic are filtered out before the joins.
    """
    spark = deliveries.sparkSession
    max_offsets = highest_offsets(home_df.select(*KEY).union(other_df.select(*KEY)))
    home_df, other_df = (
        semi_join_on_message_key(df, deliveries) for df in (home_df, other_df)
    )
    messages_df = distinct_messages(deliveries)
    lines_df = parse_messages(messages_df.withColumn("payload", col("msg_value")))
    joined_df = (
        with_destination(lines_df, home_country)
        .join(home_df.select(*KEY, struct(*SALE_COLUMNS).alias("in_home")), KEY, "left")
        .join(
            other_df.select(*KEY, struct(*LINE_COLUMNS).alias("in_other")), KEY, "left"
        )
    )
    needs_repair = col("status").isin("missing", "misplaced", "changed")
    findings_df = (
        with_unread_flag(joined_df, max_offsets)
        .withColumn(
            "expected",
            expr("if(destination IN ('home', 'other'), destination, 'none')"),
        )
        .withColumn("found", expr(_FOUND_SQL))
        .withColumn("status", expr(_STATUS_SQL))
        .select(
            *FINDINGS_SCHEMA.names,
            when(needs_repair, decode_utf8(col("payload"))).alias("payload"),
            when(needs_repair, "repair_list").otherwise("in_order").alias("list"),
        )
    )
    repair_table = FolderTable(spark, f"{path}/repair_list", REPAIR_LIST_SCHEMA)
    no_repair_table = FolderTable(spark, f"{path}/in_order", FINDINGS_SCHEMA)
    FolderTable.write_split(
        findings_df, "list", {"repair_list": repair_table, "in_order": no_repair_table}
    )
    return no_repair_table.read().union(repair_table.read().drop("payload"))
