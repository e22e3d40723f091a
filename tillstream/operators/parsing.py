"""From message envelopes and file lines to typed invoice lines."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.functions import casts
from tillstream.functions.csv_fields import (
    field_at,
    replace_line_ending,
    split_record,
    decode_utf8,
    remove_line_feeds,
)
from tillstream.operators.numbering import with_total_before
from tillstream.schemas import KEY, LINE_COLUMNS
from tillstream.sources.paths import materialize

# Field 0 of a record is its row index.
FIELD_POSITIONS = {
    name: position for position, name in enumerate(LINE_COLUMNS, start=1)
}
FIELD_COUNT = len(LINE_COLUMNS) + 1

_CASTS = {
    "quantity": casts.to_int,
    "invoice_date": casts.to_local_time,
    "unit_price": casts.to_price,
    "customer_id": casts.to_customer_id,
}
_LEGACY_CASTS = {
    "invoice_no": casts.to_int,
    "stock_code": casts.to_int,
    "quantity": casts.to_int,
    "invoice_date": casts.to_local_time,
    "unit_price": casts.to_float,
    "customer_id": casts.to_int,
}


def decode_envelopes(deliveries: DataFrame) -> DataFrame:
    """Each delivery as readable text with its origin and time. Nothing is parsed or dropped."""
    return deliveries.select(
        concat_ws(":", "topic", col("src_partition").cast("string")).alias(
            "topic_partition"
        ),
        "src_offset",
        decode_utf8(col("msg_value")).alias("payload"),
        "broker_ts",
        "ts_type",
    )


def distinct_messages(deliveries: DataFrame, *carried: str) -> DataFrame:
    """The key, value and ``carried`` columns of each message, however often it was delivered.

    Redeliveries are exact copies. Grouping by all columns keeps this a hash aggregation, where
    ``dropDuplicates`` on the key would sort.
    """
    return deliveries.select(*KEY, "msg_value", *carried).distinct()


def deduplicate_stream(stream: DataFrame, *carried: str) -> DataFrame:
    """`distinct_messages` across all batches of a stream, whose state store remembers the keys.

    A redelivery has no time limit, so no watermark expires them.
    """
    return stream.select(*KEY, "msg_value", *carried).dropDuplicates(KEY)


def split_messages(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` by ``fields``, its CSV fields, which is null if they can't be told."""
    return _with_fields(messages, _message_record()).drop("msg_value")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``msg_value`` by the eight typed columns of an invoice line.

    A value that can't be read is null; broken quoting makes all eight null. No row is dropped
    and nothing is shuffled, so this applies to a stream as well as to a table.
    """
    return split_messages(messages).select("*", *_typed_columns()).drop("fields")


def parse_legacy_messages(messages: DataFrame) -> DataFrame:
    """Parse as the first consumers did, to reproduce their output.

    They split at every comma, quoted or not, and read identifiers as integers. Empty text stays
    empty, so only a message of fewer than four fields has a null description.
    """
    fields = F.split(decode_utf8(col("msg_value")), ",")
    columns = {
        name: get("fields", position) for name, position in FIELD_POSITIONS.items()
    }
    for name, cast in _LEGACY_CASTS.items():
        columns[name] = cast(btrim(columns[name], lit(" \n")))
    columns["country"] = remove_line_feeds(columns["country"])
    split = messages.withColumn("fields", _pushdown_barrier(fields))
    return split.withColumns(columns).drop("msg_value", "fields")


def parse_file_lines(file_lines: DataFrame) -> DataFrame:
    """Add ``status``, ``row_id`` and the typed columns to each line of a sales file.

    The status is the first that applies of ``blank``, ``bad_quoting``, ``short``, ``long`` and
    ``no_index``, or else ``ok``. A faulty line keeps whatever values can be read.
    """
    record = remove_line_feeds(replace_line_ending(col("line_text")))
    fields = col("fields")
    row_id = casts.to_row_index(get(fields, 0))
    status = (
        when(col("line_text").isin("", "\n", "\r\n"), "blank")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) < FIELD_COUNT, "short")
        .when(size(fields) > FIELD_COUNT, "long")
        .when(row_id.isNull(), "no_index")
        .otherwise("ok")
    )
    return (
        _with_fields(file_lines, record)
        .select("*", status.alias("status"), row_id.alias("row_id"), *_typed_columns())
        .drop("fields")
    )


def reassemble_multiline_records(file_lines: DataFrame) -> DataFrame:
    """The records that line feeds within quoted fields cut into any number of ``pieces``, parsed.

    The first and last piece have an odd number of quotes, and those between an even one. So every
    run from one odd line to the next is tried, and counts if it makes a faultless record. A run
    with a missing line number has lost a piece, and one around a line that is a faultless record
    by itself comes from stray quotes; neither counts. ``line_no`` is that of the first piece.

    Faultless lines are dropped before any shuffle, and only complete runs are gathered.
    """
    faulty = parse_file_lines(drop_headers(file_lines)).filter("status <> 'ok'")
    odd = expr("""regexp_count(line_text, '"') % 2 AS odd""")
    faulty = materialize(
        faulty.select("file_id", "line_no", "line_text", odd), "faulty-lines"
    )
    # An odd line ends one run and begins the next.
    pieces = with_total_before(
        faulty, ["file_id"], "line_no", col("odd"), "before"
    ).selectExpr(
        "file_id",
        "explode(sequence(before, before + odd)) AS run",
        "line_no",
        "line_text",
        "odd",
    )
    run = ["file_id", "run"]
    is_complete = expr(
        "sum(odd) = 2 AND max(line_no) - min(line_no) + 1 = count(*) AS complete"
    )
    complete = pieces.groupBy(run).agg(is_complete).filter("complete")
    joined = (
        pieces.join(complete, run, "semi")
        .groupBy(run)
        .agg(sort_array(collect_list(struct("line_no", "line_text"))).alias("lines"))
        .selectExpr(
            "file_id",
            "lines[0].line_no AS line_no",
            "size(lines) AS pieces",
            "array_join(lines.line_text, '') AS line_text",
        )
    )
    return parse_file_lines(joined).filter("status = 'ok'").drop("status", "line_text")


def drop_headers(file_lines: DataFrame) -> DataFrame:
    """Skip the first line of each file, whatever it says."""
    return file_lines.filter("line_no <> 0")


def _with_fields(rows: DataFrame, record: Column) -> DataFrame:
    return (
        rows.withColumn("record", record)
        .withColumn("fields", _record_fields())
        .drop("record")
    )


def _pushdown_barrier(value: Column) -> Column:
    """Emit ``value`` through a one-row generator.

    Filters aren't pushed below a generator. Without it, every later condition on a parsed
    column would get its own copy of the split.
    """
    return explode(array(value))


# These expressions are built once, since every micro-batch asks for them.
@cache
def _message_record() -> Column:
    return remove_line_feeds(decode_utf8(col("msg_value")))


@cache
def _record_fields() -> Column:
    return _pushdown_barrier(split_record(col("record")))


@cache
def _typed_columns() -> tuple[Column, ...]:
    columns = []
    for name, position in FIELD_POSITIONS.items():
        text = field_at(col("fields"), position)
        columns.append((_CASTS[name](text) if name in _CASTS else text).alias(name))
    return tuple(columns)
