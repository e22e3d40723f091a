"""Pre-load data quality checks for the workbook, the sales files and the message fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstream.functions import casts
from tillstream.functions.csv_fields import field_at, replace_line_ending, decode_utf8
from tillstream.functions.measures import most_frequent, revenue, sum_or_zero
from tillstream.operators.numbering import with_total_before
from tillstream.operators.parsing import (
    FIELD_POSITIONS,
    distinct_messages,
    parse_file_lines,
    parse_legacy_messages,
    parse_messages,
    split_messages,
    drop_headers,
)
from tillstream.operators.routing import route, with_destination
from tillstream.runtime import create_local_df
from tillstream.schemas import (
    CSV_HEADER,
    HOME_COUNTRY,
    INT,
    KEY,
    LINE_COLUMNS,
    MAX_LENGTHS,
    TEXT,
    build_schema,
)
from tillstream.sources.paths import materialize

_NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_id"]
_TEXT_COLUMNS = ["invoice_no", "stock_code", "description", "country"]

# The casts applied by a consumer that reads the identifiers as integers.
_AUDITED_CASTS = {
    "invoice_no": casts.to_int,
    "stock_code": casts.to_int,
    "quantity": casts.to_int,
    "invoice_date": casts.to_local_time,
    "unit_price": casts.to_price,
    "customer_id": casts.to_int,
}
_FINGERPRINT_WORDS = 3


def profile_workbook(workbook: DataFrame) -> DataFrame:
    """Profile each workbook column: null and distinct counts, length violations and value range.

    The table is scanned once, and metrics are computed once per distinct value.
    """

    def cell_struct_sql(name: str) -> str:
        if name in _NUMERIC_COLUMNS:
            text = "string(NULL)"
            number = f"nanvl(double({name}), NULL)"
        else:
            text, number = f"string({name})", "double(NULL)"
        return f"struct('{name}' AS column_name, {text} AS text, {number} AS number)"

    limits = [
        (name, MAX_LENGTHS[name] if name in _TEXT_COLUMNS else None)
        for name in LINE_COLUMNS
    ]
    limits_df = create_local_df(
        workbook.sparkSession, limits, build_schema(column_name=TEXT, declared=INT)
    )
    value_counts = (
        workbook.selectExpr(
            f"inline(array({', '.join(map(cell_struct_sql, LINE_COLUMNS))}))"
        )
        .groupBy("column_name", "text", "number")
        .agg(count("*").alias("cells"))
    )
    finite_value = when(casts.is_finite(F.col("number")), F.col("number"))
    is_text = isnotnull("declared")
    is_number = F.col("column_name").isin(_NUMERIC_COLUMNS)
    return (
        _pad_missing_groups(value_counts, limits_df.select("column_name"))
        .join(broadcast(limits_df), "column_name")
        .groupBy("column_name", "declared")
        .agg(
            sum_or_zero("cells").alias("row_count"),
            _count_cells_where("text IS NULL AND number IS NULL").alias("null_count"),
            expr("count(text) + count(number) AS distinct_values"),
            when(is_text, F.max(length("text"))).alias("max_length"),
            when(is_text, _count_cells_where("length(text) > declared")).alias(
                "too_long"
            ),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            when(is_number, _count_cells_where("number < 0")).alias("negatives"),
        )
        .drop("declared")
    )


def count_cast_failures(deliveries: DataFrame) -> DataFrame:
    """Count non-null values and cast failures per message field, with the top failing value."""
    raw_fields = {
        name: field_at(F.col("fields"), FIELD_POSITIONS[name])
        for name in _AUDITED_CASTS
    }
    cast_results = [
        struct(
            lit(name).alias("field"),
            isnotnull(name).alias("is_filled"),
            when(isnull(cast(F.col(name))), F.col(name)).alias("lost_text"),
        )
        for name, cast in _AUDITED_CASTS.items()
    ]
    result_counts = (
        split_messages(distinct_messages(deliveries))
        .withColumns(raw_fields)
        .select(inline(array(*cast_results)))
        .filter("is_filled")
        .groupBy("field", "lost_text")
        .agg(count("*").alias("cells"))
    )
    fields = create_local_df(
        deliveries.sparkSession, zip(_AUDITED_CASTS), build_schema(field=TEXT)
    )
    return (
        _pad_missing_groups(result_counts, fields)
        .groupBy("field")
        .agg(
            sum_or_zero("cells").alias("filled"),
            _count_cells_where("lost_text IS NOT NULL").alias("lost"),
            count("lost_text").alias("distinct_lost"),
            most_frequent(F.col("lost_text"), "cells").alias("top_lost"),
        )
    )


def unstored_messages(
    deliveries: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the messages that the processor drops or rejects, with their reason and payload."""
    messages = distinct_messages(deliveries).withColumn("payload", F.col("msg_value"))
    return (
        with_destination(parse_messages(messages), home_country)
        .filter("destination IN ('dropped', 'rejects')")
        .select(
            *KEY,
            "destination",
            expr("if(destination = 'dropped', 'null_description', reason) AS reason"),
            decode_utf8(F.col("payload")).alias("payload"),
        )
    )


def compare_dialects(
    deliveries: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Aggregate message counts and actual revenue by legacy route and processor destination.

    ``without_legacy_id`` counts the lines that the legacy parser kept with a null identifier.
    """
    messages = distinct_messages(deliveries).withColumn("payload", F.col("msg_value"))
    legacy_route = when(isnull("description"), "dropped").otherwise(
        route(home_country, missing="lost")
    )
    legacy_routed = parse_legacy_messages(messages).select(
        F.col("payload").alias("msg_value"),
        legacy_route.alias("legacy_route"),
        expr("invoice_no IS NULL OR stock_code IS NULL AS lacks_id"),
    )
    return (
        with_destination(parse_messages(legacy_routed), home_country)
        .groupBy("legacy_route", "destination")
        .agg(
            count("*").alias("messages"),
            expr(
                "count_if(lacks_id AND legacy_route <> 'dropped') AS without_legacy_id"
            ),
            revenue().alias("revenue"),
        )
    )


def audit_files(file_lines: DataFrame) -> DataFrame:
    """Audit sales files for bad headers and lines, index gaps and repeats, and duplicate files."""
    text = replace_line_ending(F.col("line_text"))
    valid_headers = CSV_HEADER, "\N{BYTE ORDER MARK}" + CSV_HEADER
    is_header = (F.col("line_no") == 0) & text.isin(*valid_headers)
    file_stats = (
        parse_file_lines(file_lines)
        .groupBy(
            "file_id", expr("if(line_no <> 0 AND status = 'ok', row_id, NULL) AS index")
        )
        .agg(
            expr("count_if(line_no <> 0) AS lines"),
            bool_or(is_header).alias("header_ok"),
        )
        .groupBy("file_id")
        .agg(
            expr("bool_or(header_ok) AS header_ok"),
            expr("sum(lines) AS body_lines"),
            expr("sum(if(index IS NULL, lines, 0)) AS bad_lines"),
            expr("sum(if(index IS NULL, 0, lines - 1)) AS repeated_indexes"),
            expr("zeroifnull(max(index) + 1 - count(index)) AS missing_indexes"),
        )
    )
    return file_stats.join(_find_duplicate_files(file_lines), "file_id", "left")


def _find_duplicate_files(file_lines: DataFrame) -> DataFrame:
    """Find files whose body duplicates an earlier file's, with the earliest as ``copy_of``.

    Candidates share a line count and a 192-bit fingerprint of their lines and positions. The
    fingerprint can be aggregated in any order, so no task has to hold a whole file. Candidates are
    then verified line by line.
    """
    body = drop_headers(file_lines).withColumn(
        "text", replace_line_ending(F.col("line_text"))
    )
    hash_columns = [f"word_{i}" for i in range(_FINGERPRINT_WORDS)]
    hashed = body.select(
        "file_id",
        "line_no",
        *(xxhash64(lit(col), "text").alias(col) for col in hash_columns),
    )
    fingerprint = array(
        count("*"), *(bit_xor(xxhash64("position", col)) for col in hash_columns)
    )
    file_hashes = (
        _with_position(hashed).groupBy("file_id").agg(fingerprint.alias("fingerprint"))
    )
    first_files = file_hashes.groupBy("fingerprint").agg(
        F.min("file_id").alias("copy_of")
    )
    candidates = (
        file_hashes.join(first_files, "fingerprint")
        .filter("copy_of < file_id")
        .drop("fingerprint")
    )
    candidates = materialize(candidates, "alike-files")

    file_ids = candidates.selectExpr("explode(array(file_id, copy_of)) AS file_id")
    candidate_lines = body.select("file_id", "line_no", "text").join(
        file_ids, "file_id", "semi"
    )
    lines = _with_position(candidate_lines)
    originals = lines.selectExpr("file_id AS copy_of", "position", "text")
    mismatches = lines.join(candidates, "file_id").join(
        originals, originals.columns, "anti"
    )
    return candidates.join(mismatches.select("file_id"), "file_id", "anti")


def _with_position(lines: DataFrame) -> DataFrame:
    return with_total_before(lines, ["file_id"], "line_no", lit(1), "position")


def _pad_missing_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a placeholder row per group, so that every group is reported even for empty input."""
    return counts.unionByName(groups, allowMissingColumns=True)


def _count_cells_where(condition: str) -> Column:
    return sum_or_zero(expr(f"if({condition}, cells, NULL)"))
