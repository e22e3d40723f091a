"""DuckDB reference SQL for `tillstream.plans.ingest`."""

from tillstream.plans.common_sql import (
    KEY,
    STORED_LINES,
    TYPED_FIELDS,
    csv_record,
    split_csv_fields,
)

_HEADER = "',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'"
_STRIPPED_LINE = r"regexp_replace(line_text, '\r?\n$', '')"


def _plain_decimal(number: str) -> str:
    text = f"abs({number})::VARCHAR"
    digits = f"replace(split_part({text}, 'e', 1), '.', '')"
    exponent = f"try_cast(split_part({text}, 'e', 2) AS INTEGER)"
    return f"""if(signbit({number}), '-', '') || CASE
        WHEN isnan({number}) THEN NULL
        WHEN {exponent} < 0 THEN '0.' || repeat('0', -{exponent} - 1) || {digits}
        WHEN {exponent} > 0 THEN rpad({digits}, {exponent} + 1, '0') || '.0'
        ELSE {text} END"""


def _column_profile(
    name: str, limit: int | None = None, is_number: bool = False
) -> str:
    value = f"nullif({name}::DOUBLE, 'nan'::DOUBLE)" if is_number else name
    length_stats = (
        f"max(length(v)), count(*) FILTER (length(v) > {limit})"
        if limit
        else "NULL, NULL"
    )
    numeric_stats = "min(v) FILTER (isfinite(v)), max(v) FILTER (isfinite(v)), count(*) FILTER (v < 0)"
    return f"""
        SELECT '{name}', count(*), count(*) - count(v), count(DISTINCT v), {length_stats},
            {numeric_stats if is_number else "NULL, NULL, NULL"}
        FROM (SELECT {value} AS v FROM workbook_rows)"""


WORKBOOK_PROFILE = f"""
SELECT * REPLACE (max_length::INTEGER AS max_length) FROM (
    {_column_profile("invoice_no", limit=30)}
    UNION ALL {_column_profile("stock_code", limit=30)}
    UNION ALL {_column_profile("description", limit=1000)}
    UNION ALL {_column_profile("quantity", is_number=True)}
    UNION ALL {_column_profile("invoice_date")}
    UNION ALL {_column_profile("unit_price", is_number=True)}
    UNION ALL {_column_profile("customer_id", is_number=True)}
    UNION ALL {_column_profile("country", limit=1000)}
) profile(column_name, row_count, null_count, distinct_values, max_length, too_long, min_value,
    max_value, negatives)
"""

EXPORTED_RECORDS = f"""
WITH spelled AS (
    SELECT *, row_number() OVER (ORDER BY sheet_pos) - 1 AS row_id,
        {_plain_decimal("unit_price")} AS price, {_plain_decimal("customer_id")} AS customer
    FROM workbook_rows)
SELECT row_id, {csv_record("row_id", "price", "customer", "country")} AS csv_record FROM spelled
"""

SCANNED_FILE_LINES = f"""
WITH split AS (
    SELECT file_id, line_no, {_STRIPPED_LINE} AS bare, {split_csv_fields("bare")} AS fields
    FROM csv_file_lines WHERE line_no <> 0),
indexed AS (
    SELECT *, if(regexp_full_match(fields[1], '[0-9]{{1,18}}'), fields[1], NULL)::BIGINT AS row_id
    FROM split)
SELECT file_id, line_no,
    CASE WHEN bare = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) < 9 THEN 'short' WHEN len(fields) > 9 THEN 'long'
        WHEN row_id IS NULL THEN 'no_index' ELSE 'ok' END AS status,
    row_id, {TYPED_FIELDS}
FROM indexed
"""


def _reassembled_records_sql(table: str) -> str:
    is_valid = "len(fields) = 9 AND regexp_full_match(fields[1], '[0-9]{1,18}')"
    return f"""
    WITH body AS (SELECT *, {split_csv_fields(_STRIPPED_LINE)} AS fields FROM {table} WHERE line_no <> 0),
    runs AS (
        SELECT file_id, line_no AS head,
            lead(line_no) OVER (PARTITION BY file_id ORDER BY line_no) AS tail
        FROM body WHERE len(string_split(line_text, '"')) % 2 = 0),
    joined AS (
        SELECT runs.file_id, head, count(*)::INTEGER AS pieces,
            string_agg(line_text, '' ORDER BY line_no) AS line_text
        FROM runs JOIN body ON body.file_id = runs.file_id AND line_no BETWEEN head AND tail
        GROUP BY runs.file_id, head, tail
        HAVING count(*) = tail - head + 1 AND count(*) FILTER ({is_valid}) = 0)
    SELECT file_id, head AS line_no, pieces, try_cast(fields[1] AS BIGINT) AS row_id, {TYPED_FIELDS}
    FROM (SELECT *, {split_csv_fields(_STRIPPED_LINE)} AS fields FROM joined) WHERE {is_valid}
    """


REASSEMBLED_RECORDS = _reassembled_records_sql("csv_file_lines")
REASSEMBLED_MULTILINE_RECORDS = _reassembled_records_sql("multiline_file_lines")

FILE_AUDIT = f"""
WITH files AS (
    SELECT file_id,
        bool_or(line_no = 0 AND {_STRIPPED_LINE} IN ({_HEADER}, chr(65279) || {_HEADER})) AS header_ok,
        count(*) FILTER (line_no <> 0) AS body_lines,
        list({_STRIPPED_LINE} ORDER BY line_no) FILTER (line_no <> 0) AS body
    FROM csv_file_lines GROUP BY file_id),
good AS (
    SELECT file_id, count(*) AS lines, count(DISTINCT row_id) AS indexes, max(row_id) AS highest
    FROM ({SCANNED_FILE_LINES}) WHERE status = 'ok' GROUP BY file_id)
SELECT file_id, header_ok, body_lines, body_lines - coalesce(lines, 0) AS bad_lines,
    coalesce(lines - indexes, 0) AS repeated_indexes,
    coalesce(highest + 1 - indexes, 0) AS missing_indexes,
    if(body_lines > 0, nullif(min(file_id) OVER (PARTITION BY body), file_id), NULL) AS copy_of
FROM files LEFT JOIN good USING (file_id)
"""

STORED_LINE_MESSAGES = f"""
SELECT target, {KEY},
    {csv_record("src_offset", "unit_price", "customer_id", "market")} || chr(10) AS payload,
    strlen(payload)::INTEGER AS payload_bytes
FROM (SELECT *, if(target = 'home', 'United Kingdom', country) AS market FROM {STORED_LINES})
"""
