"""DuckDB reference SQL for `tillstream.plans.messages`."""

from tillstream.plans.common_sql import (
    CONSTRAINT_VIOLATIONS,
    SATISFIES_CONSTRAINTS,
    IS_HOME,
    KEY,
    PARSED_MESSAGES,
    REVENUE,
    SALE,
    SPLIT_MESSAGES,
    as_int,
    as_price,
    as_time,
    is_number,
)

DECODED_ENVELOPES = """
SELECT topic || ':' || src_partition AS topic_partition, src_offset, decode(msg_value) AS payload,
    broker_ts, ts_type
FROM topic_messages
"""

TYPED_MESSAGES = f"SELECT {KEY}, {SALE}, country FROM {PARSED_MESSAGES}"

LEGACY_LINES = f"""
WITH split AS (
    SELECT DISTINCT {KEY}, string_split(decode(msg_value), ',') AS raw FROM topic_messages),
trimmed AS (SELECT *, [trim(f, ' ' || chr(10)) FOR f IN raw] AS bare FROM split)
SELECT {KEY}, {as_int("bare[2]")} AS invoice_no, {as_int("bare[3]")} AS stock_code,
    raw[4] AS description, {as_int("bare[5]")} AS quantity, {as_time("bare[6]")} AS invoice_date,
    if({is_number("bare[7]")} AND isfinite(try_cast(bare[7] AS FLOAT)),
        try_cast(bare[7] AS FLOAT), NULL) AS unit_price,
    {as_int("bare[8]")} AS customer_id, replace(raw[9], chr(10), '') AS country,
    CASE WHEN country IS NULL THEN 'lost' WHEN {IS_HOME} THEN 'home' ELSE 'other' END AS route
FROM trimmed
WHERE len(raw) >= 4
"""

CAST_FAILURES = f"""
WITH messages AS {SPLIT_MESSAGES},
cells AS (
    SELECT 'invoice_no' AS field, fields[2] AS text, {as_int("text")} IS NULL AS fails FROM messages
    UNION ALL SELECT 'stock_code', fields[3], {as_int("fields[3]")} IS NULL FROM messages
    UNION ALL SELECT 'quantity', fields[5], {as_int("fields[5]")} IS NULL FROM messages
    UNION ALL SELECT 'invoice_date', fields[6], {as_time("fields[6]")} IS NULL FROM messages
    UNION ALL SELECT 'unit_price', fields[7], {as_price("fields[7]")} IS NULL FROM messages
    UNION ALL SELECT 'customer_id', fields[8], {as_int("fields[8]")} IS NULL FROM messages)
SELECT name AS field,
    (SELECT count(text) FROM cells WHERE field = name) AS filled,
    (SELECT count(text) FROM cells WHERE field = name AND fails) AS lost,
    (SELECT count(DISTINCT text) FROM cells WHERE field = name AND fails) AS distinct_lost,
    (SELECT text FROM cells WHERE field = name AND fails AND text IS NOT NULL
        GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_lost
FROM unnest(['invoice_no', 'stock_code', 'quantity', 'invoice_date', 'unit_price', 'customer_id'])
    audited(name)
"""

_ROUTED_MESSAGES = f"""(
    SELECT *,
        CASE WHEN description IS NULL THEN 'dropped' WHEN NOT {SATISFIES_CONSTRAINTS} THEN 'rejects'
            WHEN {IS_HOME} THEN 'home' ELSE 'other' END AS destination
    FROM {PARSED_MESSAGES})"""

UNSTORED_MESSAGES = f"""
SELECT DISTINCT {KEY}, destination,
    CASE WHEN description IS NULL THEN 'null_description' WHEN country IS NULL THEN 'null_country'
        ELSE concat_ws(',', {CONSTRAINT_VIOLATIONS}) END AS reason,
    decode(msg_value) AS payload
FROM {_ROUTED_MESSAGES} JOIN topic_messages USING ({KEY})
WHERE destination IN ('dropped', 'rejects')
"""

ROUTES_BY_DIALECT = f"""
SELECT coalesce(route, 'dropped') AS legacy_route, destination, count(*) AS messages,
    count(*) FILTER (NOT has_ids) AS without_legacy_id, {REVENUE} AS revenue
FROM {_ROUTED_MESSAGES}
LEFT JOIN (
    SELECT {KEY}, route, invoice_no IS NOT NULL AND stock_code IS NOT NULL AS has_ids
    FROM ({LEGACY_LINES})
) USING ({KEY})
GROUP BY ALL
"""
