"""DuckDB reference SQL for `tillstream.plans.audits`."""

from tillstream.plans.common_sql import (
    AMOUNT,
    SATISFIES_CONSTRAINTS,
    HIGHEST_OFFSETS,
    IS_HOME,
    KEY,
    PARSED_MESSAGES,
    SALE,
    STORED_LINES,
)

RECONCILED_MESSAGES = f"""
WITH compared AS (
    SELECT {KEY}, stored_offset,
        CASE WHEN NOT {SATISFIES_CONSTRAINTS} THEN 'none' WHEN {IS_HOME} THEN 'home'
            ELSE 'other' END AS expected,
        CASE WHEN at_home AND abroad THEN 'both' WHEN at_home THEN 'home' WHEN abroad THEN 'other'
            ELSE 'none' END AS found,
        row({SALE}, country) IS DISTINCT FROM coalesce(home_line, other_line) AS differs
    FROM {PARSED_MESSAGES}
    LEFT JOIN (
        SELECT {KEY}, true AS at_home, row({SALE}, 'United Kingdom') AS home_line FROM home_lines
    ) USING ({KEY})
    LEFT JOIN (
        SELECT {KEY}, true AS abroad, row({SALE}, country) AS other_line FROM other_lines
    ) USING ({KEY})
    LEFT JOIN {HIGHEST_OFFSETS} USING (src_partition))
SELECT {KEY}, expected, found,
    CASE WHEN stored_offset IS NULL OR stored_offset < src_offset THEN 'unread'
        WHEN expected = 'none' AND found = 'none' THEN 'skipped' WHEN found = 'none' THEN 'missing'
        WHEN found <> expected THEN 'misplaced' WHEN differs THEN 'changed' ELSE 'ok' END AS status
FROM compared
"""

OFFSET_GAPS = f"""
WITH neighbours AS (
    SELECT src_partition, src_offset AS below,
        lead(src_offset) OVER (PARTITION BY src_partition ORDER BY src_offset) AS above
    FROM {STORED_LINES})
SELECT src_partition, below + 1 AS gap_start, above - 1 AS gap_end, above - below - 1 AS gap_size,
    (SELECT count(DISTINCT src_offset) FROM topic_messages held
        WHERE held.src_partition = neighbours.src_partition
            AND src_offset > below AND src_offset < above) AS replayable
FROM neighbours WHERE above - below > 1
"""

PARTITION_LAG = f"""
SELECT src_partition, stored_offset, min(src_offset) AS first_offset,
    max(src_offset) AS last_offset, count(src_offset) AS messages,
    count(src_offset) FILTER (is_unread) AS unread,
    coalesce(sum(octet_length(msg_value)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
    min(src_offset) FILTER (is_unread) AS resume_offset
FROM (
    SELECT *, coalesce(src_offset > stored_offset, true) AS is_unread
    FROM (SELECT DISTINCT * FROM topic_messages) FULL JOIN {HIGHEST_OFFSETS} USING (src_partition))
GROUP BY ALL
"""

DUPLICATE_SALES = f"""
SELECT target, {KEY}, {SALE}, country, count(*) OVER same_sale AS copies,
    ((count(*) OVER same_sale - 1) * {AMOUNT})::DECIMAL(38, 2) AS excess_revenue
FROM {STORED_LINES}
WINDOW same_sale AS (PARTITION BY target, {SALE}, country)
QUALIFY copies > 1 AND row_number() OVER (same_sale ORDER BY batch_no, {KEY}) = 1
"""
