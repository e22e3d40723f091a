"""DuckDB SQL equivalents of the plans in `tillstream.plans.serving`."""

from tillstream.plans.common_sql import (
    CONSTRAINT_VIOLATIONS,
    CURRENT_MODEL,
    SATISFIES_CONSTRAINTS,
    IS_HOME,
    KEY,
    PARSED_MESSAGES,
    SALE,
    STORED_LINES,
    nearest_center,
)

DISTINCT_PENDING_LINES = f"""
SELECT {KEY}, batch_no, {SALE}, country, count(*) AS copies FROM pending_lines GROUP BY ALL
"""

PENDING_WITH_STORED_LABELS = f"""
SELECT {KEY}, batch_no, {SALE}, country, prediction
FROM pending_lines JOIN (SELECT {KEY}, prediction FROM home_lines) USING ({KEY})
"""

CONFORMED_LINES = f"""
WITH priced AS (
    SELECT * REPLACE (
            try_cast(if(abs(unit_price) < 0.001, 0,
                round(try_cast(unit_price::VARCHAR AS DECIMAL(38, 24)), 2)) AS DECIMAL(10, 2))
            AS unit_price),
        NOT isnan(unit_price) AS has_price,
        count(*) OVER (PARTITION BY batch_no, {KEY}) AS variants
    FROM (SELECT DISTINCT * FROM pending_lines))
SELECT {KEY}, batch_no, {SALE}, country,
    concat_ws(',',
        {CONSTRAINT_VIOLATIONS},
        if(has_price AND unit_price IS NULL, 'price_range', NULL),
        if(variants > 1, 'duplicate_key', NULL)) AS violations
FROM priced
"""

SERVING_TABLES = f"SELECT * FROM {STORED_LINES}"

APPENDED_OTHER_LINES = f"""
SELECT {KEY}, batch_no, {SALE}, country FROM other_lines
UNION ALL
SELECT {KEY}, batch_no, {SALE}, country
FROM ({CONFORMED_LINES}) ANTI JOIN other_lines USING ({KEY})
WHERE violations = '' AND NOT {IS_HOME}
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY {KEY})
"""

UPSERTED_TABLES = f"""
WITH stored AS {STORED_LINES},
latest AS (
    SELECT * FROM ({CONFORMED_LINES}) WHERE violations = '' AND country IS NOT NULL
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY {KEY})),
merged AS (
    SELECT if({IS_HOME}, 'home', 'other') AS target, {KEY}, batch_no, {SALE},
        nullif(country, 'United Kingdom') AS country,
        if({IS_HOME}, {nearest_center(CURRENT_MODEL)}.label, NULL) AS prediction,
        if(newest IS NULL, 'inserted', 'replaced') AS outcome
    FROM latest
    LEFT JOIN (SELECT {KEY}, max(batch_no) AS newest FROM stored GROUP BY ALL) USING ({KEY})
    WHERE newest IS NULL OR newest <= batch_no)
SELECT * FROM merged
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN merged USING ({KEY})
"""

REPAIRED_LINES = f"""
WITH misrouted AS (
    SELECT *,
        CASE WHEN at_home THEN 'already_home' WHEN {SATISFIES_CONSTRAINTS} THEN 'moved'
            ELSE 'unfit' END AS outcome
    FROM {PARSED_MESSAGES}
    JOIN (SELECT {KEY}, country AS stored_country FROM other_lines) USING ({KEY})
    LEFT JOIN (SELECT {KEY}, true AS at_home FROM home_lines) USING ({KEY})
    WHERE {IS_HOME})
SELECT {KEY}, stored_country, outcome, {SALE},
    if(outcome = 'moved', {nearest_center(CURRENT_MODEL)}.label, NULL) AS prediction
FROM misrouted
"""

RELABELLED_LINES = f"""
SELECT {KEY}, batch_no, {SALE}, prediction AS old_prediction,
    {nearest_center(CURRENT_MODEL)}.label AS prediction
FROM home_lines
"""
