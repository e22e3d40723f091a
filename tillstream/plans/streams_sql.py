"""DuckDB SQL equivalents of the plans in `tillstream.plans.streams`."""

from tillstream.plans.common_sql import (
    CURRENT_MODEL,
    SATISFIES_CONSTRAINTS,
    BATCH_INTERVAL_ID,
    IS_HOME,
    KEY,
    PARSED_MESSAGES,
    REVENUE,
    SALE,
    nearest_center,
)

ROUTED_LINES = f"""
SELECT DISTINCT
    CASE WHEN country IS NULL THEN 'rejects' WHEN {IS_HOME} THEN 'home' ELSE 'other' END AS route,
    {KEY}, batch_no, {SALE}, country
FROM pending_lines
"""

SCORED_HOME_LINES = f"""
SELECT {KEY}, {SALE}, best.label AS prediction, best.distance AS squared_distance
FROM (SELECT *, {nearest_center(CURRENT_MODEL)} AS best FROM {PARSED_MESSAGES})
WHERE description IS NOT NULL AND {IS_HOME}
"""

DEDUPLICATED_PAYLOADS = f"""
SELECT {KEY}, decode(msg_value) AS payload, count(*) OVER (PARTITION BY msg_value) AS sends
FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY broker_ts, {KEY}) = 1
"""

MARKET_TOTALS = f"""
SELECT country, invoice_date::DATE AS invoice_day, count(*) AS line_count,
    count(*) FILTER (quantity < 0) AS return_lines, coalesce(sum(quantity), 0)::BIGINT AS units,
    {REVENUE} AS revenue
FROM {PARSED_MESSAGES}
WHERE description IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
"""

INVOICE_TOTALS = f"""
WITH lines AS (
    SELECT *, count(customer_id) OVER (PARTITION BY invoice_no, customer_id) AS same_customer,
        count(country) OVER (PARTITION BY invoice_no, country) AS same_country
    FROM {PARSED_MESSAGES}
    WHERE description IS NOT NULL AND invoice_no IS NOT NULL)
SELECT invoice_no, count(*) AS line_count, count(DISTINCT stock_code) AS products,
    {REVENUE} AS revenue, min(invoice_date) AS invoice_date,
    first(customer_id ORDER BY same_customer DESC, customer_id) AS customer_id,
    first(country ORDER BY same_country DESC, country) AS country
FROM lines GROUP BY invoice_no
"""

MESSAGE_LEDGER = f"""
WITH batches AS (
    SELECT {BATCH_INTERVAL_ID} AS slot, count(*) AS deliveries FROM topic_messages GROUP BY ALL),
judged AS (
    SELECT {BATCH_INTERVAL_ID} AS slot, quantity IS NULL OR unit_price IS NULL AS lacks_feature,
        CASE WHEN description IS NULL THEN 'no_description' WHEN country IS NULL THEN 'no_country'
            WHEN NOT {SATISFIES_CONSTRAINTS} THEN 'violating' WHEN {IS_HOME} THEN 'home'
            ELSE 'other' END AS fate
    FROM {PARSED_MESSAGES})
SELECT row_number() OVER (ORDER BY slot) - 1 AS batch_no, deliveries, count(*) AS messages,
    count(*) FILTER (fate = 'no_description') AS no_description,
    count(*) FILTER (fate = 'no_country') AS no_country,
    count(*) FILTER (fate = 'violating') AS violating,
    count(*) FILTER (fate = 'home') AS home_rows,
    count(*) FILTER (fate = 'other') AS other_rows,
    count(*) FILTER (fate = 'home' AND lacks_feature) AS unlabelled_rows
FROM batches JOIN judged USING (slot)
GROUP BY slot, deliveries
"""
