"""DuckDB reference SQL for the `tillstream.plans.analytics` queries that have exact results."""

from tillstream.plans.common_sql import (
    AMOUNT,
    CURRENT_MODEL,
    HAS_VALID_FEATURES,
    KEY,
    MONTH,
    REVENUE,
    SALE,
    nearest_center,
)

_LABELLED_LINES = (
    f"(SELECT * FROM home_lines WHERE {HAS_VALID_FEATURES} AND prediction IS NOT NULL)"
)

CLUSTER_PROFILES = f"""
SELECT prediction, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS line_share,
    count(*) FILTER (quantity < 0) AS return_lines, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS customers, {REVENUE} AS revenue,
    avg(quantity) AS mean_quantity, median(quantity::DOUBLE) AS median_quantity,
    avg(unit_price) AS mean_price, median(unit_price::DOUBLE) AS median_price
FROM home_lines GROUP BY prediction
"""

TOP_PRODUCTS = f"""
WITH lines AS (
    SELECT *, count(*) OVER () AS all_lines,
        count(*) OVER (PARTITION BY prediction) AS cluster_lines,
        count(*) OVER (PARTITION BY stock_code) AS product_lines,
        count(description) OVER (PARTITION BY stock_code, description) AS same_text
    FROM {_LABELLED_LINES}),
named AS (
    SELECT stock_code, first(description ORDER BY same_text DESC, description) AS description
    FROM lines GROUP BY stock_code),
earnings AS (
    SELECT prediction, stock_code, count(*) AS line_count, {REVENUE} AS revenue,
        (count(*) / max(cluster_lines)) / max(product_lines / all_lines) AS lift
    FROM lines GROUP BY prediction, stock_code)
SELECT prediction,
    (row_number() OVER (PARTITION BY prediction ORDER BY revenue DESC, stock_code))::INTEGER
        AS place,
    stock_code, description, line_count, revenue, lift
FROM earnings JOIN named USING (stock_code)
QUALIFY place <= 10
"""

MONTHLY_TREND = f"""
WITH lines AS (SELECT *, {MONTH} AS invoice_month FROM {_LABELLED_LINES} WHERE invoice_date IS NOT NULL),
grid AS (
    SELECT invoice_month, count(*) AS month_lines,
        unnest((SELECT list(DISTINCT prediction) FROM lines)) AS prediction
    FROM lines GROUP BY invoice_month),
cells AS (
    SELECT invoice_month, prediction, count(quantity) AS line_count,
        count(quantity) / month_lines AS line_share, {REVENUE} AS revenue,
        avg(quantity) AS mean_quantity, avg(unit_price) AS mean_price
    FROM grid LEFT JOIN lines USING (invoice_month, prediction)
    GROUP BY invoice_month, prediction, month_lines)
SELECT this.invoice_month, this.prediction, this.line_count, this.line_share, this.revenue,
    this.revenue - earlier.revenue AS revenue_change, this.mean_quantity, this.mean_price
FROM cells this LEFT JOIN cells earlier
    ON earlier.prediction = this.prediction
    AND earlier.invoice_month + INTERVAL 1 MONTH = this.invoice_month
"""

CLUSTER_OUTLIERS = f"""
WITH measured AS (
    SELECT *,
        (quantity - avg(quantity) OVER same_cluster) ** 2
            + (unit_price::DOUBLE - avg(unit_price) OVER same_cluster) ** 2 AS squared,
        count(DISTINCT (quantity, unit_price)) OVER same_cluster AS distinct_points
    FROM {_LABELLED_LINES}
    WINDOW same_cluster AS (PARTITION BY prediction))
SELECT prediction,
    (row_number() OVER (PARTITION BY prediction ORDER BY sqrt(squared) DESC, {KEY}))::INTEGER
        AS place,
    {KEY}, invoice_no, stock_code, quantity, unit_price, sqrt(squared) AS distance,
    if(distinct_points > 1, squared / sum(squared) OVER (PARTITION BY prediction), NULL)
        AS cost_share
FROM measured
QUALIFY place <= 100
"""

CUSTOMER_MIXES = f"""
WITH shares AS (
    SELECT customer_id, prediction, count(*) AS lines, {REVENUE} AS revenue,
        count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
    FROM home_lines WHERE customer_id IS NOT NULL AND prediction IS NOT NULL
    GROUP BY customer_id, prediction)
SELECT customer_id, sum(lines)::BIGINT AS line_count, count(*)::INTEGER AS clusters_used,
    first(prediction ORDER BY lines DESC, prediction) AS main_cluster, max(share) AS main_share,
    sum(share * ln(1 / share)) AS entropy, sum(revenue) AS revenue
FROM shares GROUP BY customer_id
"""

CUSTOMER_MIGRATION = f"""
WITH mains AS (
    SELECT customer_id, {MONTH} AS invoice_month, prediction AS to_cluster
    FROM home_lines
    WHERE customer_id IS NOT NULL AND prediction IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY customer_id, invoice_month, prediction
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, invoice_month ORDER BY count(*) DESC, prediction) = 1),
moves AS (
    SELECT *, lag(to_cluster) OVER (PARTITION BY customer_id ORDER BY invoice_month) AS from_cluster
    FROM mains)
SELECT invoice_month, from_cluster, to_cluster, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY invoice_month, from_cluster) AS move_share
FROM moves WHERE from_cluster IS NOT NULL
GROUP BY invoice_month, from_cluster, to_cluster
"""

MARKET_SUMMARY = f"""
WITH lines AS (
    SELECT {SALE}, 'United Kingdom' AS country FROM home_lines
    UNION ALL
    SELECT {SALE}, country FROM other_lines ANTI JOIN home_lines USING ({KEY}))
SELECT country, {MONTH} AS invoice_month, count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
    {REVENUE} AS revenue,
    coalesce(sum({AMOUNT}) FILTER (quantity < 0), 0)::DECIMAL(38, 2) AS returned_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY invoice_month) AS line_share
FROM lines GROUP BY country, invoice_month
"""

MARKET_MIXES = f"""
WITH abroad AS (
    SELECT country, {nearest_center(CURRENT_MODEL)}.label AS label
    FROM other_lines WHERE {HAS_VALID_FEATURES} AND country IS NOT NULL),
home AS (SELECT {nearest_center(CURRENT_MODEL)}.label AS label FROM home_lines WHERE {HAS_VALID_FEATURES}),
shares AS (
    SELECT country, cluster_no, count(*) FILTER (label = cluster_no) AS line_count,
        line_count / count(*) AS line_share,
        (SELECT avg((home.label = cluster_no)::INTEGER) FROM home) AS home_share
    FROM (
        SELECT *, unnest((SELECT list(cluster_no) FROM {CURRENT_MODEL})) AS cluster_no FROM abroad)
    GROUP BY country, cluster_no)
SELECT *, line_share / nullif(home_share, 0) AS lift FROM shares
"""

MATCHED_RETURNS = """
WITH latest AS (
    SELECT r.src_partition, r.src_offset, r.customer_id, r.stock_code, r.quantity, r.prediction,
        s.src_partition AS sale_partition, s.src_offset AS sale_offset, s.invoice_date AS sale_date,
        s.quantity AS sale_quantity, s.prediction AS sale_prediction
    FROM (SELECT * FROM home_lines WHERE quantity < 0) r
    LEFT JOIN (SELECT * FROM home_lines WHERE quantity > 0) s
        ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
        AND s.invoice_date <= r.invoice_date
    QUALIFY row_number() OVER (
        PARTITION BY r.src_partition, r.src_offset
        ORDER BY sale_date DESC, sale_partition DESC, sale_offset DESC) = 1)
SELECT *, (sale_quantity + sum(quantity) OVER (PARTITION BY sale_partition, sale_offset))::BIGINT
    AS net_quantity
FROM latest
"""
