"""DuckDB SQL equivalents of the plans in `tillstream.plans.online_models`."""

from tillstream.plans.common_sql import (
    CURRENT_MODEL,
    IS_HOME,
    HAS_VALID_FEATURES,
    KEY,
    ONLINE_VERSIONS,
    SEEDED_MODEL,
    SEEDED_START,
    nearest_center,
)

_STEPS = """
steps AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) - 1 AS step
    FROM pending_lines GROUP BY batch_no),
lines AS (
    SELECT *, quantity::DOUBLE AS x, unit_price AS y
    FROM pending_lines JOIN steps USING (batch_no))"""

MODEL_VERSIONS = f"""
WITH RECURSIVE {_STEPS},
points AS (SELECT '' AS model, step, x, y FROM lines WHERE {IS_HOME} AND {HAS_VALID_FEATURES}),
starts AS ({SEEDED_START}),
{ONLINE_VERSIONS}
SELECT batch_no, cluster_no, versions.points, center_quantity, center_price, weight
FROM versions JOIN steps USING (step)
"""

COUNTRY_MODELS = f"""
WITH RECURSIVE {_STEPS},
points AS (SELECT country AS model, step, x, y FROM lines WHERE country IS NOT NULL AND {HAS_VALID_FEATURES}),
starts AS (
    SELECT country AS model, 0.9 AS decay, min(step) AS first_step,
        unnest((SELECT list(seed) FROM {SEEDED_MODEL} seed), recursive := true)
    FROM lines WHERE country IS NOT NULL GROUP BY country),
{ONLINE_VERSIONS}
SELECT model AS country, cluster_no, (count(*) - 1)::INTEGER AS steps_taken,
    sum(versions.points)::BIGINT AS points, arg_max(center_quantity, step) AS center_quantity,
    arg_max(center_price, step) AS center_price, arg_max(weight, step) AS weight
FROM versions GROUP BY model, cluster_no
"""

ONLINE_CUSTOMER_SEGMENTS = f"""
WITH RECURSIVE {_STEPS},
points AS (
    SELECT DISTINCT '' AS model, step, batch_no, customer_id, count(*) OVER so_far AS line_count,
        avg(x) OVER so_far AS x, avg(y) OVER so_far AS y
    FROM lines WHERE {IS_HOME} AND {HAS_VALID_FEATURES} AND customer_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY step)),
starts AS ({SEEDED_START}),
{ONLINE_VERSIONS},
latest AS (SELECT * FROM points QUALIFY step = max(step) OVER (PARTITION BY customer_id))
SELECT customer_id, line_count, x AS mean_quantity, y AS mean_price, batch_no AS last_batch_no,
    {nearest_center("versions WHERE versions.step = latest.step", "x", "y")}.label AS segment
FROM latest
"""

DECAY_COSTS = f"""
WITH RECURSIVE {_STEPS},
decays AS (SELECT [0.5, 0.7, 0.9, 1.0]::DECIMAL(2, 1)[] AS swept),
points AS (
    SELECT unnest((FROM decays)) AS model, step, x, y FROM lines WHERE {IS_HOME} AND {HAS_VALID_FEATURES}),
starts AS (
    SELECT *, model AS decay, 0 AS first_step
    FROM (SELECT unnest((FROM decays)) AS model, * FROM {SEEDED_MODEL})),
{ONLINE_VERSIONS},
costs AS (
    SELECT model, step, count(*) AS lines,
        fsum({nearest_center("versions v WHERE (v.model, v.step) = (p.model, p.step - 1)", "x", "y")}
            .distance) AS old_cost,
        fsum({nearest_center("versions v WHERE (v.model, v.step) = (p.model, p.step)", "x", "y")}
            .distance) AS new_cost
    FROM points p GROUP BY model, step)
SELECT model AS decay, batch_no, coalesce(costs.lines, 0) AS points,
    coalesce(old_cost, 0) AS cost_before, coalesce(new_cost, 0) AS cost_after, total_weight
FROM (SELECT model, step, sum(weight) AS total_weight FROM versions GROUP BY ALL)
JOIN steps USING (step) LEFT JOIN costs USING (model, step)
"""

CENTER_STATS = f"""
WITH scored AS (
    SELECT model_name, quantity, unit_price,
        {nearest_center("saved_models saved WHERE saved.model_name = lines.model_name")} AS best
    FROM (
        SELECT unnest((SELECT list(DISTINCT model_name) FROM saved_models)) AS model_name, *
        FROM pending_lines WHERE {IS_HOME} AND {HAS_VALID_FEATURES}) lines)
SELECT saved.model_name, cluster_no, count(quantity) AS points,
    coalesce(sum(quantity), 0)::BIGINT AS sum_quantity, coalesce(fsum(unit_price), 0) AS sum_price,
    coalesce(fsum(best.distance), 0) AS cost
FROM saved_models saved
LEFT JOIN scored ON scored.model_name = saved.model_name AND best.label = cluster_no
GROUP BY ALL
"""

UPDATED_MODELS = f"""
WITH RECURSIVE steps AS (SELECT 0 AS step),
points AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM saved_models)) AS model, 0 AS step,
        quantity::DOUBLE AS x, unit_price AS y
    FROM pending_lines WHERE {IS_HOME} AND {HAS_VALID_FEATURES}),
starts AS (SELECT model_name AS model, 0.9 AS decay, 0 AS first_step, * FROM saved_models),
{ONLINE_VERSIONS}
SELECT model AS model_name, cluster_no, versions.points, center_quantity, center_price, weight,
    was_split
FROM versions WHERE step = 0
"""

PREDICTED_LINES = f"""
SELECT {KEY}, batch_no, if({HAS_VALID_FEATURES}, [quantity::DOUBLE, unit_price], NULL) AS features,
    best.label AS prediction, best.distance AS squared_distance
FROM (SELECT *, {nearest_center(CURRENT_MODEL)} AS best FROM pending_lines WHERE {IS_HOME})
"""
