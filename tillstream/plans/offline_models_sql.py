"""DuckDB SQL equivalents of the deterministic plans in `tillstream.plans.offline_models`."""

from tillstream.plans.common_sql import (
    CURRENT_MODEL,
    HAS_VALID_FEATURES,
    SEEDED_MODEL,
    nearest_center,
)

_POINTS = f"SELECT quantity::DOUBLE AS x, unit_price::DOUBLE AS y FROM home_lines WHERE {HAS_VALID_FEATURES}"
_LABELLED_LINES = (
    f"(SELECT * FROM home_lines WHERE {HAS_VALID_FEATURES} AND prediction IS NOT NULL)"
)

# CTEs for Lloyd's algorithm. Inputs are ``points(x, y)`` and ``starts``; the output is ``fitted``.
_LLOYD_ITERATIONS = f"""
passes AS (
    SELECT 0 AS rounds, cluster_no, center_quantity, center_price, 1e0 AS moved FROM starts
    UNION ALL (
        WITH means AS (
            SELECT cluster_no, favg(x) AS x, favg(y) AS y
            FROM (SELECT *, {nearest_center("passes", "x", "y")}.label AS cluster_no FROM points)
            GROUP BY cluster_no)
        SELECT rounds + 1, cluster_no, coalesce(x, center_quantity), coalesce(y, center_price),
            coalesce(sqrt((x - center_quantity) ** 2 + (y - center_price) ** 2), 0)
        FROM passes LEFT JOIN means USING (cluster_no)
        WHERE rounds < 20 AND (SELECT max(moved) FROM passes) > 0.0001)),
centers AS (SELECT * FROM passes QUALIFY rounds = max(rounds) OVER ()),
fitted AS (
    SELECT cluster_no, center_quantity, center_price, count(best) AS points,
        coalesce(fsum(best.distance), 0) AS cost, rounds
    FROM centers
    LEFT JOIN (SELECT {nearest_center("centers", "x", "y")} AS best FROM points) ON best.label = cluster_no
    GROUP BY ALL)"""

REFITTED_MODEL = f"""
WITH RECURSIVE points AS ({_POINTS}), starts AS (FROM {CURRENT_MODEL}), {_LLOYD_ITERATIONS}
SELECT * FROM fitted
"""

SCALED_MODEL = f"""
WITH RECURSIVE unscaled AS ({_POINTS}),
scaling AS (
    SELECT avg(x) AS mean_x, if(min(x) = max(x), 0, stddev_pop(x)) AS spread_x,
        avg(y) AS mean_y, if(min(y) = max(y), 0, stddev_pop(y)) AS spread_y
    FROM unscaled),
points AS (
    SELECT (SELECT if(spread_x = 0, 0, (x - mean_x) / spread_x) FROM scaling) AS x,
        (SELECT if(spread_y = 0, 0, (y - mean_y) / spread_y) FROM scaling) AS y
    FROM unscaled),
starts AS (FROM {SEEDED_MODEL}),
{_LLOYD_ITERATIONS}
SELECT * REPLACE (
    (SELECT mean_x + center_quantity * spread_x FROM scaling) AS center_quantity,
    (SELECT mean_y + center_price * spread_y FROM scaling) AS center_price)
FROM fitted WHERE EXISTS (FROM unscaled)
"""

REBUILT_MODEL = f"""
WITH aged AS (
    SELECT *, 0.9::DOUBLE ** (dense_rank() OVER (ORDER BY batch_no DESC) - 1) AS fade
    FROM home_lines),
lines AS (SELECT * FROM aged WHERE {HAS_VALID_FEATURES} AND prediction IS NOT NULL),
centers AS (
    SELECT prediction AS cluster_no, count(*) AS line_count,
        fsum(fade * quantity) / fsum(fade) AS center_quantity,
        fsum(fade * unit_price) / fsum(fade) AS center_price, fsum(fade) AS weight
    FROM lines GROUP BY ALL),
relabelled AS (SELECT prediction, {nearest_center("centers")}.label AS label FROM lines)
SELECT centers.*, avg((label = prediction)::INTEGER) AS recall
FROM centers JOIN relabelled ON prediction = cluster_no
GROUP BY ALL
"""

SILHOUETTES = f"""
WITH lines AS (
    SELECT row_number() OVER () AS id, prediction, quantity::DOUBLE AS x, unit_price::DOUBLE AS y
    FROM {_LABELLED_LINES}),
clusters AS (
    SELECT prediction AS label, count(*) AS n, if(min(x) = max(x), min(x), avg(x)) AS mean_x,
        if(min(y) = max(y), min(y), avg(y)) AS mean_y,
        if(min(x) = max(x), 0, var_pop(x)) + if(min(y) = max(y), 0, var_pop(y)) AS spread
    FROM lines GROUP BY ALL),
distances AS (
    SELECT *, (x - mean_x) ** 2 + (y - mean_y) ** 2 + spread AS distance
    FROM (SELECT *, unnest((SELECT list(clusters) FROM clusters), recursive := true) FROM lines)),
scores AS (
    SELECT prediction, min(distance * n / nullif(n - 1, 0)) FILTER (label = prediction) AS a,
        min(distance) FILTER (label <> prediction) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM distances GROUP BY id, prediction)
SELECT prediction, count(*) AS points, avg(score) AS silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY prediction
"""

LABEL_AGREEMENT = f"""
WITH relabelled AS (
    SELECT model_name, prediction,
        {nearest_center("saved_models saved WHERE saved.model_name = lines.model_name")}.label AS label
    FROM (
        SELECT unnest((SELECT list(DISTINCT model_name) FROM saved_models)) AS model_name, *
        FROM {_LABELLED_LINES}) lines),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, prediction) AS same_stored,
        count(*) OVER (PARTITION BY model_name, label) AS same_label,
        count(*) OVER (PARTITION BY model_name, prediction, label) AS same_both,
        mode(prediction) OVER (PARTITION BY model_name, label) AS majority
    FROM relabelled),
pairs AS (
    SELECT model_name, count(*) AS n, avg((prediction = majority)::INTEGER) AS purity,
        sum(same_stored - 1) / 2 AS a, sum(same_label - 1) / 2 AS b, sum(same_both - 1) / 2 AS t,
        a * (b / nullif(n * (n - 1) / 2, 0)) AS chance,
        coalesce((t - chance) / nullif((a + b) / 2 - chance, 0), 1) AS adjusted_rand
    FROM sized GROUP BY model_name)
SELECT model_name, coalesce(n, 0) AS line_count, purity, adjusted_rand
FROM (SELECT DISTINCT model_name FROM saved_models) LEFT JOIN pairs USING (model_name)
"""
