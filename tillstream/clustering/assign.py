"""Assign each row to its nearest cluster center and aggregate per-cluster statistics.

Centers are embedded in the query plan, so assignment needs no join or shuffle, and aggregation
shuffles one row per center per task regardless of data skew. Expressions are built as SQL strings
because they are rebuilt for every batch and iteration: a string reaches the JVM in one call,
whereas Column objects would take hundreds.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from tillstream.clustering.model import Model, StatsByCluster, ClusterStats
from tillstream.schemas import FEATURES

# Optional weight column: the number of input rows each point represents. See `count_points`.
COPIES = "copies"

MAX_UNROLLED_CENTERS = 48

# Zero-based argmin of the ``distances`` array. Ties resolve to the first index.
NEAREST_INDEX_SQL = "int(array_position(distances, array_min(distances)) - 1)"


def has_features(features: Sequence[str] = FEATURES) -> Column:
    """Check that all features are finite numbers, as required for a row to be clustered."""
    return expr(_all_finite_sql(features))


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Return the unscaled features as an array of doubles, or null if any is null or non-finite."""
    feature_cols = [col(name).cast("double") for name in features]
    return when(has_features(features), array(*feature_cols))


def count_points(
    df: DataFrame, *group_cols: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the distinct valid points per ``group_cols`` group, with row counts in ``copies``.

    Quantities and prices have low cardinality, so the result is far smaller than the input.
    Pre-aggregating helps when points are compared with many centers or scanned repeatedly.
    """
    counts_df = df.groupBy(*group_cols, *features).agg(F.count("*").alias(COPIES))
    return counts_df.filter(has_features(features))


def with_prediction(
    df: DataFrame, model: Model, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Set ``prediction`` to the nearest cluster and add ``squared_distance``.

    Ties resolve to the lowest cluster number. Both columns are null for rows with a null or
    non-finite feature, and for all rows if the model is empty.
    """
    features_df, feature_cols = with_double_features(df.drop("prediction"), features)
    features_df, [distances_expr] = _with_centers(features_df, [model], feature_cols)
    return (
        features_df.selectExpr(
            "*",
            f"if({_all_finite_sql(feature_cols)}, {distances_expr}, NULL) AS distances",
        )
        .selectExpr(
            "*",
            f"get({_cluster_numbers_sql(model)}, {NEAREST_INDEX_SQL}) AS prediction",
            "array_min(distances) AS squared_distance",
        )
        .drop("centers", "distances", *feature_cols)
    )


def with_nearest_cluster_per_model(
    points: DataFrame, models: Sequence[Model], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a row per point and model, with ``model_no``, ``cluster_no`` and ``squared_distance``."""
    features_df, feature_cols = with_double_features(
        points.filter(_all_finite_sql(features)), features
    )
    features_df, distance_exprs = _with_centers(features_df, models, feature_cols)
    cluster_numbers = _array_sql("ARRAY<INT>", map(_cluster_numbers_sql, models))
    return (
        features_df.selectExpr(
            "*", f"{_array_sql('ARRAY<DOUBLE>', distance_exprs)} AS per_model"
        )
        .selectExpr("*", "posexplode_outer(per_model) AS (model_no, distances)")
        .selectExpr(
            "*",
            f"get({cluster_numbers}[model_no], {NEAREST_INDEX_SQL}) AS cluster_no",
            "array_min(distances) AS squared_distance",
        )
        .drop("centers", "per_model", "distances", *feature_cols)
    )


def aggregate_cluster_stats(
    points: DataFrame, models: Sequence[Model], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate ``points``, ``sum_<feature>`` and ``cost`` per model and non-empty cluster."""
    weight_sql = f" * {COPIES}" if COPIES in points.columns else ""
    return (
        with_nearest_cluster_per_model(points, models, features)
        .groupBy("model_no", "cluster_no")
        .agg(
            expr(f"sum(1L{weight_sql}) AS points"),
            *(expr(f"sum(`{name}`{weight_sql}) AS `sum_{name}`") for name in features),
            expr(f"sum(squared_distance{weight_sql}) AS cost"),
        )
    )


def tally(
    points: DataFrame, models: Sequence[Model], features: Sequence[str] = FEATURES
) -> list[StatsByCluster]:
    """Compute each model's cluster statistics in one pass, collecting at most one row per center."""
    stats_by_model = [{} for _ in models]
    if any(models):
        rows = aggregate_cluster_stats(points, models, features).collect()
        for model_no, cluster_no, count, *sums, cost in rows:
            if cluster_no is not None:
                stats_by_model[model_no][cluster_no] = ClusterStats(
                    count, tuple(map(float, sums)), cost
                )
    return stats_by_model


def with_double_features(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add the features as double columns and return the DataFrame and the new column names.

    Each feature is cast once and reused for all centers. Nulls are replaced with NaN to avoid
    null checks in every distance calculation.
    """
    feature_cols = [f"axis_{index}" for index in range(len(features))]
    cast_exprs = (
        f"coalesce(double(`{f}`), double('nan')) AS {alias}"
        for f, alias in zip(features, feature_cols)
    )
    return df.selectExpr("*", *cast_exprs), feature_cols


def constant(value: float) -> str:
    """Format a double as a SQL constant without loss of precision."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def squared_distance_sql(feature_cols: Sequence[str], center: Sequence[str]) -> str:
    """Build SQL for the squared Euclidean distance between two points given as SQL expressions."""
    return " + ".join(
        f"({x} - {c}) * ({x} - {c})" for x, c in zip(feature_cols, center, strict=True)
    )


def distances_sql(feature_cols: Sequence[str], centers: Iterable[Sequence[str]]) -> str:
    """Build SQL for the array of squared distances from a point to ``centers``."""
    return _array_sql(
        "DOUBLE", (squared_distance_sql(feature_cols, center) for center in centers)
    )


def _with_centers(
    df: DataFrame, models: Sequence[Model], feature_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a ``centers`` struct of coordinates and return the DataFrame and per-model distance SQL.

    Plain literals would be inlined in the generated code, forcing a recompile whenever the centers
    change. The output of a single-row generator is treated as data, so every batch and iteration
    reuses the same JIT-compiled code. Distance expressions are unrolled for models with up to
    ``MAX_UNROLLED_CENTERS`` centers; larger models loop over an array instead.
    """
    coordinates = []

    def register_coordinate(value: float) -> str:
        coordinates.append(constant(value))
        return f"centers.col{len(coordinates)}"

    def build_distances_expr(model: Model) -> str:
        if len(model) <= MAX_UNROLLED_CENTERS:
            return distances_sql(
                feature_cols,
                ([register_coordinate(x) for x in cluster.center] for cluster in model),
            )
        points = (
            _array_sql("DOUBLE", map(constant, cluster.center)) for cluster in model
        )
        distance_expr = squared_distance_sql(
            feature_cols, [f"center[{index}]" for index in range(len(feature_cols))]
        )
        return f"transform({_array_sql('ARRAY<DOUBLE>', points)}, center -> {distance_expr})"

    distance_exprs = list(map(build_distances_expr, models))
    centers_expr = f"explode(array(struct({', '.join(coordinates)}))) AS centers"
    return df.selectExpr("*", centers_expr), distance_exprs


def _cluster_numbers_sql(model: Model) -> str:
    return _array_sql("INT", (str(cluster.number) for cluster in model))


def _array_sql(element_type: str, elements: Iterable[str]) -> str:
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def _all_finite_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
