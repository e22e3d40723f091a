"""Online k-means with one independent model per group, such as a country.

The number of groups is unbounded, so models are stored as table rows and updated with column
expressions. A group's points are never shuffled to a single task because the data is skewed: one
market accounts for most rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when
from pyspark.sql.types import ArrayType, StructType

from tillstream.clustering.assign import (
    NEAREST_INDEX_SQL,
    constant,
    distances_sql,
    has_features,
    with_double_features,
)
from tillstream.clustering.model import (
    DYING_CLUSTER_RATIO,
    SPLIT_PERTURBATION,
    OnlineSettings,
)
from tillstream.operators.joins import join_lookup
from tillstream.schemas import DOUBLE, INT, LONG, TEXT, build_schema

_CLUSTERS_TYPE = ArrayType(
    build_schema(center=ArrayType(DOUBLE), weight=DOUBLE, points=LONG)
)

_UPDATE_CLUSTERS_SQL = """
    zip_with(clusters, tallies, (old, added) -> if(
        added.points > 0,
        struct(
            zip_with(old.center, added.sums, (x, s) ->
                (x * (old.weight * {decay}) + s) / (old.weight * {decay} + added.points)) AS center,
            old.weight * {decay} + added.points AS weight,
            old.points + added.points AS points),
        struct(old.center AS center, old.weight * {decay} AS weight, old.points AS points)))
"""
_RESEED_DYING_CLUSTER_SQL = f"""
    transform(clusters, (old, number) -> if(
        number IN (heaviest, lightest)
            AND clusters[lightest].weight < {constant(DYING_CLUSTER_RATIO)} * clusters[heaviest].weight,
        struct(
            transform(clusters[heaviest].center, x ->
                x + if(number = heaviest, 1, -1) * {constant(SPLIT_PERTURBATION)} * greatest(abs(x), 1D)
            ) AS center,
            (clusters[heaviest].weight + clusters[lightest].weight) / 2 AS weight,
            old.points AS points),
        old))
"""


def group_models_schema(group_col: str) -> StructType:
    """Return the schema for one row per model: group key, update count and ordered clusters."""
    return build_schema(**{group_col: TEXT}, steps_taken=INT, clusters=_CLUSTERS_TYPE)


def update_group_models(
    lines_df: DataFrame,
    models_df: DataFrame,
    group_col: str,
    settings: OnlineSettings = OnlineSettings(),
) -> DataFrame:
    """Update every group's model with one batch, using the same rule as `decayed_step`.

    A model is initialised from the seed when its group first appears. It is then updated in every
    batch, even if it receives no points. Rows with a null group key are ignored.
    """
    initial_sql = _initial_clusters_sql(settings)
    stats_df = _aggregate_group_stats(
        lines_df.filter(isnotnull(group_col)),
        models_df,
        group_col,
        settings,
        initial_sql,
    )
    return (
        models_df.join(stats_df, group_col, "full")
        .selectExpr(
            f"`{group_col}`",
            "coalesce(steps_taken, 0) + 1 AS steps_taken",
            f"coalesce(clusters, {initial_sql}) AS clusters",
            "coalesce(tallies, array()) AS tallies",
        )
        .withColumn(
            "clusters",
            expr(_UPDATE_CLUSTERS_SQL.format(decay=constant(settings.decay))),
        )
        .withColumns(
            {
                "heaviest": _cluster_index_by_weight("array_max"),
                "lightest": _cluster_index_by_weight("array_min"),
            }
        )
        .selectExpr(
            f"`{group_col}`", "steps_taken", f"{_RESEED_DYING_CLUSTER_SQL} AS clusters"
        )
    )


def explode_clusters(models_df: DataFrame) -> DataFrame:
    """Explode the models into one row per group and ``cluster_no``."""
    exploded_df = models_df.selectExpr(
        "*", "posexplode(clusters) AS (cluster_no, cluster)"
    )
    return exploded_df.selectExpr("*", "cluster.*").drop("clusters", "cluster")


def _aggregate_group_stats(
    lines_df: DataFrame,
    models_df: DataFrame,
    group_col: str,
    settings: OnlineSettings,
    initial_sql: str,
) -> DataFrame:
    """Aggregate the point count and feature sums per cluster for each group in the batch."""
    points_df, feature_cols = with_double_features(lines_df, settings.features)
    cluster_numbers = range(settings.k)
    centers_df = models_df.selectExpr(f"`{group_col}`", "clusters.center AS centers")
    center_exprs = [
        [f"centers[{n}][{i}]" for i in range(len(feature_cols))]
        for n in cluster_numbers
    ]
    distances = when(
        has_features(feature_cols), expr(distances_sql(feature_cols, center_exprs))
    )

    def build_stats_sql(cluster_no: int) -> str:
        sums = ", ".join(
            f"sum(if(cluster_no = {cluster_no}, {name}, 0D))" for name in feature_cols
        )
        return f"struct(count_if(cluster_no = {cluster_no}) AS points, array({sums}) AS sums)"

    return (
        join_lookup(points_df.select(group_col, *feature_cols), centers_df, group_col)
        .withColumn("centers", expr(f"coalesce(centers, {initial_sql}.center)"))
        .withColumn("distances", distances)
        .withColumn("cluster_no", expr(NEAREST_INDEX_SQL))
        .groupBy(group_col)
        .agg(
            expr(
                f"array({', '.join(map(build_stats_sql, cluster_numbers))}) AS tallies"
            )
        )
    )


def _initial_clusters_sql(settings: OnlineSettings) -> str:
    cluster_exprs = (
        f"struct(array({', '.join(map(constant, cluster.center))}) AS center,"
        f" {constant(cluster.weight)} AS weight, 0L AS points)"
        for cluster in settings.seeded_model()
    )
    return f"array({', '.join(cluster_exprs)})"


def _cluster_index_by_weight(array_func: str) -> Column:
    return expr(
        f"int(array_position(clusters.weight, {array_func}(clusters.weight))) - 1"
    )
