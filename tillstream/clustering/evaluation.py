"""Evaluate models and stored labels, and reconstruct a model from labelled data."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, when

from tillstream.clustering.assign import (
    COPIES,
    constant,
    count_points,
    squared_distance_sql,
    tally,
    aggregate_cluster_stats,
    with_double_features,
    with_nearest_cluster_per_model,
    with_prediction,
)
from tillstream.clustering.model import (
    Cluster,
    Model,
    OnlineSettings,
    Point,
    decayed_step,
    total_cost,
    total_points,
)
from tillstream.clustering.saved import MAX_CENTERS, center_index
from tillstream.operators.numbering import with_row_index
from tillstream.runtime import collect_bounded, run_concurrently, create_local_df
from tillstream.schemas import DOUBLE, FEATURES, INT, LONG, TEXT, build_schema
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.paths import (
    SharedPath,
    materialize,
    run_folder,
    write_partitions,
)

SWEEP_ROWS_PER_WRITE = 10_000

_SWEEP_SCHEMA = build_schema(
    decay=DOUBLE,
    batch_no=LONG,
    points=LONG,
    cost_before=DOUBLE,
    cost_after=DOUBLE,
    total_weight=DOUBLE,
)
_CENTERS_SCHEMA = build_schema(
    cluster_no=INT, center_quantity=DOUBLE, center_price=DOUBLE, weight=DOUBLE
)


@dataclass(frozen=True)
class ClusterMoments:
    """Point count, mean and variance (mean squared distance to the mean) of a stored cluster."""

    points: int
    mean: Point
    variance: float


def filter_labelled(home: DataFrame) -> DataFrame:
    """Return the rows where the prediction and both features are non-null."""
    return home.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("prediction", *FEATURES))
    )


def compute_cluster_moments(home: DataFrame) -> dict[int, ClusterMoments]:
    """Compute the `ClusterMoments` of each stored cluster.

    A cluster of identical points has exactly that point as its mean and a variance of 0.
    """
    variance_exprs = (
        f"if(min({name}) = max({name}), 0D, var_pop({name}))" for name in FEATURES
    )
    moments_df = (
        filter_labelled(home)
        .groupBy("prediction")
        .agg(F.count("*"), expr(" + ".join(variance_exprs)), *map(F.sum, FEATURES))
    )
    return {
        label: ClusterMoments(
            count, tuple(float(Fraction(total) / count) for total in sums), variance
        )
        for label, count, variance, *sums in collect_bounded(
            moments_df, MAX_CENTERS, "clusters"
        )
    }


def center_stats(lines_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return the point count, feature sums and squared error for each cluster of each model."""
    stats_df = aggregate_cluster_stats(count_points(lines_df), list(models.values()))
    return (
        center_index(lines_df.sparkSession, models)
        .join(broadcast(stats_df), ["model_no", "cluster_no"], "left")
        .selectExpr(
            "model_name",
            "cluster_no",
            "zeroifnull(points) AS points",
            "zeroifnull(sum_quantity) AS sum_quantity",
            "zeroifnull(sum_unit_price) AS sum_price",
            "zeroifnull(cost) AS cost",
        )
    )


def sweep_decays(
    lines_df: DataFrame,
    training_filter: Column,
    decays: Sequence[float],
    settings: OnlineSettings = OnlineSettings(),
) -> DataFrame:
    """Replay the batches with each decay factor and report the cost before and after each update.

    Compare decay factors on ``cost_before``, which is measured on unseen data. Only rows matching
    ``training_filter`` are used as points, but every ``batch_no`` triggers an update. The input is
    scanned once and its distinct points are partitioned by batch, so each pass reads one batch
    and is shared by all decay factors. Results are written incrementally to support any number
    of batches.
    """
    spark = lines_df.sparkSession
    features = settings.features
    masked_df = lines_df.select(
        "batch_no", *(when(training_filter, col(f)).alias(f) for f in features)
    )
    counts_df = masked_df.groupBy("batch_no", *features).agg(F.count("*").alias(COPIES))
    work_dir = SharedPath(spark, run_folder(spark, "decay-sweep"))
    partitions = write_partitions(counts_df, col("batch_no"), work_dir / "points")

    def score_batches(
        models: list[Model], batch_partitions: list[tuple[int, str]]
    ) -> list:
        paths = (str(work_dir / "points" / name) for _, name in batch_partitions)
        batch_dfs = (
            spark.read.schema(counts_df.schema).parquet(path) for path in paths
        )
        return run_concurrently(
            spark, *(partial(tally, df, models, features) for df in batch_dfs)
        )

    def generate_cost_rows() -> Iterator[tuple]:
        models = [settings.seeded_model()] * len(decays)
        next_stats = score_batches(models, partitions[:1])
        for index, (batch_no, _) in enumerate(partitions):
            [stats_before] = next_stats
            models = list(map(decayed_step, models, stats_before, decays))
            stats_after, *next_stats = score_batches(
                models, partitions[index : index + 2]
            )
            for decay, model, old, new in zip(
                decays, models, stats_before, stats_after
            ):
                weight = sum(cluster.weight for cluster in model)
                yield decay, batch_no, total_points(old), total_cost(old), total_cost(
                    new
                ), weight

    results_table = FolderTable(spark, str(work_dir / "costs"), _SWEEP_SCHEMA)
    for chunk_no, rows in enumerate(
        batched(generate_cost_rows(), SWEEP_ROWS_PER_WRITE)
    ):
        results_table.append(
            create_local_df(spark, rows, _SWEEP_SCHEMA).coalesce(1), chunk_no
        )
    return results_table.read()


def compute_silhouette_scores(home: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per stored cluster and overall, using squared distance.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so the result is exact without computing pairwise distances.
    """
    moments_by_label = compute_cluster_moments(home)
    points_df, feature_cols = with_double_features(filter_labelled(home), FEATURES)
    intra_exprs = ["double(NULL)"]
    inter_exprs = ["double(NULL)"]
    for label, moments in moments_by_label.items():
        center_distance = squared_distance_sql(
            feature_cols, [constant(x) for x in moments.mean]
        )
        mean_distance = f"({center_distance} + {constant(moments.variance)})"
        inter_exprs.append(f"if(prediction = {label}, NULL, {mean_distance})")
        if moments.points > 1:
            leave_one_out_factor = constant(moments.points / (moments.points - 1))
            intra_exprs.append(
                f"if(prediction = {label}, {mean_distance} * {leave_one_out_factor}, NULL)"
            )
    return (
        points_df.selectExpr(
            "prediction",
            f"coalesce({', '.join(intra_exprs)}) AS within",
            f"array_min(array({', '.join(inter_exprs)})) AS beyond",
        )
        .selectExpr(
            "prediction",
            "try_divide(beyond - within, greatest(within, beyond)) AS score",
        )
        .groupBy("prediction")
        .agg(expr("count(*) AS points"), expr("zeroifnull(sum(score)) AS score"))
        .selectExpr(
            "prediction",
            "points",
            "score / points AS silhouette",
            "sum(score) OVER () / sum(points) OVER () AS overall_silhouette",
        )
    )


def agreement_with_labels(home: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute the purity and adjusted Rand index of each model against the stored labels.

    Pair counts come from the contingency table of predicted and stored labels, as exact decimals.
    """
    points_df = count_points(filter_labelled(home), "prediction")
    contingency_df = (
        with_nearest_cluster_per_model(points_df, list(models.values()))
        .groupBy("model_no", "cluster_no", "prediction")
        .agg(F.sum(COPIES).alias("lines"))
        .repartition("model_no")
    )
    cluster_window = Window.partitionBy("model_no", "cluster_no")
    label_window = Window.partitionBy("model_no", "prediction")
    marginals_df = contingency_df.withColumns(
        {
            "cluster_lines": F.sum("lines").over(cluster_window),
            "label_lines": F.sum("lines").over(label_window),
            "place": row_number().over(cluster_window.orderBy(desc("lines"))),
        }
    )

    def count_ordered_pairs(group_size_col: str) -> Column:
        return expr(f"sum(CAST(lines AS DECIMAL(19, 0)) * ({group_size_col} - 1))")

    pair_counts_df = marginals_df.groupBy("model_no").agg(
        F.sum("lines").alias("n"),
        expr("sum(if(place = 1, lines, 0)) AS in_majority"),
        count_ordered_pairs("lines").alias("in_both"),
        (count_ordered_pairs("label_lines") - count_ordered_pairs("lines")).alias(
            "stored_only"
        ),
        (count_ordered_pairs("cluster_lines") - count_ordered_pairs("lines")).alias(
            "model_only"
        ),
    )
    in_neither = expr(
        "CAST(n AS DECIMAL(19, 0)) * (n - 1) - in_both - stored_only - model_only"
    )
    adjusted_rand_sql = """try_divide(
        2 * (double(in_both) * in_neither - double(stored_only) * model_only),
        double(in_both + stored_only) * (stored_only + in_neither)
            + double(in_both + model_only) * (model_only + in_neither))"""
    model_names_df = create_local_df(
        home.sparkSession,
        enumerate(models),
        build_schema(model_no=INT, model_name=TEXT),
    )
    return (
        model_names_df.join(broadcast(pair_counts_df), "model_no", "left")
        .withColumn("in_neither", in_neither)
        .selectExpr(
            "model_name",
            "zeroifnull(n) AS line_count",
            "in_majority / n AS purity",
            f"if(n IS NULL, NULL, coalesce({adjusted_rand_sql}, 1D)) AS adjusted_rand",
        )
    )


def model_from_labels(home: DataFrame, decay: float = OnlineSettings.decay) -> Model:
    """Reconstruct a model from the stored labels, using decay-weighted cluster means.

    A batch's age is the number of later batches. The input is scanned once and aggregated to one
    row per batch and cluster. Means are weighted relative to each cluster's latest batch, so they
    stay defined even if the cluster's weight underflows.
    """
    has_features_sql = "quantity IS NOT NULL AND unit_price IS NOT NULL"
    label = expr(f"if({has_features_sql}, prediction, NULL) AS cluster_no")
    agg_exprs = F.count("*").alias("lines"), *(
        F.sum(name).alias(name) for name in FEATURES
    )
    batch_sums_df = materialize(
        home.groupBy("batch_no", label).agg(*agg_exprs), "batch-sums"
    )
    ages_df = with_row_index(
        batch_sums_df.selectExpr("~batch_no AS recency").distinct(), "recency", "age"
    )
    with_age_df = batch_sums_df.join(ages_df, expr("recency = ~batch_no")).filter(
        "cluster_no IS NOT NULL"
    )

    def sum_with_decay(column: str) -> Column:
        return F.sum(col(column) * F.pow(decay, col("age") - col("rest")))

    centers_df = (
        with_age_df.join(
            with_age_df.groupBy("cluster_no").agg(F.min("age").alias("rest")),
            "cluster_no",
        )
        .groupBy("cluster_no")
        .agg(
            F.sum(col("lines") * F.pow(decay, "age")),
            *(sum_with_decay(name) / sum_with_decay("lines") for name in FEATURES),
        )
    )
    rows = sorted(collect_bounded(centers_df, MAX_CENTERS, "clusters"))
    return tuple(
        Cluster(cluster_no, tuple(center), weight)
        for cluster_no, weight, *center in rows
    )


def label_recall(home: DataFrame, model: Model) -> DataFrame:
    """Return each centre with its stored row count and the model's recall for that label."""
    labelled_df = filter_labelled(home).withColumnRenamed("prediction", "cluster_no")
    recall_df = (
        with_prediction(labelled_df, model)
        .groupBy("cluster_no")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(prediction = cluster_no) / count(*) AS recall"),
        )
    )
    rows = [(cluster.number, *cluster.center, cluster.weight) for cluster in model]
    centers_df = create_local_df(home.sparkSession, rows, _CENTERS_SCHEMA)
    return recall_df.join(broadcast(centers_df), "cluster_no").select(
        "cluster_no",
        "line_count",
        "center_quantity",
        "center_price",
        "weight",
        "recall",
    )
