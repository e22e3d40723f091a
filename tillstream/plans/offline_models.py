"""Batch fitting, rebuilding and evaluation of models on all stored home-market lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.clustering import evaluation
from tillstream.clustering.model import total_points
from tillstream.clustering.offline import fit_k_values, refit
from tillstream.clustering.saved import (
    CURRENT_MODEL_NAME,
    load_model,
    load_models,
    save_models,
)
from tillstream.jobs.segments import fit_scaled_lines, segment_customers
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, INT, LONG, build_schema
from tillstream.sources.paths import run_folder
from tillstream.sources.shop_data import read_table

CANDIDATE_K_VALUES = range(2, 11)

_CLUSTER_COSTS_SCHEMA = build_schema(
    cluster_no=INT,
    center_quantity=DOUBLE,
    center_price=DOUBLE,
    points=LONG,
    cost=DOUBLE,
)
_REFITTED_MODEL_SCHEMA = build_schema(_CLUSTER_COSTS_SCHEMA, rounds=INT)
_FITS_BY_K_SCHEMA = build_schema(
    build_schema(k=INT), _CLUSTER_COSTS_SCHEMA, total_points=LONG
)


def kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model on all stored lines, ignoring batch boundaries, and save it."""
    initial_model = load_model(read_table(spark, data_dir, "saved_models"))
    fit = refit(read_table(spark, data_dir, "home_lines"), initial_model)
    save_models(
        spark, {CURRENT_MODEL_NAME: fit.model}, run_folder(spark, "refitted-model")
    )
    rows = [
        (cluster.number, *cluster.center, stats.points, stats.cost, fit.rounds)
        for cluster, stats in fit.clusters()
    ]
    return create_local_df(spark, rows, _REFITTED_MODEL_SCHEMA)


def kmeans_scaled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored lines on standardised features and return centres in original units."""
    home_df = read_table(spark, data_dir, "home_lines")
    fit, scaler = fit_scaled_lines(home_df, run_folder(spark, "scaled-model"))
    rows = [
        (
            cluster.number,
            *scaler.unscale(cluster.center),
            stats.points,
            stats.cost,
            fit.rounds,
        )
        for cluster, stats in fit.clusters()
    ]
    return create_local_df(spark, rows if fit.tallies else [], _REFITTED_MODEL_SCHEMA)


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model for each k from 2 to 10, and return their costs for comparison."""
    fits = fit_k_values(read_table(spark, data_dir, "home_lines"), CANDIDATE_K_VALUES)
    models = {f"k{k}": fit.model for k, fit in fits.items()}
    save_models(spark, models, run_folder(spark, "models-by-size"))
    rows = [
        (
            k,
            cluster.number,
            *cluster.center,
            stats.points,
            stats.cost,
            total_points(fit.tallies),
        )
        for k, fit in fits.items()
        for cluster, stats in fit.clusters()
    ]
    return create_local_df(spark, rows, _FITS_BY_K_SCHEMA)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster home-market customers into five recency, frequency and monetary (RFM) segments."""
    home_df = read_table(spark, data_dir, "home_lines")
    return segment_customers(home_df, run_folder(spark, "customer-segments")).read()


def model_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and save a model from the stored labels, and return its recall per label."""
    home_df = read_table(spark, data_dir, "home_lines")
    model = evaluation.model_from_labels(home_df)
    save_models(spark, {"rebuilt": model}, run_folder(spark, "rebuilt-model"))
    return evaluation.label_recall(home_df, model)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation of the stored clusters using each labelled line's silhouette score."""
    return evaluation.compute_silhouette_scores(
        read_table(spark, data_dir, "home_lines")
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each saved model's cluster assignments and the stored labels."""
    models = load_models(read_table(spark, data_dir, "saved_models"))
    return evaluation.agreement_with_labels(
        read_table(spark, data_dir, "home_lines"), models
    )
