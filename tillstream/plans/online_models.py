"""Online k-means over the pending batches, plus single-step updates and scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from tillstream.clustering.assign import feature_vector, with_prediction
from tillstream.clustering.evaluation import center_stats, sweep_decays
from tillstream.clustering.per_group import explode_clusters
from tillstream.clustering.saved import (
    load_model,
    load_models,
    save_models,
    update_models,
)
from tillstream.operators.routing import filter_home_market
from tillstream.plans.streams import new_output_and_state_paths
from tillstream.runtime import create_local_df, tuned_session
from tillstream.schemas import (
    DOUBLE,
    FEATURES,
    HOME_COUNTRY,
    INT,
    KEY,
    LONG,
    TEXT,
    build_schema,
)
from tillstream.sources.paths import run_folder, with_source_file
from tillstream.sources.shop_data import read_table
from tillstream.streaming import learning
from tillstream.streaming.feeds import ReplayFeed

DECAY_FACTORS = (0.5, 0.7, 0.9, 1.0)

_CENTER_AND_WEIGHT = [
    "center[0] AS center_quantity",
    "center[1] AS center_price",
    "weight",
]
_UPDATED_MODELS_SCHEMA = build_schema(
    model_name=TEXT,
    cluster_no=INT,
    points=LONG,
    center_quantity=DOUBLE,
    center_price=DOUBLE,
    weight=DOUBLE,
    was_split=BooleanType(),
)


def streaming_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one online model on the batches of home-market lines and return every version."""
    feed = _pending_feed(spark, data_dir, "source_file")
    history = learning.train_home_model(
        feed, *new_output_and_state_paths(spark, "online-model")
    )
    return history.read().selectExpr(
        "batch_no", "cluster_no", "points", *_CENTER_AND_WEIGHT
    )


def streaming_kmeans_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one online model per country on the pending batches and return the final models."""
    feed = _pending_feed(spark, data_dir)
    models = learning.train_market_models(
        feed, *new_output_and_state_paths(spark, "market-models")
    )
    return explode_clusters(models.read()).selectExpr(
        "country", "cluster_no", "steps_taken", "points", *_CENTER_AND_WEIGHT
    )


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment home-market customers online by their running mean quantity and price."""
    feed = _pending_feed(tuned_session(spark), data_dir, "customer_id")
    table = learning.segment_customers_online(
        feed, *new_output_and_state_paths(spark, "online-segments")
    )
    return table.opened_in(spark).read()


def kmeans_decay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decay factors by each model's cost on the next batch, before training on it."""
    pending_df = read_table(spark, data_dir, "pending_lines")
    costs_df = sweep_decays(pending_df, col("country") == HOME_COUNTRY, DECAY_FACTORS)
    return costs_df.withColumn("decay", col("decay").cast("decimal(2,1)"))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, feature sums and cost of pending home-market lines per saved centre."""
    models = load_models(read_table(spark, data_dir, "saved_models"))
    return center_stats(
        filter_home_market(read_table(spark, data_dir, "pending_lines")), models
    )


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each saved model once with the pending home-market lines and save the new version."""
    home_df = filter_home_market(read_table(spark, data_dir, "pending_lines"))
    models = update_models(
        home_df, load_models(read_table(spark, data_dir, "saved_models"))
    )
    save_models(spark, models, run_folder(spark, "updated-models"))
    rows = [
        (
            name,
            cluster.number,
            cluster.points,
            *cluster.center,
            cluster.weight,
            cluster.was_split,
        )
        for name, model in models.items()
        for cluster in model
    ]
    return create_local_df(spark, rows, _UPDATED_MODELS_SCHEMA)


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending home-market lines with their features and the current model's predictions."""
    home_df = filter_home_market(read_table(spark, data_dir, "pending_lines"))
    model = load_model(read_table(spark, data_dir, "saved_models"))
    return with_prediction(home_df, model).select(
        *KEY,
        "batch_no",
        feature_vector().alias("features"),
        "prediction",
        "squared_distance"
    )


def _pending_feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplayFeed:
    pending_df = with_source_file(read_table(spark, data_dir, "pending_lines"))
    return ReplayFeed.by_batch_no(
        pending_df.select("batch_no", "country", *FEATURES, *columns)
    )
