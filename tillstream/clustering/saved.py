"""Persistence for named models over quantity and price, stored as one table row per centre."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.clustering.assign import count_points, tally
from tillstream.clustering.model import Cluster, Model, OnlineSettings, decayed_step
from tillstream.clustering.online import ModelHistory
from tillstream.runtime import collect_bounded, create_local_df
from tillstream.schemas import INT, SAVED_MODELS_SCHEMA, TEXT, build_schema
from tillstream.sources.folder_table import FolderTable, VersionedFolder

CURRENT_MODEL_NAME = "current"
MAX_CENTERS = 10_000


def load_models(models_df: DataFrame) -> dict[str, Model]:
    """Load all models from the table, sorted by name."""
    rows = sorted(
        collect_bounded(
            models_df.select(*SAVED_MODELS_SCHEMA.names), MAX_CENTERS, "saved centres"
        )
    )
    return {
        name: tuple(
            Cluster(row.cluster_no, (row.center_quantity, row.center_price), row.weight)
            for row in center_rows
        )
        for name, center_rows in groupby(rows, key=lambda row: row.model_name)
    }


def load_model(models_df: DataFrame, name: str = CURRENT_MODEL_NAME) -> Model:
    """Load a model by name, returning an empty model if it doesn't exist."""
    return load_models(models_df.filter(col("model_name") == name)).get(name, ())


def model_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the versioned table of saved models at ``path``."""
    return FolderTable(spark, path, SAVED_MODELS_SCHEMA)


def read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the models at ``path``, either a table written by `save_models` or plain Parquet.

    If ``path`` holds a stream's `ModelHistory`, return its latest version as the current model.
    """
    if latest := ModelHistory(spark, path).latest():
        _, model = latest
        return _models_to_df(spark, {CURRENT_MODEL_NAME: model})
    if VersionedFolder(spark, path).exist():
        return model_table(spark, path).read()
    return spark.read.schema(SAVED_MODELS_SCHEMA).parquet(path)


def save_models(spark: SparkSession, models: Mapping[str, Model], path: str) -> None:
    """Write ``models`` as the next version of the table at ``path``."""
    model_table(spark, path).replace(_models_to_df(spark, models).coalesce(1))


def center_index(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Build a lookup from the statistics' ``model_no`` to ``model_name``, one row per centre."""
    rows = [
        (model_no, name, cluster.number)
        for model_no, (name, model) in enumerate(models.items())
        for cluster in model
    ]
    return create_local_df(
        spark, rows, build_schema(model_no=INT, model_name=TEXT, cluster_no=INT)
    )


def update_models(
    lines_df: DataFrame,
    models: Mapping[str, Model],
    decay: float = OnlineSettings.decay,
) -> dict[str, Model]:
    """Apply one decayed update to every model, treating ``lines_df`` as a single batch."""
    stats_per_model = tally(count_points(lines_df), list(models.values()))
    return {
        name: decayed_step(model, cluster_stats, decay)
        for (name, model), cluster_stats in zip(models.items(), stats_per_model)
    }


def _models_to_df(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    rows = [
        (name, cluster.number, *cluster.center, cluster.weight)
        for name, model in models.items()
        for cluster in model
    ]
    return create_local_df(spark, rows, SAVED_MODELS_SCHEMA)
