"""Streaming jobs that train online home-market, per-market and customer models on typed lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tillstream.clustering.assign import has_features, with_prediction
from tillstream.clustering.model import OnlineSettings
from tillstream.clustering.online import ModelHistory, OnlineKMeans
from tillstream.clustering.per_group import group_models_schema, update_group_models
from tillstream.operators.routing import filter_home_market
from tillstream.runtime import cached, with_batch_number
from tillstream.schemas import DOUBLE, HOME_COUNTRY, INT, LONG, TEXT, build_schema
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.paths import columns_absent_from_files
from tillstream.streaming.feeds import Feed

_CUSTOMER_FEATURES = ("mean_quantity", "mean_price")
CUSTOMER_SEGMENTS = build_schema(
    customer_id=TEXT,
    line_count=LONG,
    **dict.fromkeys(_CUSTOMER_FEATURES, DOUBLE),
    last_batch_no=LONG,
    segment=INT,
)


def train_home_model(
    feed: Feed,
    path: str,
    state: str,
    settings: OnlineSettings = OnlineSettings(),
    home_country: str = HOME_COUNTRY,
) -> ModelHistory:
    """Update one model with each batch's home-market lines, saving every version under ``path``.

    A batch that is missing a feature column is reported and skipped. If the feed's rows have a
    ``source_file``, columns that exist only in the declared schema also count as missing.
    """
    history = ModelHistory(feed.rows.sparkSession, path)
    kmeans = OnlineKMeans(history, settings)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        get_missing_columns = partial(columns_absent_from_files, batch_df)
        kmeans.learn(
            filter_home_market(batch_df, home_country), batch_no, get_missing_columns
        )

    feed.run(process_batch, state, path)
    return history


def train_market_models(
    feed: Feed,
    path: str,
    state: str,
    settings: OnlineSettings = OnlineSettings(),
    group_col: str = "country",
) -> FolderTable:
    """Update one model per market on each batch, saving them all as a new table version."""
    models = FolderTable(feed.rows.sparkSession, path, group_models_schema(group_col))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not models.holds(batch_no):
            models.replace(
                update_group_models(batch_df, models.read(), group_col, settings),
                batch_no,
            )

    feed.run(process_batch, state, path)
    return models


def segment_customers_online(
    feed: Feed,
    path: str,
    state: str,
    settings: OnlineSettings = OnlineSettings(),
    home_country: str = HOME_COUNTRY,
) -> KeyedTable:
    """Cluster home-market customers by their running mean quantity and price.

    Each customer in a batch is one data point. A batch updates the model and then reassigns only
    those customers. Lines are partially aggregated per customer before the shuffle, so large
    accounts do not cause skew. The running totals are kept in Spark's state store.
    """
    spark = feed.rows.sparkSession
    table = KeyedTable(spark, path, CUSTOMER_SEGMENTS, ["customer_id"])
    settings = replace(settings, features=_CUSTOMER_FEATURES)
    kmeans = OnlineKMeans(ModelHistory(spark, f"{state}/models"), settings)

    def aggregate_by_customer(lines_df: DataFrame) -> DataFrame:
        return (
            filter_home_market(lines_df, home_country)
            .filter(has_features() & isnotnull("customer_id"))
            .groupBy("customer_id")
            .agg(
                expr("count(*) AS line_count"),
                expr("sum(quantity) / count(*) AS mean_quantity"),
                expr("sum(double(unit_price)) / count(*) AS mean_price"),
            )
        )

    def process_batch(updates_df: DataFrame, batch_no: int) -> None:
        with cached(
            with_batch_number(updates_df, "last_batch_no", batch_no)
        ) as customers_df:
            model = kmeans.learn(customers_df, batch_no)
            predictions_df = with_prediction(customers_df, model, _CUSTOMER_FEATURES)
            table.upsert(
                predictions_df.withColumnRenamed("prediction", "segment"), batch_no
            )

    feed.run(process_batch, state, path, through=aggregate_by_customer)
    return table
