"""Append-only streaming queries: routing by market, archiving and model scoring."""

from pyspark.sql import DataFrame

from tillstream.clustering.assign import with_prediction
from tillstream.clustering.model import Model
from tillstream.operators.parsing import (
    decode_envelopes,
    deduplicate_stream,
    parse_messages,
)
from tillstream.operators.routing import (
    drop_null_descriptions,
    filter_home_market,
    route,
)
from tillstream.runtime import create_local_df
from tillstream.schemas import (
    DOUBLE,
    HOME_COUNTRY,
    INT,
    MESSAGE_KEY_SCHEMA,
    SALE_SCHEMA,
    build_schema,
)
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.paths import SharedPath
from tillstream.streaming.feeds import Feed, LiveFeed

ROUTES = ("home", "other", "rejects")
SCORED_LINES = build_schema(
    MESSAGE_KEY_SCHEMA, SALE_SCHEMA, prediction=INT, squared_distance=DOUBLE
)


def route_to_tables(
    feed: Feed,
    path: str,
    checkpoint_path: str,
    column: str = "country",
    home: str = HOME_COUNTRY,
) -> dict[str, FolderTable]:
    """Append each batch's distinct rows to one table per route under ``path``, in a single pass.

    Rows are routed by whether ``column`` equals ``home``, has another value, or is null.
    The feed determines the batch interval.
    """
    spark = feed.rows.sparkSession
    schema = feed.rows.schema
    tables = {name: FolderTable(spark, f"{path}/{name}", schema) for name in ROUTES}
    route_col = route(home, column)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = batch_df.distinct().withColumn("route", route_col)
        FolderTable.write_split(routed_df, "route", tables, batch_id)

    feed.run(write_batch, checkpoint_path, path)
    return tables


def archive_deliveries(feed: LiveFeed, path: str, checkpoint_path: str) -> DataFrame:
    """Append every delivery to a Parquet archive as decoded text, and return the archive.

    Spark's file sink logs the files of each batch, so readers see every delivery exactly once.
    """
    spark = feed.rows.sparkSession
    decoded_df = decode_envelopes(feed.rows)
    feed.run_writer(
        decoded_df.writeStream.format("parquet").option("path", path),
        checkpoint_path,
        path,
    )
    if not SharedPath(spark, path).names():
        return create_local_df(spark, [], decoded_df.schema)
    return spark.read.schema(decoded_df.schema).parquet(path)


def score_home_lines(
    feed: Feed,
    model: Model,
    path: str,
    checkpoint_path: str,
    home_country: str = HOME_COUNTRY,
) -> FolderTable:
    """Score deduplicated home-market lines and append them to a table.

    The model is fixed, so results do not depend on batch boundaries.
    """
    table = FolderTable(feed.rows.sparkSession, path, SCORED_LINES)

    def score_lines(deliveries_df: DataFrame) -> DataFrame:
        lines_df = drop_null_descriptions(
            parse_messages(deduplicate_stream(deliveries_df))
        )
        return with_prediction(filter_home_market(lines_df, home_country), model)

    feed.run(table.append_changes, checkpoint_path, path, through=score_lines)
    return table
