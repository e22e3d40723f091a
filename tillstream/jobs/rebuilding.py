"""Rebuild the serving tables from the topic backlog or from a workbook."""

from functools import partial

from pyspark.sql import DataFrame

from tillstream.clustering.assign import tally
from tillstream.clustering.model import decayed_step
from tillstream.clustering.saved import CURRENT_MODEL_NAME, save_models
from tillstream.operators.encoding import (
    index_from_place,
    place_in_turn,
    record_payloads,
)
from tillstream.operators.parsing import distinct_messages
from tillstream.operators.routing import filter_home_market
from tillstream.runtime import run_concurrently, shuffle_partitions
from tillstream.schemas import KEY
from tillstream.sources.folder_table import VersionedFolder
from tillstream.sources.paths import run_folder
from tillstream.sources.sales_files import export_workbook, read_export
from tillstream.sources.serving import ServingTables
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.streaming.processor import (
    ProcessorSettings,
    routed_lines,
    split_for_serving,
)


def rebuild_from_backlog(
    topic: Topic,
    tables: ServingTables,
    model_path: str,
    settings: ProcessorSettings = ProcessorSettings(),
) -> None:
    """Reprocess the entire topic as batch 0 with a new model and overwrite the serving tables."""
    _rebuild(distinct_messages(topic.read()), tables, model_path, settings)


def load_workbook(
    workbook: DataFrame,
    tables: ServingTables,
    path: str,
    settings: ProcessorSettings = ProcessorSettings(),
) -> DataFrame:
    """Load a workbook into the serving tables via sales files and a folder-backed topic.

    The files, topic and model are written as new versions under ``path``. Returns the stored
    rows, each with its ``row_id`` from the sales files.
    """
    spark = tables.spark
    export_workbook(workbook, f"{path}/sales_files")
    payloads = record_payloads(read_export(spark, f"{path}/sales_files"))
    topic = FolderTopic(
        spark, str(VersionedFolder(spark, f"{path}/messages").following())
    )
    num_partitions = shuffle_partitions(spark)
    topic.publish(place_in_turn(payloads, "row_id", num_partitions))
    _rebuild(topic.read().select(*KEY, "msg_value"), tables, f"{path}/models", settings)
    return tables.read().withColumn("row_id", index_from_place(num_partitions))


def _rebuild(
    messages: DataFrame,
    tables: ServingTables,
    model_path: str,
    settings: ProcessorSettings,
) -> None:
    """Train the model and overwrite the tables, parsing the messages only once.

    Parsed lines are staged as Parquet partitioned by destination, so training reads only the
    country and feature columns, and each table reads only its own partitions.
    """
    spark = tables.spark
    clustering = settings.clustering
    routed_df = routed_lines(messages, 0, settings.home_country, settings.dialect)
    staging_path = run_folder(spark, "parsed-lines")
    routed_df.write.partitionBy("destination").parquet(staging_path)
    lines_df = spark.read.schema(routed_df.schema).parquet(staging_path)

    initial_model = clustering.seeded_model()
    [cluster_stats] = tally(
        filter_home_market(lines_df, settings.home_country),
        [initial_model],
        clustering.features,
    )
    model = decayed_step(initial_model, cluster_stats, clustering.decay)
    home_df, other_df, rejects_df = split_for_serving(lines_df, model, settings)
    run_concurrently(
        spark,
        partial(tables.home.replace, home_df),
        partial(tables.other.replace, other_df),
        partial(tables.rejects.replace, rejects_df),
        partial(save_models, spark, {CURRENT_MODEL_NAME: model}, model_path),
    )
