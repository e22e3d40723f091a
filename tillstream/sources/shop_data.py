"""The shop's tables, each stored in the data directory as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.sources.serving import ServingTables, union_markets
from tillstream.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "workbook_rows": schemas.WORKBOOK_ROWS_SCHEMA,
    "csv_file_lines": schemas.FILE_LINES_SCHEMA,
    "multiline_file_lines": schemas.FILE_LINES_SCHEMA,
    "topic_messages": schemas.ENVELOPE_SCHEMA,
    "pending_lines": schemas.PENDING_LINES_SCHEMA,
    "home_lines": schemas.HOME_LINES_SCHEMA,
    "other_lines": schemas.OTHER_LINES_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the recorded messages as a topic."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def read_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both serving tables, tagging each row with its ``target``."""
    return union_markets(
        read_table(spark, data_dir, "home_lines"),
        read_table(spark, data_dir, "other_lines"),
    )


def init_serving_tables(spark: SparkSession, data_dir: str, path: str) -> ServingTables:
    """Create writable serving tables under ``path``, seeded with the rows in ``data_dir``."""
    tables = ServingTables.in_folder(spark, path)
    tables.home.adopt(table_path(data_dir, "home_lines"))
    tables.other.adopt(table_path(data_dir, "other_lines"))
    return tables
