"""Ingest the workbook and sales files and publish them to the topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.intake import scan_file_lines
from tillstream.jobs.producers import publish_file_lines, publish_stored_lines
from tillstream.operators.parsing import reassemble_multiline_records
from tillstream.reports.data_quality import audit_files, profile_workbook
from tillstream.schemas import KEY, LONG, TEXT
from tillstream.sources.paths import run_folder
from tillstream.sources.sales_files import export_workbook, read_export
from tillstream.sources.shop_data import read_table, read_stored_lines
from tillstream.sources.topics import FolderTopic

_PAYLOAD = ["string(msg_value) AS payload", "octet_length(msg_value) AS payload_bytes"]


def workbook_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the workbook's columns against the serving table constraints before loading."""
    return profile_workbook(read_table(spark, data_dir, "workbook_rows"))


def workbook_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the workbook as indexed CSV files, and return the records that were written."""
    path = run_folder(spark, "sales-files")
    export_workbook(read_table(spark, data_dir, "workbook_rows"), path)
    return read_export(spark, path)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sales file's header, lines and row index, and detect duplicate files."""
    return audit_files(read_table(spark, data_dir, "csv_file_lines"))


def csv_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sales files, quarantine malformed lines, and return all lines."""
    file_lines = read_table(spark, data_dir, "csv_file_lines")
    return scan_file_lines(file_lines, run_folder(spark, "scanned-files")).read()


def csv_cut_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records with embedded line feeds, which line-by-line publishing loses."""
    return reassemble_multiline_records(read_table(spark, data_dir, "csv_file_lines"))


def multiline_cut_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover multiline records from the older files, whose fields often span many lines."""
    return reassemble_multiline_records(
        read_table(spark, data_dir, "multiline_file_lines")
    )


def csv_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales files line by line, and return the messages with their lineage."""
    topic = FolderTopic(spark, run_folder(spark, "topic"))
    publish_file_lines(read_table(spark, data_dir, "csv_file_lines"), topic)
    return topic.read_traced(file_id=LONG, line_no=LONG).selectExpr(
        "file_id", "line_no", "topic", "msg_key IS NOT NULL AS has_key", *_PAYLOAD, *KEY
    )


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored lines, and return each message with the key of its source row."""
    topic = FolderTopic(spark, run_folder(spark, "topic"))
    publish_stored_lines(read_stored_lines(spark, data_dir), topic)
    return topic.read_traced(
        target=TEXT, stored_partition=LONG, stored_offset=LONG
    ).selectExpr(
        "target",
        "stored_partition AS src_partition",
        "stored_offset AS src_offset",
        *_PAYLOAD
    )
