"""Export the workbook to sales CSV files with a header and row index, and read them as lines."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, octet_length, when

from tillstream.functions.csv_fields import decode_utf8
from tillstream.operators.encoding import csv_record, workbook_cells_as_text
from tillstream.operators.numbering import with_row_index, with_sorted_index
from tillstream.schemas import CSV_HEADER, LINE_COLUMNS, LONG, TEXT, build_schema
from tillstream.sources.folder_table import VersionedFolder
from tillstream.sources.paths import SharedPath, materialize

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
}
_RECORD_SCHEMA = build_schema(row_id=LONG, **dict.fromkeys(LINE_COLUMNS, TEXT))

# Multiline CSV files are not splittable (one task reads each), so cap the size of exported files.
_RECORDS_PER_FILE = 2_000_000
_BYTE_ORDER_MARK_SIZE = 3
_EXPORT_NAME_PATTERN = re.compile(r"part-.+\.csv|v[0-9]{8}")


def export_workbook(workbook_df: DataFrame, path: str) -> str:
    """Export the workbook to ``path`` as CSV files in row index order, and return the path.

    Files are staged in the sibling folder ``_<name>.exports`` and moved into place once complete.
    Any previous export is archived there. Raises ValueError if ``path`` contains anything other
    than an export.
    """
    target = SharedPath(workbook_df.sparkSession, path)
    if unexpected := [
        name for name in target.names() if not _EXPORT_NAME_PATTERN.fullmatch(name)
    ]:
        raise ValueError(
            f"{target} holds {unexpected[0]}, which is no part of an export"
        )
    parent, separator, name = str(target).rpartition("/")
    exports_dir = SharedPath(
        workbook_df.sparkSession, f"{parent}{separator}_{name}.exports"
    )
    staging_dir = exports_dir.draft()
    records_df = workbook_cells_as_text(with_row_index(workbook_df, "sheet_pos"))
    (
        records_df.select("row_id", *LINE_COLUMNS)
        .toDF(*CSV_HEADER.split(","))
        .write.options(
            **_CSV_OPTIONS, **_CSV_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
        )
        .csv(str(staging_dir))
    )
    if target.exists():
        target.rename(
            VersionedFolder(workbook_df.sparkSession, str(exports_dir)).following()
        )
    staging_dir.rename(target)
    return str(target)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, returning the ``row_id`` and full ``csv_record`` of each record."""
    reader = spark.read.schema(_RECORD_SCHEMA).options(
        **_CSV_OPTIONS, **_CSV_READ_OPTIONS
    )
    parsed_df = reader.csv(path)
    return parsed_df.select("row_id", csv_record("row_id").alias("csv_record"))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id``, ``line_no`` and ``line_text``, preserving line endings.

    Files are numbered from 0 in name order. Large files are read in parallel splits, so a line's
    number is its index within its split plus the line count of the preceding splits. Raises an
    error if ``path`` matches no files, since the job would otherwise silently publish nothing.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if not text_df.inputFiles():
        raise FileNotFoundError(f"{path} holds no sales file")
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "binary(value) AS content",
        ),
        "file-lines",
    )
    joined_df = lines_df.join(_summarize_splits(lines_df), ["file_path", "split_start"])
    line_no = expr("lines_before + read_order - first_read")
    line_ending = when(line_no == col("unended_line"), "").otherwise("\n")
    line_text = concat(decode_utf8(col("content")), line_ending)
    return joined_df.select(
        "file_id", line_no.alias("line_no"), line_text.alias("line_text")
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return line-numbering metadata, with only one row per input split.

    The text reader strips line feeds and the byte order mark (BOM). Ignoring the BOM, a file is
    one byte shorter than its newline-terminated lines exactly when it has no trailing newline.
    """
    file_window = Window.partitionBy("file_path")
    running_window = file_window.orderBy("split_start")
    size_diff = col("file_size") - F.sum("bytes").over(file_window)
    is_unterminated = size_diff.isin(-1, _BYTE_ORDER_MARK_SIZE - 1)
    files_df = with_sorted_index(
        lines_df.select("file_path").distinct(), ["file_path"], "file_id"
    )
    return (
        lines_df.groupBy("file_path", "file_size", "split_start")
        .agg(
            F.min("read_order").alias("first_read"),
            count("*").alias("lines"),
            F.sum(octet_length("content") + 1).alias("bytes"),
        )
        .select(
            "file_path",
            "split_start",
            "first_read",
            (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
            when(is_unterminated, F.sum("lines").over(file_window) - 1).alias(
                "unended_line"
            ),
        )
        .join(files_df, "file_path")
    )
