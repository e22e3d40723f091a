"""Tests for byte-exact sales file I/O and for publishing file lines to topics."""

import json
from itertools import groupby
from pathlib import Path

import pytest

from tests.support import to_sorted_rows, run_sql, read_table_rows
from tillstream.jobs.producers import publish_file_lines
from tillstream.plans.ingest import csv_to_messages
from tillstream.plans.ingest_sql import EXPORTED_RECORDS
from tillstream.schemas import CSV_HEADER, ENVELOPE_SCHEMA
from tillstream.sources.sales_files import export_workbook, read_export, read_file_lines
from tillstream.sources.shop_data import read_table
from tillstream.sources.topics import FolderTopic, KafkaTopic, from_kafka


def make_long_file_df(spark, size: int):
    return spark.range(size + 1).selectExpr(
        "1L AS file_id", "id AS line_no", "'x\\n' AS line_text"
    )


def test_export_preserves_record_order_and_writes_header_per_file(
    spark, data_dirs, tmp_path
):
    export_dir = export_workbook(
        read_table(spark, data_dirs["dirty"], "workbook_rows"), str(tmp_path)
    )
    file_contents = [
        path.read_bytes().decode() for path in sorted(Path(export_dir).glob("*.csv"))
    ]
    records = run_sql(EXPORTED_RECORDS, data_dirs["dirty"]).sort_by("row_id")[
        "csv_record"
    ]
    assert len(file_contents) > 1
    assert all(text.startswith(CSV_HEADER + "\n") for text in file_contents)
    bodies = "".join(text.removeprefix(CSV_HEADER + "\n") for text in file_contents)
    assert bodies == "".join(record + "\n" for record in records.to_pylist())


def test_new_export_supersedes_previous_export(spark, data_dirs, tmp_path):
    for name in ("dirty", "uniform"):
        export_workbook(
            read_table(spark, data_dirs[name], "workbook_rows"), str(tmp_path)
        )
    assert read_export(spark, str(tmp_path)).count() == 1
    topic = FolderTopic(spark, str(tmp_path / "_topic/messages"))
    publish_file_lines(read_file_lines(spark, str(tmp_path)), topic)
    record = b"0,1,2,MUG,3,2023-01-01 10:00:00,0.1,5.0,United Kingdom\n"
    assert to_sorted_rows(topic.read().select("msg_value")) == [(record,)]


def test_export_rejects_directory_with_unrelated_files(spark, data_dirs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        export_workbook(
            read_table(spark, data_dirs["uniform"], "workbook_rows"), str(tmp_path)
        )


def test_reading_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_file_lines(spark, str(tmp_path))


def test_files_are_read_line_by_line_across_splits(spark, settings_of, tmp_path):
    settings_of(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 0}
    )
    files = [
        [f"line {i} é\r\n" for i in range(700)],
        ["header\n", "\n", "lone\rreturn\n", "no ending"],
        ["marked\n", "no ending"],
        ["marked\n"],
    ]
    for i, lines in enumerate(files):
        encoding = "utf-8-sig" if lines[0] == "marked\n" else "utf-8"
        (tmp_path / f"sales {i}.csv").write_bytes("".join(lines).encode(encoding))
    assert sorted(map(tuple, read_file_lines(spark, str(tmp_path)).collect())) == [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]


def test_publishes_each_data_line_once_and_in_order(spark, data_dir):
    expected = {
        (row["file_id"], row["line_no"]): (
            text[:-2] + "\n" if text.endswith("\r\n") else text
        )
        for row in read_table_rows(data_dir, "csv_file_lines")
        if row["line_no"] != 0 and (text := row["line_text"]) is not None
    }
    messages = (
        csv_to_messages(spark, data_dir)
        .orderBy("src_partition", "src_offset")
        .collect()
    )
    assert {(row.file_id, row.line_no): row.payload for row in messages} == expected
    assert len({(row.src_partition, row.src_offset) for row in messages}) == len(
        expected
    )
    assert len(messages) == len(expected)
    for row in messages:
        assert (row.topic, row.has_key) == ("invoice-lines", False)
        assert row.payload_bytes == len(row.payload.encode())
    for _, partition_rows in groupby(messages, key=lambda row: row.src_partition):
        source_positions = [(row.file_id, row.line_no) for row in partition_rows]
        assert source_positions == sorted(source_positions)


def test_republishing_one_file_balances_partitions_without_reusing_offsets(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=4)
    for _ in range(2):
        publish_file_lines(make_long_file_df(spark, 4000), topic)
    by_partition = (
        topic.read()
        .select("src_partition", "src_offset")
        .distinct()
        .groupBy("src_partition")
    )
    counts = [count for _, count in by_partition.count().collect()]
    assert (len(counts), sum(counts)) == (4, 8000)
    assert max(counts) < 2400


def test_kafka_records_map_to_envelopes(spark):
    records_df = spark.sql(
        "SELECT binary(NULL) AS key, binary('a') AS value, 't' AS topic, 3 AS `partition`,"
        " 9L AS `offset`, now() AS `timestamp`, 0 AS timestampType"
    )
    envelopes_df = from_kafka(records_df)
    assert envelopes_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ENVELOPE_SCHEMA
    ]
    assert envelopes_df.first()[:5] == (3, 9, "t", None, b"a")


def test_kafka_topic_defaults_to_earliest_offset(spark):
    options = KafkaTopic(spark, "broker.invalid:9092", "sales").source_options()
    assert (options["subscribe"], options["startingOffsets"]) == ("sales", "earliest")
    latest_topic = KafkaTopic(
        spark, "broker.invalid:9092", options={"startingOffsets": "latest"}
    )
    assert latest_topic.source_options()["startingOffsets"] == "latest"
    with pytest.raises(ValueError, match="number of partitions"):
        publish_file_lines(make_long_file_df(spark, 1), latest_topic)


def test_kafka_topic_resumes_after_stored_offsets(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "sales", partitions=4)
    offsets = topic.starting_after({0: 41, 2: 2**40, -1: 7}).source_options()[
        "startingOffsets"
    ]
    assert json.loads(offsets) == {"sales": {"0": 42, "1": -2, "2": 2**40 + 1, "3": -2}}
    assert topic.starting_after({}).source_options()["startingOffsets"] == "earliest"
