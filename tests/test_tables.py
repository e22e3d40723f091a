"""Tests for atomic, idempotent writes to folder, keyed and database tables."""

from dataclasses import replace
from datetime import datetime
from itertools import product
from threading import Barrier
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from tests.support import make_df, to_sorted_rows
from tillstream.runtime import create_local_df
from tillstream.schemas import LONG, OTHER_LINES_SCHEMA, TEXT, build_schema
from tillstream.sources.database import (
    JdbcClient,
    DatabaseConfig,
    DatabaseTable,
    create_table_sql,
    key_ranges,
    get_database_config,
)
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.paths import SharedPath, run_folder, get_shared_folder

COUNTS_SCHEMA = build_schema(name=TEXT, seen=LONG)


def make_lines_df(spark, *offsets: int, **overrides):
    base_row = {
        "src_partition": 0,
        "batch_no": 0,
        "invoice_no": "1",
        "stock_code": "2",
    } | overrides
    return make_df(
        spark,
        OTHER_LINES_SCHEMA,
        (base_row | {"src_offset": offset} for offset in offsets),
    )


def read_offsets(table) -> list[int]:
    return sorted(row.src_offset for row in table.read().collect())


@pytest.fixture
def database_table(spark):
    return DatabaseTable(
        spark, get_database_config(spark), "other_lines", OTHER_LINES_SCHEMA
    )


@pytest.fixture
def folder_table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table"), OTHER_LINES_SCHEMA)


@pytest.fixture(params=["folder_table", "database_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_append_replace_and_exchange(spark, table):
    assert table.is_new()
    assert table.read().dtypes == make_lines_df(spark).dtypes
    table.append(make_lines_df(spark, 1, 2), 0)
    table.append(make_lines_df(spark, 2**40), 1)
    table.append(make_lines_df(spark, 2**40), 1)
    table.insert_new(make_lines_df(spark, 2, country="late"))
    assert read_offsets(table) == [1, 2, 2**40]
    table.exchange(
        removed=make_lines_df(spark, 1, 2, 9), added=make_lines_df(spark, 2, 5)
    )
    assert read_offsets(table) == [2, 5, 2**40]
    table.replace(table.read().filter("src_offset < 9"))
    assert read_offsets(table) == [2, 5]
    table.replace(make_lines_df(spark))
    assert read_offsets(table) == []


def test_failed_write_leaves_the_table_intact(spark, table):
    table.append(make_lines_df(spark, 1), 0)
    failing_expr = when(col("src_offset") == 8, raise_error("lost")).otherwise("x")
    failing_df = (
        make_lines_df(spark, *range(2, 9))
        .repartition(3)
        .withColumn("country", failing_expr)
    )
    for write in (table.replace, lambda df: table.append(df, 1)):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert read_offsets(table) == [1]
    table.append(make_lines_df(spark, 2), 1)
    assert read_offsets(table) == [1, 2]


def test_external_data_is_read_in_place_and_never_modified(
    spark, tmp_path, folder_table
):
    make_lines_df(spark, 1, 2).write.parquet(str(tmp_path / "given"))
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    }
    folder_table.adopt(str(tmp_path / "given"))
    folder_table.append(make_lines_df(spark, 3), 0)
    snapshot_df = folder_table.read()
    folder_table.replace(make_lines_df(spark, 4))
    assert (snapshot_df.count(), read_offsets(folder_table)) == (3, [4])
    assert {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    } == original_files


def test_folder_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        FolderTable(spark, str(tmp_path), OTHER_LINES_SCHEMA).replace(
            make_lines_df(spark, 1)
        )


def test_split_write_completes_partially_written_batch(spark, tmp_path):
    tables = {
        name: FolderTable(spark, str(tmp_path / name), OTHER_LINES_SCHEMA)
        for name in "abc"
    }
    tables["a"].append(make_lines_df(spark, 1), 7)
    routed_df = make_lines_df(spark, 1, 2).withColumn(
        "to", expr("if(src_offset = 1, 'a', 'b')")
    )
    for _ in range(2):
        FolderTable.write_split(routed_df, "to", tables, 7)
    assert [read_offsets(table) for table in tables.values()] == [[1], [2], []]


def test_single_key_update_rewrites_one_file(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "a table"), OTHER_LINES_SCHEMA)
    for batch_no in range(4):
        table.append(
            make_lines_df(spark, *range(10 * batch_no, 10 * batch_no + 10)).coalesce(1),
            batch_no,
        )
    for offset in (12, 35):
        files_before = set(table.read().inputFiles())
        table.exchange(
            make_lines_df(spark, offset),
            make_lines_df(spark, offset, country="corrected"),
        )
        files_after = set(table.read().inputFiles())
        assert len(files_before - files_after) == len(files_after - files_before) == 1
        assert table.read(table.own_parts()).count() == 10
    assert read_offsets(table) == list(range(40))
    table.compact()
    assert table.linked_parts() == []
    corrected_df = table.read().filter("country = 'corrected'")
    assert to_sorted_rows(corrected_df.select("src_offset")) == [(12,), (35,)]


def test_upsert_keeps_latest_row_per_key_across_merges_and_retries(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"], merge_after=2)
    batches = [
        [("a", 9), (None, 1)],
        [("b", 1)],
        [("a", 2), ("", 1)],
        [(None, 2)],
        [("b", None)],
    ]
    for batch_no, rows in enumerate(batches, start=8):
        table.upsert(create_local_df(spark, rows, COUNTS_SCHEMA), batch_no)
        table.upsert(create_local_df(spark, [("repeat", 0)], COUNTS_SCHEMA), batch_no)
    expected = {"a": 2, "b": None, "": 1, None: 2}
    assert dict(to_sorted_rows(table.read())) == expected
    # The second merge includes only the two batches written since the first merge.
    assert spark.read.parquet(str(tmp_path / "v00000002/batch-merged")).count() == 3
    table.compact()
    assert dict(to_sorted_rows(table.read())) == expected


def test_bulk_load_inserts_key_ranges_over_parallel_connections(
    spark, database_table, monkeypatch
):
    original_execute = JdbcClient.execute
    barrier = Barrier(4, timeout=60)

    def execute_with_barrier(client, *statements, **options):
        if statements[0].startswith("INSERT"):
            barrier.wait()
        original_execute(client, *statements, **options)

    monkeypatch.setattr(JdbcClient, "execute", execute_with_barrier)
    database_table.replace(make_lines_df(spark, *range(7000)).coalesce(1))
    database_table.insert_new(
        make_lines_df(spark, *range(3000, 10_000), country="later")
    )
    counts_df = database_table.read().groupBy("country").count()
    assert dict(to_sorted_rows(counts_df)) == {None: 7000, "later": 3000}


def test_database_keeps_first_write_and_deduplicates_task_retries(
    spark, database_table
):
    database_table.insert_new(make_lines_df(spark, 1, 1, country="first"))
    database_table.insert_new(make_lines_df(spark, 1, 2, 2, country="second"))
    stored_df = database_table.read().select("src_offset", "country")
    assert to_sorted_rows(stored_df) == [(1, "first"), (2, "second")]


@pytest.mark.parametrize(
    "breach", [{"stock_code": None}, {"country": "x" * 2001}, {"quantity": 5}]
)
def test_database_enforces_constraints_after_replace(spark, database_table, breach):
    database_table.replace(make_lines_df(spark, 1))
    offset = 2 if "quantity" in breach else 3
    with pytest.raises(Exception, match="NULL value|truncation|duplicate key"):
        database_table.replace(
            make_lines_df(spark, 2).union(make_lines_df(spark, offset, **breach))
        )
    assert read_offsets(database_table) == [1]


def test_existing_database_table_is_reopened_with_explicit_jdbc_driver(spark):
    db_config = get_database_config(spark)
    DatabaseTable(spark, db_config, "a_b", OTHER_LINES_SCHEMA).insert_new(
        make_lines_df(spark, 1)
    )
    config_with_driver = replace(
        db_config, jdbc_class="org.apache.derby.jdbc.EmbeddedDriver"
    )
    assert read_offsets(
        DatabaseTable(spark, config_with_driver, "a_b", OTHER_LINES_SCHEMA)
    ) == [1]
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(spark, db_config, "a; DROP TABLE b", OTHER_LINES_SCHEMA)


def test_local_timestamps_round_trip_in_jvm_timezone_with_dst(spark, database_table):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timestamps = [
        datetime(2023, 3, 26, 1, 30),
        datetime(2023, 7, 1, 12, 0, 59, 999_999),
        datetime(2023, 10, 29, 1, 30, 0, 1),
    ]
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/London"))
    try:
        for offset, timestamp in enumerate(timestamps):
            database_table.insert_new(
                make_lines_df(spark, offset, invoice_date=timestamp)
            )
        stored_rows = to_sorted_rows(
            database_table.read().select("src_offset", "invoice_date")
        )
    finally:
        timezone_cls.setDefault(original_timezone)
    assert stored_rows == list(enumerate(timestamps))


@pytest.mark.parametrize("slices", [1, 2, 5, 40])
def test_key_ranges_cover_every_key_once_and_split_a_hot_partition(slices):
    predicates = key_ranges([(0, 10, 309, 300), (1, 5, 5, 1), (4, -3, 95, 99)], slices)
    keys = ", ".join(map(str, product(range(-1, 6), range(-5, 320))))
    match_count_expr = " + ".join(f"({predicate})::INTEGER" for predicate in predicates)
    query = f"SELECT DISTINCT {match_count_expr} FROM (VALUES {keys}) t(src_partition, src_offset)"
    assert len(predicates) == slices
    assert duckdb.sql(query).fetchall() == [(1,)]
    assert key_ranges([], slices) == ["1 = 1"]


def test_database_config_is_read_from_session_and_repr_omits_password(
    spark, settings_of
):
    # The URL and credentials are dummy test values.
    url = "jdbc:mariadb://db.invalid/shop"
    user = "tester"
    password = "not-a-secret"
    jdbc_options = {"url": url, "user": user, "password": password}
    settings_of(
        {f"spark.tillstream.jdbc.{name}": value for name, value in jdbc_options.items()}
    )
    db_config = get_database_config(spark)
    assert db_config == DatabaseConfig(url, user, password)
    assert password not in repr(db_config)
    ddl = create_table_sql("t", OTHER_LINES_SCHEMA, db_config.dialect)
    for fragment in (
        "invoice_no VARCHAR(30)",
        "DATETIME",
        "DECIMAL(10,2)",
        "country VARCHAR(1000)",
    ):
        assert fragment in ddl
    assert ddl.endswith("PRIMARY KEY (src_partition, src_offset))")


@pytest.mark.parametrize("options", ["", "?sslMode=trust"])
def test_mariadb_url_selects_jdbc_dialect_with_backtick_quoting(spark, options):
    db_config = DatabaseConfig(f"jdbc:mariadb://db.invalid/shop{options}")
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(db_config.url)
    assert dialect.quoteIdentifier("a") == "`a`"
    assert db_config.url.count("?") == 1 and db_config.url.endswith("permitMysqlScheme")


def test_embedded_database_is_rejected_on_remote_filesystem(spark, monkeypatch):
    monkeypatch.setattr(
        SharedPath, "qualified", lambda path: f"hdfs://store.invalid{path}"
    )
    with pytest.raises(ValueError, match="jdbc.url"):
        get_database_config(spark)


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    assert run_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_cluster_requires_jdbc_url_and_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(ValueError, match="jdbc.url"):
        get_database_config(cluster_session)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
