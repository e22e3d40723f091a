"""End-to-end tests that chain CLI commands as an operator would."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, to_sorted_rows, run_sql
from tillstream.cli import main
from tillstream.clustering.saved import load_model, read_saved_models
from tillstream.plans import (
    analytics_sql,
    messages_sql,
    online_models_sql,
    processing_sql,
    serving_sql,
    streams_sql,
)
from tillstream.sources.database import get_database_config
from tillstream.sources.serving import ServingTables
from tillstream.sources.shop_data import table_path


@pytest.fixture
def data(data_dirs) -> str:
    return data_dirs["sf0.001"]


def run(command: str, **options) -> None:
    argv = command.split()
    for name, value in options.items():
        argv += ["--" + name.replace("_", "-"), str(value)]
    main(argv)


def test_staged_and_direct_workbook_loads_are_consistent(spark, data, tmp_path, capsys):
    workbook = table_path(data, "workbook_rows")
    topic = tmp_path / "topic"
    options = {"k": 3, "decay": 0.5, "seed": 2, "home_country": "United Kingdom"}
    run("export", workbook=workbook, output=tmp_path / "files")
    export_dir = capsys.readouterr().out.strip()
    run("check-files", files=export_dir, output=tmp_path / "checked")
    run("publish", files=export_dir, topic_folder=topic)
    run(
        "process --once",
        topic_folder=topic,
        tables=tmp_path / "a",
        state=tmp_path / "s",
        **options
    )
    run("relabel", models=tmp_path / "s/models", tables=tmp_path / "a")
    run("compact", tables=tmp_path / "a")
    run(
        "load-workbook",
        workbook=workbook,
        tables=tmp_path / "b",
        work=tmp_path / "w",
        **options
    )

    staged_df, direct_df = (
        ServingTables.in_folder(spark, str(tmp_path / name)).read() for name in "ab"
    )
    sale_columns = [
        "target",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
    ]
    # Publishing line by line splits the few records that contain a newline.
    multiline_count = (
        spark.read.parquet(workbook).filter(r"description LIKE '%\n%'").count()
    )
    assert (
        staged_df.select(sale_columns)
        .exceptAll(direct_df.select(sale_columns))
        .isEmpty()
    )
    assert (
        0
        <= direct_df.count() - staged_df.count()
        <= multiline_count
        < staged_df.count()
    )
    assert to_sorted_rows(staged_df.select("prediction").dropna().distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    audit_rows = spark.read.parquet(str(tmp_path / "checked/audit/v*/*")).collect()
    assert all(row.header_ok for row in audit_rows)
    assert sum(row.bad_lines for row in audit_rows) == 2 * multiline_count
    assert len(load_model(read_saved_models(spark, str(tmp_path / "w/models")))) == 3


def test_replay_and_rebuild_populate_database(spark, data, tmp_path):
    db_options = {
        "tables": tmp_path / "tables",
        "jdbc_url": get_database_config(spark).url,
    }
    topic = table_path(data, "topic_messages")
    run("process --replay", topic_folder=topic, state=tmp_path / "state", **db_options)
    run("scan", output=tmp_path / "streamed", **db_options)
    run("rebuild", topic_folder=topic, models=tmp_path / "models", **db_options)
    run("relabel", models=tmp_path / "models", **db_options)
    run("scan", output=tmp_path / "rebuilt", **db_options)
    streamed_df = spark.read.parquet(str(tmp_path / "streamed"))
    rebuilt_df = spark.read.parquet(str(tmp_path / "rebuilt"))
    assert_same_rows(streamed_df, run_sql(processing_sql.STREAMED_TABLES, data))
    assert_same_rows(rebuilt_df, run_sql(processing_sql.REBUILT_TABLES, data))


def test_processor_supports_legacy_dialect(spark, data, tmp_path):
    db_options = {
        "tables": tmp_path / "tables",
        "jdbc_url": get_database_config(spark).url,
    }
    topic = table_path(data, "topic_messages")
    run(
        "process --replay --dialect legacy",
        topic_folder=topic,
        state=tmp_path / "state",
        **db_options
    )
    run("scan --dialect legacy", output=tmp_path / "streamed", **db_options)
    streamed_df = spark.read.parquet(str(tmp_path / "streamed"))
    assert_same_rows(streamed_df, run_sql(processing_sql.LEGACY_STREAMED_TABLES, data))


def test_maintenance_commands_work_on_loaded_tables(spark, data, tmp_path, capsys):
    home, other, pending, models, topic = (
        table_path(data, name)
        for name in (
            "home_lines",
            "other_lines",
            "pending_lines",
            "saved_models",
            "topic_messages",
        )
    )
    tables_dir = tmp_path / "tables"
    tables = ServingTables.in_folder(spark, str(tables_dir))
    run("load-tables", home=home, other=other, tables=tables_dir)
    run(
        "append", pending=pending, quarantine=tmp_path / "quarantine", tables=tables_dir
    )
    assert_same_rows(
        tables.other.read(), run_sql(serving_sql.APPENDED_OTHER_LINES, data)
    )
    run("load-tables", home=home, other=other, tables=tables_dir)
    run(
        "upsert",
        pending=pending,
        intake=tmp_path / "intake",
        models=models,
        tables=tables_dir,
    )
    upserted = run_sql(serving_sql.UPSERTED_TABLES, data)
    assert_same_rows(tables.read(), upserted.drop_columns("outcome"))
    run("repair", topic_folder=topic, models=models, tables=tables_dir)
    run(
        "reconcile", topic_folder=topic, output=tmp_path / "findings", tables=tables_dir
    )
    assert "unread" in capsys.readouterr().out
    run("republish", topic_folder=tmp_path / "replayed", tables=tables_dir)
    assert (
        spark.read.parquet(str(tmp_path / "replayed")).count() == tables.read().count()
    )
    run("refit", output=tmp_path / "refitted", tables=tables_dir)
    assert len(load_model(read_saved_models(spark, str(tmp_path / "refitted")))) == 5
    run("segment", output=tmp_path / "customers", tables=tables_dir)
    assert spark.read.parquet(str(tmp_path / "customers/model/v*/*")).count() == 5
    with pytest.raises(SystemExit, match="no model named 'absent'"):
        run("relabel", models=models, model_name="absent", tables=tables_dir)


def test_query_command_writes_to_new_directory(spark, data, tmp_path):
    run("query market_summary", data=data, output=tmp_path / "out")
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(analytics_sql.MARKET_SUMMARY, data))


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("archive --once", messages_sql.DECODED_ENVELOPES),
        ("score --once", streams_sql.SCORED_HOME_LINES),
        ("keep first-sends --once", streams_sql.DEDUPLICATED_PAYLOADS),
        ("ledger --once", streams_sql.MESSAGE_LEDGER),
        ("fan-out --replay", streams_sql.ROUTED_LINES),
        ("train customers --once", online_models_sql.ONLINE_CUSTOMER_SEGMENTS),
    ],
    ids=["archive", "score", "keep", "ledger", "fan-out", "train"],
)
def test_streaming_commands_are_idempotent(spark, data, tmp_path, command, statement):
    if command.startswith(("fan-out", "train")):
        inputs = {"pending": table_path(data, "pending_lines")}
    else:
        inputs = {"topic_folder": table_path(data, "topic_messages")}
    if command.startswith("score"):
        inputs["models"] = table_path(data, "saved_models")
    for _ in range(2):
        run(command, output=tmp_path / "out", state=tmp_path / "state", **inputs)
    row_count = sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "out").rglob("*.parquet")
    )
    assert row_count == run_sql(statement, data).num_rows
