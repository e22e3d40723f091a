"""Test queries on small synthetic datasets against manually computed results."""

import logging
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import HOME_COUNTRY, make_envelope, write_tables
from tests.support import make_df, to_sorted_rows
from tests.test_cli import run
from tillstream.clustering import evaluation
from tillstream.clustering.assign import MAX_UNROLLED_CENTERS, with_prediction
from tillstream.clustering.model import Cluster
from tillstream.plans import ingest, messages, online_models
from tillstream.reports.returns import match_returns_to_sales
from tillstream.schemas import CSV_HEADER, HOME_LINES_SCHEMA, KEY
from tillstream.sources.database import JdbcClient, get_database_config
from tillstream.sources.serving import ServingTables
from tillstream.sources.shop_data import table_path

COMMON_CSV_FIELDS = "3,2023-01-01 10:00:00,0.5,5.0"


def write_topic_messages(folder: Path, *keyed_payloads: tuple[int, int, str]) -> str:
    rows = [
        make_envelope(text.encode()) | dict(zip(KEY, key))
        for *key, text in keyed_payloads
    ]
    return write_tables({"topic_messages": rows}, folder, files=1)


def test_reassembles_multiline_records_despite_unbalanced_quotes(spark, tmp_path):
    ten_lines = "\n".join("abcdefghij")
    csv_text = (
        f'{CSV_HEADER}\n0,1,2,9" PLATE,{COMMON_CSV_FIELDS},France\n'
        f'1,1,2,"TWO\nLINES",{COMMON_CSV_FIELDS},France\n'
        f'2,1,2,"A,\n\n""B""",{COMMON_CSV_FIELDS},France\n'
        f'3,1,2,"{ten_lines}",{COMMON_CSV_FIELDS},France\n'
        f'4,1,"2\n2","IN\nTWO",{COMMON_CSV_FIELDS},France\n'
        f'5,1,2,"STRAY\n6,1,2,SOUND,{COMMON_CSV_FIELDS},France\nSTRAY",{COMMON_CSV_FIELDS},France\n'
        f'7,1,2,"ONE\nLOST\nPIECE",{COMMON_CSV_FIELDS},France\n'
        '8,1,2,"NEVER CLOSED\n'
    )
    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(csv_text.splitlines(keepends=True))
        if line != "LOST\n"
    ]
    result_df = ingest.csv_cut_records(
        spark, write_tables({"csv_file_lines": lines[::-1]}, tmp_path)
    )
    assert to_sorted_rows(
        result_df.select("row_id", "line_no", "pieces", "stock_code", "description")
    ) == [
        (1, 2, 2, "2", "TWOLINES"),
        (2, 4, 3, "2", 'A,"B"'),
        (3, 7, 10, "2", "abcdefghij"),
        (4, 17, 3, "22", "INTWO"),
    ]


def test_reports_reject_reasons_and_legacy_route_drift(spark, tmp_path):
    records = [
        f"0,1,2,MUG,{COMMON_CSV_FIELDS},{HOME_COUNTRY}\n",
        f'1,C1,2,"MUG, RED",{COMMON_CSV_FIELDS},{HOME_COUNTRY}\n',
        f"2,1,2,,{COMMON_CSV_FIELDS},France\n",
        f"3,1,2,MUG,{COMMON_CSV_FIELDS}\n",
        f"4,,2,MUG,{COMMON_CSV_FIELDS},France\n",
        "5,1\n",
    ]
    data_dir = write_topic_messages(
        tmp_path, *((0, offset, text) for offset, text in enumerate(records))
    )
    assert to_sorted_rows(
        messages.message_rejects(spark, data_dir).select("payload", "reason")
    ) == [
        (records[2], "null_description"),
        (records[3], "null_country"),
        (records[4], "null_invoice_no"),
        (records[5], "null_description"),
    ]
    assert to_sorted_rows(messages.legacy_route_drift(spark, data_dir)) == [
        ("dropped", "dropped", 1, 0, Decimal("0.00")),
        ("home", "home", 1, 0, Decimal("1.50")),
        ("lost", "rejects", 1, 0, Decimal("1.50")),
        ("other", "dropped", 1, 0, Decimal("1.50")),
        ("other", "home", 1, 1, Decimal("1.50")),
        ("other", "rejects", 1, 1, Decimal("1.50")),
    ]


def test_returns_match_latest_sale_as_of_return_time(spark):
    def make_line(
        offset: int, day: int | None, quantity: int, customer_id: str | None = "5"
    ) -> dict:
        invoice_date = day and datetime(2023, 1, day)
        sale = {
            "customer_id": customer_id,
            "stock_code": "2",
            "invoice_date": invoice_date,
        }
        return sale | {"src_partition": 0, "src_offset": offset, "quantity": quantity}

    sales = [
        make_line(10, 2, 9),
        make_line(11, 2, 4),
        make_line(12, 20, 7),
        make_line(13, 25, 0),
        make_line(14, 1, 1, None),
    ]
    returns = [
        make_line(1, 1, -1),
        make_line(2, 2, -3),
        make_line(3, 19, -2),
        make_line(4, 30, -7),
    ]
    unmatched_returns = [
        make_line(5, None, -1),
        make_line(6, 9, -1, None),
        make_line(7, 9, -1, "5 "),
    ]
    result_df = match_returns_to_sales(
        make_df(spark, HOME_LINES_SCHEMA, sales + returns + unmatched_returns)
    )
    assert to_sorted_rows(
        result_df.select("src_offset", "sale_offset", "net_quantity")
    ) == [
        (1, None, None),
        (2, 11, -1),
        (3, 11, -1),
        (4, 12, 0),
        *((offset, None, None) for offset in (5, 6, 7)),
    ]


def test_import_of_overwritten_legacy_tables_is_idempotent(spark, tmp_path):
    database = get_database_config(spark)
    common_columns = """"offset" BIGINT, "InvoiceNo" INT, "StockCode" INT, "Description" CLOB,
        Quantity INT, InvoiceDate TIMESTAMP, "UnitPrice" REAL, "CustomerID" INT"""
    sale_values = "'MUG', 3, '2023-01-01 10:00:00', 2.55, 5"
    JdbcClient(spark, database).execute(
        f'CREATE TABLE old_home ({common_columns}, "prediction" BIGINT)',
        f'CREATE TABLE old_other ({common_columns}, "Country" CLOB)',
        f"INSERT INTO old_home VALUES (7, 1, 2, {sale_values}, 4)",
        f"INSERT INTO old_home VALUES (8, 1, 2, {sale_values}, 4)",
        f"INSERT INTO old_home VALUES (9, NULL, 2, {sale_values}, 4)",
        f"INSERT INTO old_other VALUES (6, 1, 2, {sale_values}, 'France')",
    )
    record = f"0,1,2,MUG,{COMMON_CSV_FIELDS},{HOME_COUNTRY}"
    data_dir = write_topic_messages(
        tmp_path / "data", (3, 7, record), (0, 8, record), (1, 8, record)
    )
    for _ in range(2):
        run(
            "import-legacy --legacy-home-table old_home --legacy-other-table old_other",
            topic_folder=table_path(data_dir, "topic_messages"),
            jdbc_url=database.url,
            tables=tmp_path / "tables",
        )
    tables = ServingTables.in_database(spark, database, str(tmp_path / "tables"))
    expected_values = "1", Decimal("2.55"), "5"
    stored_df = tables.read().select(
        "target", *KEY, "invoice_no", "unit_price", "customer_id"
    )
    assert to_sorted_rows(stored_df) == [
        ("home", -1, 8, *expected_values),
        ("home", 3, 7, *expected_values),
        ("other", -1, 6, *expected_values),
    ]
    assert to_sorted_rows(tables.rejects.read().select("src_offset", "reason")) == [
        (9, "null_invoice_no")
    ]


def test_missing_price_column_skips_batch_but_null_prices_decay_weights(
    spark, tmp_path, caplog
):
    line = {"src_partition": 0, "src_offset": 0, "country": HOME_COUNTRY, "quantity": 1}
    pending = [line | {"batch_no": 0}, line | {"batch_no": 1}, line | {"batch_no": 2}]
    data_dir = write_tables({"pending_lines": pending}, tmp_path / "data")
    second_file = Path(table_path(data_dir, "pending_lines")) / "part-1.parquet"
    pq.write_table(pq.read_table(second_file).drop_columns("unit_price"), second_file)
    with caplog.at_level(logging.WARNING):
        versions_df = online_models.streaming_kmeans(spark, data_dir)
    assert dict(
        to_sorted_rows(versions_df.select("batch_no", "weight"))
    ) == pytest.approx({0: 0.9, 2: 0.81})
    assert "Skipping batch 1, which lacks the columns ['unit_price']" in caplog.text

    paths = {"output": tmp_path / "models", "state": tmp_path / "state"}
    run("train lines --once --features unit_price", pending=second_file, **paths)
    assert "Skipping batch 0" in caplog.text and not paths["output"].exists()


def test_decay_sweep_is_independent_of_write_batch_size(spark, data_dirs, monkeypatch):
    expected = to_sorted_rows(
        online_models.kmeans_decay_sweep(spark, data_dirs["uniform"])
    )
    monkeypatch.setattr(evaluation, "SWEEP_ROWS_PER_WRITE", 3)
    assert (
        to_sorted_rows(online_models.kmeans_decay_sweep(spark, data_dirs["uniform"]))
        == expected
    )


def test_predicts_nearest_cluster_above_unroll_limit(spark):
    model = tuple(
        Cluster(number, (2.0 * number, 0.0))
        for number in range(MAX_UNROLLED_CENTERS + 20)
    )
    points_df = spark.range(100).selectExpr(
        "nullif(id, 0) AS quantity", "1D AS unit_price"
    )
    labels = dict(
        to_sorted_rows(
            with_prediction(points_df, model).select("quantity", "prediction")
        )
    )
    assert labels == {None: None} | {
        quantity: quantity // 2 for quantity in range(1, 100)
    }
