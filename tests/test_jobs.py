"""Tests for job side outputs and idempotent reruns."""

from dataclasses import replace

import pytest
from tests.support import assert_same_rows, read_table_rows
from tillstream.clustering.saved import load_model
from tillstream.jobs.rebuilding import load_workbook
from tillstream.jobs.reconciliation import REPAIR_LIST_SCHEMA, reconcile
from tillstream.jobs.segments import SCALED_MODEL_SCHEMA, fit_scaled_lines
from tillstream.schemas import ENVELOPE_SCHEMA
from tillstream.sources.database import get_database_config
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.serving import ServingTables
from tillstream.sources.shop_data import init_serving_tables, read_table
from tillstream.streaming.feeds import ReplayFeed
from tillstream.streaming.routing import route_to_tables


@pytest.fixture
def dirty(data_dirs) -> str:
    return data_dirs["dirty"]


@pytest.fixture
def model(spark, dirty):
    return load_model(read_table(spark, dirty, "saved_models"))


@pytest.fixture(params=["folders", "database"])
def filled_tables(request, spark, dirty, tmp_path) -> ServingTables:
    if request.param == "folders":
        return init_serving_tables(spark, dirty, str(tmp_path / "tables"))
    tables = ServingTables.in_database(
        spark, get_database_config(spark), str(tmp_path / "tables")
    )
    tables.home.replace(read_table(spark, dirty, "home_lines"))
    tables.other.replace(read_table(spark, dirty, "other_lines"))
    return tables


def test_every_workbook_row_is_stored_rejected_or_dropped(spark, dirty, tmp_path):
    rows = read_table_rows(dirty, "workbook_rows")
    dropped_count = sum(
        not (row["description"] or "").replace("\n", "") for row in rows
    )
    tables = ServingTables.in_folder(spark, str(tmp_path / "tables"))
    for _ in range(2):
        workbook_df = read_table(spark, dirty, "workbook_rows")
        stored_df = load_workbook(workbook_df, tables, str(tmp_path / "work"))
        assert stored_df.count() + tables.rejects.read().count() + dropped_count == len(
            rows
        )


def test_repair_list_contains_mismatched_messages(spark, data_dirs, tmp_path):
    table_names = "topic_messages", "home_lines", "other_lines"
    input_dfs = (read_table(spark, data_dirs["sf0.01"], name) for name in table_names)
    findings_df = reconcile(*input_dfs, str(tmp_path))
    repair_df = FolderTable(
        spark, str(tmp_path / "repair_list"), REPAIR_LIST_SCHEMA
    ).read()
    mismatched_df = findings_df.filter("status IN ('missing', 'misplaced', 'changed')")
    assert_same_rows(repair_df.drop("payload"), mismatched_df)
    assert (
        repair_df.filter("payload IS NOT NULL").select("status").distinct().count() == 3
    )


def test_scaled_model_is_saved_with_scaler_params(spark, dirty, tmp_path):
    fit, scaler = fit_scaled_lines(
        read_table(spark, dirty, "home_lines"), str(tmp_path)
    )
    saved_rows = (
        FolderTable(spark, str(tmp_path), SCALED_MODEL_SCHEMA)
        .read()
        .orderBy("cluster_no")
        .collect()
    )
    assert [tuple(row.center) for row in saved_rows] == [
        cluster.center for cluster in fit.centers
    ]
    assert (tuple(saved_rows[0].means), tuple(saved_rows[0].deviations)) == (
        scaler.means,
        scaler.deviations,
    )


def test_fan_out_routes_by_any_column(spark, dirty, tmp_path):
    pending_df = read_table(spark, dirty, "pending_lines")
    paths = str(tmp_path / "out"), str(tmp_path / "state")
    outputs = route_to_tables(
        ReplayFeed.by_batch_no(pending_df), *paths, column="customer_id", home="501"
    )
    assert_same_rows(
        outputs["home"].read(), pending_df.filter("customer_id = '501'").distinct()
    )
    assert_same_rows(
        outputs["rejects"].read(), pending_df.filter("customer_id IS NULL").distinct()
    )


def test_new_stream_rejects_output_path_of_another_stream(spark, data_dirs, tmp_path):
    feed = ReplayFeed.by_batch_no(
        read_table(spark, data_dirs["uniform"], "pending_lines")
    )
    route_to_tables(feed, str(tmp_path / "out"), str(tmp_path / "state"))
    with pytest.raises(ValueError, match="whose state is not in"):
        route_to_tables(feed, str(tmp_path / "out"), str(tmp_path / "other-state"))
