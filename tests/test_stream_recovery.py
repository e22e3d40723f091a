"""Test that streaming results are independent of batch boundaries and restart points."""

import threading
from collections.abc import Callable
from datetime import timedelta
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import awkward_data
from tests.support import to_sorted_rows
from tillstream.plans import messages, streams
from tillstream.sources.paths import SharedPath
from tillstream.streaming.feeds import ReplayFeed

ARRIVAL_ORDER_QUERIES = [
    streams.stream_score_lines,
    streams.stream_drop_resends,
    streams.stream_market_totals,
    streams.stream_invoice_totals,
    streams.message_ledger,
]

# Cap injected crashes because a batch that overwrites tables recommits them on every retry.
MAX_CRASHES = 14

_original_rename = SharedPath.rename
_faulty_renames: dict[str, Callable] = {}
_thread_state = threading.local()


def run_with_crash_after_each_commit(
    spark, base_dir: Path, query
) -> tuple[DataFrame, str]:
    """Run the query with injected crashes, restarting it until it succeeds.

    Messages are shuffled so that send times and duplicates are spread across the three topic files.
    """
    tables, crashes = awkward_data.dirty(seed=11), []
    Random(1).shuffle(tables["topic_messages"])
    data_dir = awkward_data.write_tables(tables, base_dir / "data")

    def rename_and_crash(path: SharedPath, target: SharedPath) -> None:
        if len(crashes) > prior_crash_count:
            raise OSError("made-up crash")
        # Also crash these streams between the state commit and the table commit.
        if query in ARRIVAL_ORDER_QUERIES and str(target) not in map(str, crashes):
            crashes.append(target)
            raise OSError("made-up crash")
        _original_rename(path, target)
        if "_draft" not in str(target) and len(crashes) < MAX_CRASHES:
            crashes.append(target)
            raise OSError("made-up crash")

    _faulty_renames[f"{base_dir}/"] = rename_and_crash
    for _ in count():
        prior_crash_count = len(crashes)
        try:
            result_df = query(spark, data_dir)
            break
        except (OSError, StreamingQueryException) as error:
            assert "made-up crash" in str(error)
    assert len(crashes) >= 5
    return result_df, data_dir


def restart_with_new_messages(spark, base_dir: Path, query) -> tuple[DataFrame, str]:
    topic_messages = awkward_data.dirty(seed=12)["topic_messages"]
    Random(2).shuffle(topic_messages)
    for new_messages in (topic_messages[:500], topic_messages[500:], []):
        data_dir = awkward_data.write_tables(
            {"topic_messages": new_messages}, base_dir / "data", files=1
        )
        result_df = query(spark, data_dir)
    return result_df, data_dir


def restart_with_new_batches(spark, base_dir: Path, query) -> tuple[DataFrame, str]:
    tables = awkward_data.dirty(seed=12)
    cutoff_batch_no = sorted({line["batch_no"] for line in tables["pending_lines"]})[2]
    first_run_filters = {
        "topic_messages": lambda row: row["broker_ts"]
        < awkward_data.SEND_TIME + timedelta(0, 30),
        "pending_lines": lambda row: row["batch_no"] < cutoff_batch_no,
    }
    for is_first_run in (True, False):
        new_rows_by_table = {
            name: [row for row in tables[name] if is_before_cutoff(row) == is_first_run]
            for name, is_before_cutoff in first_run_filters.items()
        }
        assert all(new_rows_by_table.values())
        data_dir = awkward_data.write_tables(
            new_rows_by_table, base_dir / "data", files=1
        )
        result_df = query(spark, data_dir)
    return result_df, data_dir


def test_late_rows_for_committed_batch_form_a_new_batch(spark, tmp_path):
    batches = []
    for num_rows in (4, 5, 5):
        feed = ReplayFeed.by_batch_no(
            spark.range(num_rows).selectExpr("id", "id % 2 * 10 batch_no")
        )
        feed.run(
            lambda df, batch_no: batches.append(
                (batch_no, to_sorted_rows(df.select("id")))
            ),
            str(tmp_path),
        )
    assert batches == [(0, [(0,), (2,)]), (10, [(1,), (3,)]), (11, [(4,)])]
