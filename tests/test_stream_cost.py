"""Test that micro-batch cost depends on batch size rather than accumulated state."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from tillstream.plans import streams, streams_sql
from tillstream.runtime import tuned_session
from tillstream.sources.folder_table import FolderTable
from tillstream.sources.topics import BATCH_BYTES_SETTING, FolderTopic
from tillstream.streaming import totals
from tillstream.streaming.feeds import LiveFeed


def measure_batch_state_io(
    spark, run_stream, base_dir: Path, history: int
) -> tuple[int, int]:
    """Return (state bytes read, changelog and output bytes written) for 50 new messages."""
    topic = FolderTopic(tuned_session(spark), str(base_dir / "topic"))
    progress, sizes = [], []

    def await_and_record_progress(query) -> None:
        query.awaitTermination()
        progress.append(query.lastProgress)

    for start_offset, count in ((0, history), (10**6, 50)):
        payload_expr = "concat(id, ',', id, ',2,MUG,3,2023-01-01 10:00:00,0.1,5.0,France') AS payload"
        sales_df = spark.range(start_offset, start_offset + count, numPartitions=1)
        topic.publish(
            sales_df.selectExpr("0 AS src_partition", "id AS src_offset", payload_expr)
        )
        run_stream(
            LiveFeed(topic.stream(), until=await_and_record_progress),
            f"{base_dir}/job/out",
            f"{base_dir}/job/state",
        )
        # Exclude state snapshots: they are uploaded in the background, independently of a batch.
        written_files = [
            *base_dir.glob("job/**/*.parquet"),
            *base_dir.glob("job/**/*.changelog"),
        ]
        sizes.append(sum(path.stat().st_size for path in written_files))
    operator_metrics = [
        operator.customMetrics for operator in progress[-1].stateOperators
    ]
    metric_names = "rocksdbTotalBytesRead", "rocksdbTotalBytesReadThroughIterator"
    return (
        sum(metrics[name] for metrics in operator_metrics for name in metric_names),
        sizes[1] - sizes[0],
    )


@pytest.mark.parametrize("keep", [totals.keep_invoice_totals, totals.keep_first_sends])
def test_batch_io_is_independent_of_state_size(spark, tmp_path, monkeypatch, keep):
    monkeypatch.setattr(
        FolderTable, "read", lambda *_: pytest.fail("a batch read its table")
    )
    small_state_io = measure_batch_state_io(
        spark, keep, tmp_path / "young", history=300
    )
    large_state_io = measure_batch_state_io(
        spark, keep, tmp_path / "old", history=30_000
    )
    assert large_state_io == pytest.approx(small_state_io, rel=0.2)


def test_named_streams_read_batch_size_from_session_config(
    spark, data_dirs, settings_of, monkeypatch, tmp_path
):
    settings_of({BATCH_BYTES_SETTING: "1"})
    monkeypatch.setattr(streams, "run_folder", lambda *_: str(tmp_path))
    result_df = streams.stream_market_totals(spark, data_dirs["dirty"])
    assert len(list(tmp_path.glob("output/*/batch-*"))) == 3
    assert_same_rows(result_df, run_sql(streams_sql.MARKET_TOTALS, data_dirs["dirty"]))
