"""Feeds run a Structured Streaming query and pass its micro-batches to a job, in order.

A feed stores its checkpoint under the job's state folder. On restart it retries the unfinished
batch with the same rows and batch number, so the job's handler only needs to be idempotent.

Jobs that need state across batches supply a stateful transformation as ``through``. Each batch
then contains only the updated rows. Spark commits state as those rows are computed, so the job
must fully evaluate every batch, even one that it has already written.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.functions.measures import interval_start
from tillstream.operators.offsets import without_keys_of
from tillstream.schemas import BATCH_SECONDS
from tillstream.sources.paths import SharedPath, write_partitions

BatchHandler = Callable[[DataFrame, int], None]
Transformation = Callable[[DataFrame], DataFrame]

_PROGRESS = "progress"
_RECORDING_PREFIX = "waiting-"


@dataclass(frozen=True)
class LiveFeed:
    """A feed of micro-batches from a live stream.

    If ``every_seconds`` is set, the query uses a processing-time trigger and stops when ``until``
    returns. By default it runs indefinitely; pass `StreamingQuery.processAllAvailable` to stop
    once a trigger finds no new data. Without ``every_seconds``, it processes the available data
    and stops.
    """

    rows: DataFrame
    every_seconds: int | None = None
    until: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination

    def map(self, transformation: Transformation) -> "LiveFeed":
        """Return a copy of this feed with a row-wise transformation applied."""
        return replace(self, rows=transformation(self.rows))

    def run(
        self,
        handler: BatchHandler,
        state: str,
        output: str | None = None,
        through: Transformation | None = None,
    ) -> None:
        """Call ``handler`` on each batch. ``output`` is the path it writes to by batch number."""
        self.run_writer(
            _build_stream_writer(self.rows, through, handler), state, output
        )

    def run_writer(
        self, writer: DataStreamWriter, state: str, output: str | None = None
    ) -> None:
        """Run a stream writer for these rows using this feed's trigger."""
        _check_output_has_checkpoint(self.rows.sparkSession, output, state)
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        _run_query(writer, state, self.until)


@dataclass(frozen=True)
class ReplayFeed:
    """A feed that replays recorded rows as one micro-batch per ``slot`` value, in ascending order.

    Online models are sensitive to batch boundaries. Deriving them from the data instead of
    processing time makes runs reproducible. Rows are written once, in parallel, to one folder per
    batch. After each batch, the next folder is moved into the stream's input folder and the
    previous one is archived, so a batch can span any number of files and triggers never list
    older batches.

    On resume, ``beyond`` selects the rows not yet recorded, which are added as further batches.
    Late rows for an already processed slot get the next available batch number.
    """

    rows: DataFrame
    slot: Column
    number_from_zero: bool = False
    beyond: Callable[[DataFrame, DataFrame], DataFrame] = (
        lambda df, recorded_df: df.exceptAll(recorded_df)
    )

    @classmethod
    def by_batch_no(cls, lines_df: DataFrame) -> "ReplayFeed":
        """Create a feed that batches lines by their ``batch_no`` column."""
        return cls(lines_df, col("batch_no"))

    @classmethod
    def by_interval(
        cls, messages_df: DataFrame, seconds: int = BATCH_SECONDS
    ) -> "ReplayFeed":
        """Batch messages into epoch-aligned windows by send time, skipping empty windows."""
        return cls(messages_df, interval_start(seconds), True, without_keys_of)

    def map(self, transformation: Transformation) -> "ReplayFeed":
        """Return a copy of this feed with a row-wise transformation applied before batching."""
        return replace(self, rows=transformation(self.rows))

    def run(
        self,
        handler: BatchHandler,
        state: str,
        output: str | None = None,
        through: Transformation | None = None,
    ) -> None:
        """Call ``handler`` on each batch. ``output`` is the path it writes to by batch number."""
        spark = self.rows.sparkSession
        _check_output_has_checkpoint(spark, output, state)
        replay_dir = SharedPath(spark, state) / "replay"
        batches = self._record(replay_dir)
        if not batches:
            return
        slots, batch_dirs = zip(*batches)
        batch_numbers = list(accumulate(slots, lambda prev, slot: max(slot, prev + 1)))

        def enqueue_batch(index: int) -> None:
            if index == len(batch_dirs):
                (replay_dir / f"awaited/{index}").make_folder()
            elif batch_dirs[index].exists():
                batch_dirs[index].rename(replay_dir / f"arrived/{index}")

        def process_and_advance(batch_df: DataFrame, index: int) -> None:
            handler(batch_df, index if self.number_from_zero else batch_numbers[index])
            if (committed_dir := replay_dir / f"arrived/{index - 1}").exists():
                committed_dir.rename(replay_dir / f"done/{index - 1}")
            enqueue_batch(index + 1)

        # If a previous run exhausted its batches, resume with the first batch recorded since.
        enqueue_batch(max(map(int, (replay_dir / "awaited").names()), default=0))
        # Files keep their original modification times, so raise maxFileAge to avoid skipping any.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        stream_df = reader.schema(self.rows.schema).parquet(str(replay_dir / "arrived"))
        writer = _build_stream_writer(stream_df, through, process_and_advance)
        _run_query(writer, state, StreamingQuery.processAllAvailable)

    def _record(self, replay_dir: SharedPath) -> list[tuple[int, SharedPath]]:
        """Record any new rows, and return the slot and original folder of every batch."""
        num_recordings = sum(
            name.startswith(_RECORDING_PREFIX) for name in replay_dir.names()
        )
        df, staging_dir = self.rows, replay_dir.draft()
        if num_recordings:
            reader = df.sparkSession.read.schema(df.schema)
            reader = reader.options(
                recursiveFileLookup=True, pathGlobFilter="*.parquet"
            )
            recorded_df = reader.parquet(str(replay_dir))
            df = self.beyond(df, recorded_df)
        if slots := write_partitions(df, self.slot, staging_dir):
            staging_dir.add_text_file("slots.json", json.dumps(slots))
            staging_dir.rename(replay_dir / f"{_RECORDING_PREFIX}{num_recordings}")
            num_recordings += 1
        return [
            (slot, recording_dir / name)
            for recording_dir in (
                replay_dir / f"{_RECORDING_PREFIX}{i}" for i in range(num_recordings)
            )
            for slot, name in json.loads((recording_dir / "slots.json").read_text())
        ]


Feed = LiveFeed | ReplayFeed


def _build_stream_writer(
    stream_df: DataFrame, through: Transformation | None, handler: BatchHandler
) -> DataStreamWriter:
    updates_df = through(stream_df) if through else stream_df
    return updates_df.writeStream.outputMode("update").foreachBatch(handler)


def _run_query(
    writer: DataStreamWriter, state: str, until: Callable[[StreamingQuery], object]
) -> None:
    query = writer.option("checkpointLocation", f"{state}/{_PROGRESS}").start()
    try:
        until(query)
    finally:
        query.stop()


def _check_output_has_checkpoint(
    spark: SparkSession, output: str | None, state: str
) -> None:
    """Raise ValueError if ``output`` has data but ``state`` has no checkpoint.

    A new query restarts batch numbering, so the existing output would treat its batches as retries.
    """
    if output and not (SharedPath(spark, state) / _PROGRESS).exists():
        if SharedPath(spark, output).names():
            raise ValueError(
                f"{output} was written by a stream whose state is not in {state}"
            )
