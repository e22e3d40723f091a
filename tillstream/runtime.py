"""Helpers for running Spark work: scoped caching, concurrent actions and bounded collects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_ROWS_PER_TASK = 100_000

_STATE_STORE = "spark.sql.streaming.stateStore"

# Cached batches are short-lived, so let adaptive execution size their partitions and skip column
# compression. Streaming state uses RocksDB with disk preallocation disabled, and changelog
# checkpointing so that each batch writes only its changes.
_TUNING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def tuned_session(spark: SparkSession) -> SparkSession:
    """Create a separate streaming session with the config of ``spark`` over tuned defaults."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (_TUNING_CONF | spark.conf.getAll).items():
        if inherited_conf.get(name) != value:
            # The config can include application-level settings, which a session cannot modify.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised. They inherit the caller's job group, so
    stopping a stream cancels them too.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
    return [future.result() for future in futures]


def force_evaluation(rows: DataFrame) -> None:
    """Fully evaluate ``rows`` with a no-op write, so that a stream's state store commits."""
    rows.write.format("noop").mode("append").save()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, such as cluster centres; raise if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_batch_number(rows: DataFrame, column_name: str, batch_no: int) -> DataFrame:
    """Add a batch number column, avoiding a plain literal that would force codegen per batch."""
    return rows.selectExpr("*", f"explode(array({batch_no}L)) AS {column_name}")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return a task count, capped at `shuffle_partitions`, for a shuffle Spark can't coalesce."""
    target_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return min(shuffle_partitions(spark), target_tasks)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and therefore share its local disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
