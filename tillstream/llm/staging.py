"""Spark helpers for the corpus operators: table staging, code distribution and input cleanup."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from tillstream.sources.paths import SharedPath, run_folder

BROADCAST_ROWS = 1_000_000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage as zstd-compressed Parquet and read it back.

    The data is computed once and survives executor loss. Adaptive query execution can also split
    skewed keys in a join with a staged table, which it can't do when one side is an aggregate.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width rows if its row count is low enough."""
    return broadcast(staged_df) if staged_df.count() <= BROADCAST_ROWS else staged_df


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and can't collide."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so they can import it without installing it."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = SharedPath(spark, run_folder(spark, "code"))
    name = f"sources-{uuid4().hex}.zip"
    folder.add_file(name, archive.getvalue())
    context.addPyFile(str(folder / name))
    _shipped_contexts.add(context)
