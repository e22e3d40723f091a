"""Path helpers for Hadoop-compatible file systems, and shared storage for intermediate data."""

import logging
import tempfile
from functools import cache
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstream.runtime import is_local_mode

logger = logging.getLogger(__name__)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


class SharedPath:
    """A file or folder accessed through the session's Hadoop FileSystem API.

    Output is committed by writing to a hidden staging path and renaming it. This requires the same
    atomic rename that streaming checkpoints rely on. Nothing is ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, path: "str | SharedPath"):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme of the resolved file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or [] if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> "SharedPath":
        """Return a unique staging path in this folder that is hidden from readers."""
        return self / f"_drafts/{uuid4().hex}"

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(str(target))
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not rename {self} to {target}")

    def add_text_file(self, name: str, text: str) -> None:
        self.add_file(name, text.encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this folder."""
        staging_file = self.draft()
        fs, path = staging_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        staging_file.rename(self / name)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    Falls back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tillstream-')}"


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a single job run."""
    path = f"{get_shared_folder(spark).rstrip('/')}/tillstream/{prefix}-{uuid4().hex}"
    logger.info("Writing to %s", path)
    return path


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to durable shared storage and read them back to avoid recomputation."""
    spark = rows.sparkSession
    path = run_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_partitions(
    rows: DataFrame, partition_expr: Column, folder: SharedPath
) -> list[tuple[int, str]]:
    """Write ``rows`` partitioned by ``partition_expr``; return sorted (value, folder name) pairs.

    Rebalancing minimizes the files per partition and splits large partitions across tasks.
    """
    rebalanced_df = rows.withColumn("slice", partition_expr).hint(
        "rebalance", col("slice")
    )
    rebalanced_df.write.partitionBy("slice").parquet(str(folder))
    return sorted((int(name.removeprefix("slice=")), name) for name in folder.names())


def with_source_file(rows: DataFrame) -> DataFrame:
    """Add a ``source_file`` column with each row's input path to a Parquet table or stream."""
    return rows.selectExpr("*", "_metadata.file_path AS source_file")


def columns_absent_from_files(rows: DataFrame) -> set[str]:
    """Return the declared columns that are null-filled because no ``source_file`` contains them."""
    if "source_file" not in rows.columns:
        return set()
    files = [
        unquote(path) for [path] in rows.select("source_file").distinct().collect()
    ]
    source_df = (
        rows.sparkSession.read.parquet(*files, mergeSchema=True) if files else rows
    )
    return set(rows.columns) - {"source_file", *source_df.columns}


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet folder or file as a stream, picking up new files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")
