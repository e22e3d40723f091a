"""Folder-backed Parquet tables with atomic, idempotent writes."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.offsets import semi_join_on_message_key, without_keys_of
from tillstream.runtime import force_evaluation, create_local_df
from tillstream.schemas import KEY
from tillstream.sources.paths import SharedPath

BatchLabel = int | str

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_UNPARTITIONED_NAME = "all"
_LINKED_FILES_MANIFEST = "adopted.txt"
_ROWS_PER_FILE = 2_000_000


class VersionedFolder:
    """A folder of numbered version subfolders, where the highest number is the current version.

    Each overwrite creates a new version, so an interrupted run leaves existing data intact and
    concurrent readers are unaffected. Old versions are left to the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = SharedPath(spark, path)
        self._known: int | None = None

    def current(self) -> SharedPath:
        """Return the latest version's path, which does not exist until the first write."""
        return self._path(self._highest())

    def following(self) -> SharedPath:
        """Return the next version's path. Renaming a staging folder to it commits the version."""
        return self._path(self._highest() + 1)

    def exist(self) -> bool:
        """Return whether at least one version exists."""
        return any(map(_VERSION_PATTERN.fullmatch, self.folder.names()))

    def _highest(self) -> int:
        """Find the latest version from the cached one, so long streams avoid full listings."""
        if self._known is None or not self._path(self._known).exists():
            self._known = self._highest_listed()
        while self._path(self._known + 1).exists():
            self._known += 1
        return self._known

    def _highest_listed(self) -> int:
        names = self.folder.names()
        if unexpected := [
            name for name in names if not _VERSION_PATTERN.fullmatch(name)
        ]:
            raise ValueError(
                f"{self.folder} holds {unexpected[0]}, which is not a version folder"
            )
        return max((int(name[1:]) for name in names), default=0)

    def _path(self, version: int) -> SharedPath:
        return self.folder / f"v{version:08d}"


class FolderTable:
    """A table laid out as ``<path>/<version>/batch-<label>/*.parquet``.

    Batches are committed atomically and appending an existing label is a no-op, which makes
    micro-batch retries idempotent. Only one writer at a time is supported.

    A version can also reference external files and folders, such as those of an earlier version,
    so an update only rewrites the affected files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._versions = VersionedFolder(spark, path)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `parts`. Later writes do not affect it."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def parts(self) -> list[str]:
        """Return the data paths that make up the current version."""
        return self.linked_parts() + self.own_parts()

    def linked_parts(self) -> list[str]:
        manifest = self._versions.current() / _LINKED_FILES_MANIFEST
        return manifest.read_text().split("\n") if manifest.exists() else []

    def own_parts(self) -> list[str]:
        version = self._versions.current()
        return [
            str(version / name)
            for name in version.names()
            if name != _LINKED_FILES_MANIFEST
        ]

    def opened_in(self, spark: SparkSession) -> "FolderTable":
        return FolderTable(spark, self.path, self.schema)

    def is_new(self) -> bool:
        """Return True if the table has never been written to."""
        return not self._versions.current().exists()

    def holds(self, batch: BatchLabel) -> bool:
        return (self._versions.current() / _batch_folder_name(batch)).exists()

    def append(self, rows: DataFrame, batch: BatchLabel) -> None:
        """Append ``rows`` unless this batch is already committed."""
        target = self._versions.current() / _batch_folder_name(batch)
        if not target.exists():
            self._write_draft(rows).rename(target)

    def append_changes(self, rows: DataFrame, batch: BatchLabel) -> None:
        """Append a stateful stream's output, which must be evaluated even if already committed."""
        if self.holds(batch):
            force_evaluation(rows)
        else:
            self.append(rows, batch)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose message key is not already in the table."""
        self.append(without_keys_of(rows, self.read()), uuid4().hex)

    def replace(
        self,
        rows: DataFrame,
        batch: BatchLabel = _UNPARTITIONED_NAME,
        keeping: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``, retaining the paths in ``keeping``.

        ``rows`` may be derived from the table's current contents.
        """
        self._publish_version(self._write_draft(rows), batch, keeping)

    def drop_keys(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given message keys."""
        self.exchange(keys_df, create_local_df(self.spark, [], self.schema))

    def exchange(self, removed: DataFrame, added: DataFrame) -> None:
        """Atomically delete the rows whose message key is in ``removed`` and insert ``added``.

        A key-only scan finds the affected files, and only those are rewritten. The output is
        sorted by key so that later updates also touch few files.
        """
        parts, affected_files = self.parts(), set()
        if parts:
            keys_df = self.read(parts).select(*KEY, "_metadata.file_path")
            paths_df = (
                semi_join_on_message_key(keys_df, removed)
                .select("file_path")
                .distinct()
            )
            affected_files = {_normalize_path(path) for [path] in paths_df.collect()}
        files = set(map(_normalize_path, self.read(parts).inputFiles()))
        if not affected_files <= files:
            raise ValueError(
                f"{min(affected_files - files)} is not among the files of {self.path}"
            )
        retained_df = without_keys_of(self.read(sorted(affected_files)), removed)
        merged_df = retained_df.unionByName(added.select(*self.schema.names))
        self.replace(_sort_by_key(merged_df), keeping=sorted(files - affected_files))

    def compact(self) -> None:
        """Rewrite the table into large files sorted by key, leaving no linked files."""
        self.replace(_sort_by_key(self.read()))

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data as the table contents without copying or modifying it."""
        staging_dir = self._versions.folder.draft()
        staging_dir.add_text_file(_LINKED_FILES_MANIFEST, parquet_path)
        staging_dir.rename(self._versions.following())

    @staticmethod
    def write_split(
        rows: DataFrame,
        partition_col: str,
        tables: Mapping[str, "FolderTable"],
        batch: BatchLabel | None = None,
    ) -> None:
        """Route each row to the table for its ``partition_col`` value, in a single pass.

        If ``batch`` is given, append to the tables that have not committed it yet. Otherwise,
        overwrite every table. All tables must be on the same file system.
        """
        if batch is not None:
            tables = {
                value: table
                for value, table in tables.items()
                if not table.holds(batch)
            }
        if not tables:
            return
        staging_dir = next(iter(tables.values()))._versions.folder.draft()
        rows.write.partitionBy(partition_col).parquet(str(staging_dir))
        for value, table in tables.items():
            partition_dir = staging_dir / f"{partition_col}={value}"
            partition_dir.make_folder()
            if batch is None:
                table._publish_version(partition_dir, _UNPARTITIONED_NAME)
            else:
                partition_dir.rename(
                    table._versions.current() / _batch_folder_name(batch)
                )

    def _write_draft(self, rows: DataFrame) -> SharedPath:
        staging_dir = self._versions.folder.draft()
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        writer = rows.selectExpr(*cast_exprs).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.parquet(str(staging_dir))
        return staging_dir

    def _publish_version(
        self, data_dir: SharedPath, batch: BatchLabel, linked_paths: Sequence[str] = ()
    ) -> None:
        staging_dir = self._versions.folder.draft()
        if linked_paths:
            staging_dir.add_text_file(_LINKED_FILES_MANIFEST, "\n".join(linked_paths))
        data_dir.rename(staging_dir / _batch_folder_name(batch))
        staging_dir.rename(self._versions.following())


def _sort_by_key(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY)


def _normalize_path(uri: str) -> str:
    """Normalize the URI variants that Spark reports to a single form its readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


def _batch_folder_name(batch: BatchLabel) -> str:
    return f"batch-{batch}"
