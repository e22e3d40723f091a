"""A folder table with one current row per key, used as an upsert sink for streaming results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from tillstream.runtime import with_batch_number
from tillstream.schemas import LONG, build_schema
from tillstream.sources.folder_table import FolderTable

COMPACTION_THRESHOLD = 32

_COMPACTED = "merged"


class KeyedTable:
    """A merge-on-read table: upserts only append, and reads return the latest row per key.

    Every ``merge_after`` batches, the small per-batch parts are compacted into one. Previously
    compacted parts are skipped so that batch cost does not grow with table size; use `compact`
    for a full compaction. Batch numbers must increase, and a retried batch is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: list[str],
        merge_after: int = COMPACTION_THRESHOLD,
    ):
        self._schema = schema
        self._key = key
        self._merge_after = merge_after
        self._changes = FolderTable(spark, path, build_schema(schema, changed_in=LONG))

    def opened_in(self, spark: SparkSession) -> "KeyedTable":
        return KeyedTable(
            spark, self._changes.path, self._schema, self._key, self._merge_after
        )

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Insert or update rows by key. ``updates_df`` must have one row per key."""
        changelog = self._changes
        delta_parts = [
            part for part in changelog.own_parts() if not part.endswith(_COMPACTED)
        ]
        if len(delta_parts) >= self._merge_after and not changelog.holds(batch_no):
            base_parts = [part for part in changelog.parts() if part not in delta_parts]
            changelog.replace(
                self._latest(changelog.read(delta_parts)),
                _COMPACTED,
                keeping=base_parts,
            )
        changelog.append_changes(
            with_batch_number(updates_df, "changed_in", batch_no), batch_no
        )

    def compact(self) -> None:
        """Keep only the latest row per key. Run this while the stream is stopped."""
        self._changes.replace(self._latest(self._changes.read()), _COMPACTED)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._changes.parts()
        changes_df = self._changes.read(parts)
        return (self._latest(changes_df) if len(parts) > 1 else changes_df).select(
            self._schema.names
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_cols = (name for name in changes_df.columns if name not in self._key)
        agg_exprs = (max_by(name, "changed_in").alias(name) for name in value_cols)
        return changes_df.groupBy(*self._key).agg(*agg_exprs)
