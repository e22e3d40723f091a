"""The invoice message topic, backed by either Kafka or Parquet files of message envelopes.

Both backends return rows in `ENVELOPE_SCHEMA`. Rows to publish need ``payload``,
``src_partition`` and ``src_offset`` columns; any others are trace columns that record lineage.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit, struct
from pyspark.sql.types import DataType

from tillstream.runtime import shuffle_partitions
from tillstream.schemas import ENVELOPE_SCHEMA, KEY, TOPIC_NAME, build_schema
from tillstream.sources.paths import SharedPath, stream_parquet

# Session settings that limit micro-batch size, so that a backlog is processed incrementally.
BATCH_BYTES_SETTING = "spark.tillstream.batch.bytes"
BATCH_BYTES = str(4 << 30)
BATCH_MESSAGES_SETTING = "spark.tillstream.batch.messages"
BATCH_MESSAGES = "50000000"

# Kafka's codes for a producer-assigned timestamp and for a partition's earliest offset.
_CREATE_TIME_TIMESTAMP_TYPE = 0
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder or file. ``options`` configure the file stream source."""

    spark: SparkSession
    path: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def partition_count(self) -> int:
        """Return the number of partitions to publish to, by default the shuffle partition count."""
        return self.partitions or shuffle_partitions(self.spark)

    def create(self) -> None:
        """Create the topic folder so that a stream can subscribe before anything is published."""
        SharedPath(self.spark, self.path).make_folder()

    def starting_after(self, offsets: Mapping[int, int]) -> "FolderTopic":
        """Return self, as file sources cannot seek. Filter on offset instead to skip row groups."""
        return self

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""
        return self.read_traced()

    def read_traced(self, **trace_fields: DataType) -> DataFrame:
        """Read the published envelopes along with the given trace columns."""
        reader = self.spark.read.schema(build_schema(ENVELOPE_SCHEMA, **trace_fields))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream messages from the earliest offset, limiting micro-batch size by default."""
        options = {"recursiveFileLookup": "true", **self.options}
        if bounded and "maxFilesPerTrigger" not in options:
            max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
            options.setdefault("maxBytesPerTrigger", max_bytes)
        return stream_parquet(self.spark, self.path, ENVELOPE_SCHEMA, **options)

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Append messages with null keys after the topic's highest offset.

        With a ``label``, the write is atomic and is skipped if that label was already published.
        """
        folder = SharedPath(self.spark, self.path)
        if label and (folder / label).exists():
            return
        envelopes_df = messages_df.select(
            col("src_partition").cast("bigint"),
            (col("src_offset").cast("bigint") + self._next_offset()).alias(
                "src_offset"
            ),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            col("payload").cast("binary").alias("msg_value"),
            current_timestamp().alias("broker_ts"),
            lit(_CREATE_TIME_TIMESTAMP_TYPE).alias("ts_type"),
            *_trace_columns(messages_df),
        )
        target = folder.draft() if label else folder
        envelopes_df.write.mode("append").parquet(str(target))
        if label:
            target.rename(folder / label)

    def _next_offset(self) -> int:
        if not SharedPath(self.spark, self.path).names():
            return 0
        return self.read().selectExpr("coalesce(max(src_offset) + 1, 0)").first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector, which ``options`` configure."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None

    def partition_count(self) -> int:
        """Return the configured partition count. The connector cannot fetch it from the brokers."""
        if not self.partitions:
            raise ValueError(
                f"publishing needs the number of partitions of topic {self.name}"
            )
        return self.partitions

    def create(self) -> None:
        """Do nothing; topic creation is left to the brokers and their administrators."""

    def starting_after(self, offsets: Mapping[int, int]) -> "KafkaTopic":
        """Return a topic starting after ``offsets``; other partitions use their earliest offset.

        The connector needs a starting offset for every partition, so set ``partitions`` if the
        highest-numbered ones are missing from ``offsets``.
        """
        next_offsets = {p: offset + 1 for p, offset in offsets.items() if p >= 0}
        if not next_offsets:
            return self
        partition_ids = range(self.partitions or max(next_offsets) + 1)
        offsets_json = json.dumps(
            {
                self.name: {
                    p: next_offsets.get(p, _EARLIEST_OFFSET) for p in partition_ids
                }
            }
        )
        return replace(self, options={"startingOffsets": offsets_json, **self.options})

    def source_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset and split hot partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all messages from the starting to the latest offset."""
        return from_kafka(self.spark.read.load(format="kafka", **self.source_options()))

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream messages from the starting offset, limiting micro-batch size by default."""
        options = self.source_options()
        if bounded:
            max_offsets = self.spark.conf.get(BATCH_MESSAGES_SETTING, BATCH_MESSAGES)
            options.setdefault("maxOffsetsPerTrigger", max_offsets)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Send messages with null keys and block until the brokers acknowledge them all.

        Spark's Kafka sink is at-least-once, and the brokers cannot deduplicate by ``label``.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        to_kafka(messages_df).write.save(format="kafka", **{**options, **self.options})


Topic = FolderTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the envelope schema."""
    return kafka_df.selectExpr(
        "bigint(`partition`) AS src_partition",
        "`offset` AS src_offset",
        "topic",
        "key AS msg_key",
        "value AS msg_value",
        "`timestamp` AS broker_ts",
        "timestampType AS ts_type",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema, preserving order, with trace columns as headers."""
    headers = [
        struct(lit(name), col(name).cast("string").cast("binary"))
        for name in _trace_columns(messages_df)
    ]
    return messages_df.select(
        col("src_partition").cast("int").alias("partition"),
        col("payload").cast("binary").alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


def _trace_columns(messages_df: DataFrame) -> list[str]:
    return [name for name in messages_df.columns if name not in (*KEY, "payload")]
