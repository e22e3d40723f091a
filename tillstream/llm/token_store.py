"""Store a corpus as entropy-coded token ids, sorted by document id.

A store is a directory of three tables. Parquet is only the container format: it lets Spark write
and split the tables on any file system and commit each task exactly once.

``frequencies``  the corpus-wide token frequency table used to encode all blocks
``blocks``       rANS blocks of whole documents, with their ids, lengths and checkpoints
``shards``       the starting token offset of each shard; written last to mark the store complete
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm import rans
from tillstream.llm.batches import Ragged, split_batches
from tillstream.llm.staging import select_id_and_text, ship_library, stage
from tillstream.llm.tokens import document_encoder, load_tokenizer
from tillstream.runtime import create_local_df

BLOCK_TOKENS = 1 << 21

_FREQUENCIES_SCHEMA = "frequencies array<long>"
_SHARDS_SCHEMA = "shard int, shard_start long"
_BLOCKS_SCHEMA = """shard int, block_start long, n_tokens long, doc_ids array<long>, lengths array<long>,
    checkpoints array<struct<position: long, states: binary, n_tokens: long, crc32: long>>,
    words binary"""

# Blocks are few, large and already compressed, so flush each row group after only a few rows.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new token store at ``path``.

    Null or empty text is stored as ``end_id`` alone. Documents are never split across blocks, so a
    block can exceed ``block_tokens``. Every row is stored: null ids sort first, and duplicate ids
    are ordered by a hash of their tokens. Other columns are ignored. Empty input produces an
    empty store.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    vocab_size = max(end_id, *load_tokenizer(tokenizer_path).get_vocab().values()) + 1
    dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    tokenize = partial(
        _tokenize, tokenizer_path=tokenizer_path, end_id=end_id, dtype=dtype
    )
    tokens_df = stage(
        select_id_and_text(docs_df).mapInArrow(tokenize, "doc_id long, ids binary"),
        "token-ids",
    )
    freq_table = rans.FrequencyTable.from_counts(
        _count_tokens(tokens_df, vocab_size, dtype)
    )
    freq_df = create_local_df(
        spark, [[freq_table.frequencies]], StructType.fromDDL(_FREQUENCIES_SCHEMA)
    )
    freq_df.write.parquet(f"{path}/frequencies")

    (
        tokens_df.withColumn("tie", xxhash64("ids"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(spark_partition_id().alias("shard"), "doc_id", "ids")
        .mapInArrow(_make_block_writer(freq_table, dtype, block_tokens), _BLOCKS_SCHEMA)
        .write.options(**_BLOCK_WRITE_OPTIONS)
        .parquet(f"{path}/blocks")
    )

    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    shard_sizes = dict(sorted(blocks_df.groupBy("shard").sum("n_tokens").collect()))
    shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    create_local_df(
        spark, shard_starts, StructType.fromDDL(_SHARDS_SCHEMA)
    ).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store, decoding its blocks in parallel. A corrupt block fails the job.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit).
    """
    ship_library(spark)
    [[frequencies]] = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").collect()
    )
    freq_table = rans.FrequencyTable(np.array(frequencies))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                block = rans.Block(row["checkpoints"].as_py(), row["words"].as_py())
                bounds = np.concatenate([[0], np.cumsum(row["lengths"].values)])
                yield pa.record_batch(
                    {
                        "doc_id": row["doc_ids"].values,
                        "start": row["start"].as_py() + bounds[:-1],
                        "n_tokens": row["lengths"].values,
                        "token_ids": Ragged(
                            rans.decode_block(block, freq_table), bounds
                        ).as_binary(),
                    }
                )

    # Small enough to broadcast: there is one shard per task that wrote the store.
    shards_df = broadcast(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"))
    return (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(shards_df, "shard")
        .withColumn("start", col("shard_start") + col("block_start"))
        .mapInArrow(
            decode_blocks, "doc_id long, start long, n_tokens long, token_ids binary"
        )
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, bounds = document_encoder(tokenizer_path).encode(batch["text"], end_id)
        downcast_ids = Ragged(ids.astype(dtype), bounds)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": downcast_ids.as_binary()}
        )


def _count_tokens(tokens_df: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    """Count each token id in the corpus. Each task emits one partial count per id it has seen."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            local_counts += np.bincount(
                Ragged.of_bytes(batch["ids"], dtype).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _make_block_writer(
    freq_table: rans.FrequencyTable, dtype: np.dtype, block_tokens: int
):
    """Return a ``mapInArrow`` function that encodes a sorted partition as consecutive blocks."""
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_start = 0
        for batch in _rebatch_by_bytes(batches, block_tokens * dtype.itemsize):
            ids = Ragged.of_bytes(batch["ids"], dtype)
            header = {
                "shard": batch["shard"][0].as_py(),
                "block_start": block_start,
                "n_tokens": len(ids.values),
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": ids.sizes,
            }
            block = rans.encode_block(ids.values, freq_table)
            yield pa.RecordBatch.from_pylist([header | block._asdict()], schema)
            block_start += len(ids.values)

    return encode_blocks


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row that brings its ``ids`` to ``target_bytes``."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            num_rows = min(
                len(batch), int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)
