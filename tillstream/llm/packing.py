"""Pack documents into training sequences, splitting only those longer than one sequence.

Only the histogram of piece lengths is collected to the driver. The resulting plan has one slot
per piece, and the n-th piece of a given length is assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.llm.batches import Ragged, split_batches
from tillstream.llm.packing_plan import Configuration, plan_sequences
from tillstream.llm.staging import select_id_and_text, ship_library, stage
from tillstream.llm.tokens import document_encoder
from tillstream.runtime import collect_bounded, shuffle_partitions, create_local_df

_BUCKETS_PER_TASK = 8


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Only the first piece can be shorter than ``capacity``.
    Null or empty text produces one piece containing just the end id. Duplicate rows and rows with
    a null id are kept. Other columns are ignored, and an empty input produces an empty result.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids = document_encoder(tokenizer_path).encode(batch["text"], end_id)
            piece_counts = -(-ids.sizes // capacity)
            row = np.repeat(np.arange(len(batch)), piece_counts)
            piece = np.arange(len(row)) - (np.cumsum(piece_counts) - piece_counts)[row]
            start = np.maximum(
                0, ids.sizes[row] - (piece_counts[row] - piece) * capacity
            )
            pieces = Ragged(
                ids.values, np.append(ids.bounds[row] + start, len(ids.values))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": pieces.sizes,
                    "token_ids": pieces.as_binary(),
                }
            )

    ship_library(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    pass through, but any existing ``sequence_id`` or ``offset`` is replaced. Pieces of equal length
    are bucketed by a hash of their id, so the result doesn't depend on input row order.
    """
    spark = pieces.sparkSession
    pieces = stage(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "piece lengths")
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")

    schema = "length long, first long, stop long, copies long, sequence long, base long"
    slots = _slot_runs(plan_sequences(histogram, capacity))
    slots_df = broadcast(create_local_df(spark, slots, StructType.fromDDL(schema)))
    return (
        _rank_within_length(pieces, histogram)
        .join(slots_df, "length")
        .filter("first <= rank AND rank < stop")
        .selectExpr(
            "row.*",
            "sequence + (rank - first) div copies AS sequence_id",
            "base + (rank - first) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _slot_runs(plan: dict[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and first slot position for each length in each configuration."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for configuration, uses in plan.items():
        offset = 0
        for length, copies in configuration:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * uses, copies, sequence_id, offset
            next_rank[length] += copies * uses
            offset += copies * length
        sequence_id += uses


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and ``rank`` within that length.

    Frequent lengths are split into buckets in proportion to their counts. There is at most one
    bucket per length plus a few per task, and only the bucket sizes are collected.
    """
    spark = pieces.sparkSession
    bucket_size = (
        sum(histogram.values()) // (_BUCKETS_PER_TASK * shuffle_partitions(spark)) + 1
    )
    num_buckets = np.ones(max(histogram, default=0) + 1, np.int64)
    num_buckets[list(histogram)] = [
        -(-count // bucket_size) for count in histogram.values()
    ]
    bucket = pmod(
        xxhash64("doc_id", "piece"), get(lit(num_buckets), col("length").cast("int"))
    )
    bucketed_df = pieces.select(struct("*").alias("row"), "length", bucket.alias("lot"))

    next_rank: Counter[int] = Counter()
    offsets = []
    for length, bucket_id, count in sorted(
        bucketed_df.groupBy("length", "lot").count().collect()
    ):
        offsets.append((length, bucket_id, next_rank[length]))
        next_rank[length] += count
    offsets_df = create_local_df(
        spark, offsets, StructType.fromDDL("length long, lot long, before long")
    )
    window = Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
    return bucketed_df.join(broadcast(offsets_df), ["length", "lot"]).select(
        "row", "length", (col("before") + row_number().over(window) - 1).alias("rank")
    )
