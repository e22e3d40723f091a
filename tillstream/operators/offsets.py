"""Track topic offsets in the serving tables: high-water marks, membership and gaps.

Offset sets are stored as bitmaps, with one 64-bit word per row covering 64 consecutive offsets.
Offsets are nearly dense, so a bitmap is much cheaper to shuffle and store than individual keys.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    zeroifnull,
)

from tillstream.operators.joins import join_lookup
from tillstream.schemas import LONG, build_schema
from tillstream.sources.paths import materialize

BROADCAST_WORDS = 1_000_000
WORD_KEY = ["src_partition", "word"]
OFFSET_BITMAP_SCHEMA = build_schema(src_partition=LONG, word=LONG, bits=LONG)

_WORD_SHIFT = 6
_WORD_SIZE = 1 << _WORD_SHIFT
_LAST_BIT = _WORD_SIZE - 1
_WORD = f"shiftright(src_offset, {_WORD_SHIFT}) AS word"
_BIT = f"shiftleft(1L, int(src_offset & {_LAST_BIT}))"

# Open-ended gaps are merged in progressively larger offset blocks, then across the whole partition.
_BLOCK_SHIFTS = (13, 28)

# A gap starts after bit ``low`` of a word (-1 at the start of the word). Its ``size`` is the number
# of trailing zeros in ``rest``, the stored bits above ``low``.
_IS_GAP_START = "low = -1 OR (shiftrightunsigned(stored_bits, low) & 3) = 1"
_REMAINING_BITS = f"if(low = {_LAST_BIT}, 0L, shiftrightunsigned(stored_bits, low + 1))"
_GAP_SIZE = f"least(nvl(bit_count(~rest & try_subtract(rest, 1L)), {_LAST_BIT}), {_LAST_BIT} - low)"
_RETAINED_BITS = (
    f"shiftleft(shiftrightunsigned(topic_bits, low + 1), {_WORD_SIZE} - size)"
)


def build_offset_bitmap(rows: DataFrame) -> DataFrame:
    """Build a bitmap of the message keys in ``rows``. Keys are deduplicated before the shuffle."""
    return rows.groupBy("src_partition", expr(_WORD)).agg(
        expr(f"bit_or({_BIT}) AS bits")
    )


def with_membership(rows: DataFrame, bitmap_df: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: whether the message key is in ``bitmap_df`` (see `build_offset_bitmap`)."""
    joined_df = rows.selectExpr("*", _WORD).join(bitmap_df, WORD_KEY, "left")
    return joined_df.selectExpr(
        *rows.columns, f"(zeroifnull(bits) & {_BIT}) <> 0 AS {name}"
    )


def join_offset_bitmap(rows: DataFrame, bitmap_df: DataFrame) -> DataFrame:
    """Inner-join ``rows`` to the bitmap words containing their key, adding the bitmap's extra columns."""
    joined_df = rows.selectExpr("*", _WORD).join(bitmap_df, WORD_KEY)
    return joined_df.filter(f"(bits & {_BIT}) <> 0").drop("word", "bits")


def without_keys_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``others`` on the message key."""
    flagged_df = with_membership(rows, build_offset_bitmap(others), "is_shared")
    return flagged_df.filter("NOT is_shared").drop("is_shared")


def semi_join_on_message_key(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``others`` on the message key, filtering ``rows`` before any shuffle.

    A small bitmap is broadcast. Otherwise, rows are pruned before the join to the offset range
    that ``others`` covers in each topic partition.
    """
    bitmap_df = materialize(build_offset_bitmap(others), "offset-words")
    if bitmap_df.count() <= BROADCAST_WORDS:
        bitmap_df = broadcast(bitmap_df)
    else:
        word_bounds = expr("min(word) AS first_word"), expr("max(word) AS last_word")
        with_bounds_df = join_lookup(
            rows, bitmap_df.groupBy("src_partition").agg(*word_bounds), "src_partition"
        )
        word_index = shiftright("src_offset", _WORD_SHIFT)
        is_in_range = word_index.between(col("first_word"), col("last_word"))
        rows = with_bounds_df.filter(is_in_range).select(rows.columns)
    return (
        with_membership(rows, bitmap_df, "is_shared")
        .filter("is_shared")
        .drop("is_shared")
    )


def is_above_offsets(max_offsets: Mapping[int, int]) -> Column:
    """Return a pushdown predicate for messages above their partition's offset in ``max_offsets``."""
    if not max_offsets:
        return lit(True)
    predicates = (
        f"src_partition = {partition} AND src_offset > {offset}"
        for partition, offset in max_offsets.items()
    )
    return ~col("src_partition").isin(list(max_offsets)) | expr(" OR ".join(predicates))


def highest_offsets(stored_df: DataFrame) -> DataFrame:
    """Return the highest offset in ``stored_df`` per topic partition, as ``stored_offset``."""
    return stored_df.groupBy("src_partition").agg(
        F.max("src_offset").alias("stored_offset")
    )


def with_unread_flag(messages: DataFrame, max_offsets_df: DataFrame) -> DataFrame:
    """Add ``is_unread``: whether a message is past its partition's offset from `highest_offsets`."""
    joined_df = join_lookup(messages, max_offsets_df, "src_partition")
    is_unread = expr("stored_offset IS NULL OR src_offset > stored_offset")
    return joined_df.withColumn("is_unread", is_unread).drop("stored_offset")


def find_offset_gaps(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Find the gaps between stored offsets and count the messages the topic still retains in each.

    Both inputs are reduced to bitmaps before the shuffle. Gaps inside a word need no merging. Each
    word has at most two open-ended gaps, which are merged with their neighbours block by block, so
    no task sorts a whole partition and a long gap is never expanded into individual offsets.
    """
    gaps_df = _find_gaps_within_words(stored_df, deliveries_df)
    is_closed = expr("after IS NOT NULL AND before IS NOT NULL")
    closed_gap_dfs = [gaps_df.filter(is_closed)]
    for block in [*(shiftright("position", shift) for shift in _BLOCK_SHIFTS), lit(0)]:
        gaps_df = _merge_open_gaps(gaps_df.filter(~is_closed), block)
        closed_gap_dfs.append(gaps_df.filter(is_closed))
    return (
        reduce(DataFrame.unionByName, closed_gap_dfs)
        .filter("before - 1 > after")
        .selectExpr(
            "src_partition",
            "after + 1 AS gap_start",
            "before - 1 AS gap_end",
            "before - after - 1 AS gap_size",
            "held AS replayable",
        )
    )


def _find_gaps_within_words(
    stored_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Find each word's gaps, with exclusive bounds ``after`` and ``before`` and retained count ``held``."""

    def select_offset_bits(rows: DataFrame, name: str) -> DataFrame:
        return rows.selectExpr("src_partition", _WORD, f"{_BIT} AS {name}")

    bitmap_df = (
        select_offset_bits(stored_df, "stored_bits")
        .unionByName(
            select_offset_bits(deliveries_df, "topic_bits"), allowMissingColumns=True
        )
        .groupBy(*WORD_KEY)
        .agg(
            *(
                zeroifnull(bit_or(name)).alias(name)
                for name in ("stored_bits", "topic_bits")
            )
        )
    )
    return (
        bitmap_df.withColumn("position", shiftleft("word", _WORD_SHIFT))
        .selectExpr("*", f"explode(sequence(-1, {_LAST_BIT})) AS low")
        .filter(_IS_GAP_START)
        .selectExpr("*", f"{_REMAINING_BITS} AS rest")
        .selectExpr("*", f"{_GAP_SIZE} AS size")
        .selectExpr(
            "src_partition",
            "position",
            "if(low = -1, NULL, position + low) AS after",
            "if(rest = 0, NULL, position + (low + 1 + size)) AS before",
            f"if(size = 0, 0L, bit_count({_RETAINED_BITS})) AS held",
        )
    )


def _merge_open_gaps(open_gaps_df: DataFrame, block: Column) -> DataFrame:
    """Merge the open-ended gaps in each block that follow the same stored offset."""
    running_window = (
        Window.partitionBy("src_partition", "block")
        .orderBy("position", asc_nulls_first("after"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        open_gaps_df.withColumn("block", block)
        .withColumn("after", F.max("after").over(running_window))
        .groupBy("src_partition", "block", "after")
        .agg(
            F.min("position").alias("position"),
            F.max("before").alias("before"),
            F.sum("held").alias("held"),
        )
        .drop("block")
    )
