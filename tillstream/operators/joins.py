"""Joins that keep partitions balanced when join keys are skewed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from tillstream.runtime import shuffle_partitions, create_local_df
from tillstream.schemas import KEY

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 << 20
MAX_SALTS = 256
HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 10_000

_HOT_KEY_SAMPLE_FRACTION = 0.01


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per join key, such as a topic partition.

    Uses a broadcast join if the lookup is within the row and byte limits. Otherwise uses a salted
    join, which replicates the lookup for each salt and spreads every key's rows across the salts.
    """
    spark = df.sparkSession
    lookup_head = lookup_df.limit(broadcast_rows + 1).toArrow()
    if lookup_head.num_rows <= broadcast_rows and lookup_head.nbytes <= BROADCAST_BYTES:
        return df.join(
            broadcast(spark.createDataFrame(lookup_head, lookup_df.schema)), on, "left"
        )

    num_salts = min(shuffle_partitions(spark), MAX_SALTS)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "salt"], "left").drop(
        "salt"
    )


class HotKeySplit(NamedTuple):
    """Rows split by whether their key is hot, plus the hot keys with a broadcast hint."""

    ordinary: DataFrame
    hot: DataFrame
    hot_keys: DataFrame


def split_hot_keys(df: DataFrame, key_cols: list[str]) -> HotKeySplit:
    """Split off the rows whose key would skew a shuffle. Detection reads only ``key_cols``.

    Only the `MAX_HOT_KEYS` most frequent keys can be hot, so they fit in a broadcast and no other
    key holds a significant share of the rows. If there are none, Spark prunes the hot branch. Hot
    keys are detected by sampling, which affects how a row is processed but not the result.
    """
    sample_df = df.select(*key_cols).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(*key_cols).agg(
        (count("*") / _HOT_KEY_SAMPLE_FRACTION).alias("key_rows")
    )
    frequent_keys_df = counts_df.filter(col("key_rows") >= HOT_KEY_ROWS).orderBy(
        desc("key_rows")
    )
    top_keys_df = frequent_keys_df.limit(MAX_HOT_KEYS).select(*key_cols)
    hot_keys_df = broadcast(
        create_local_df(df.sparkSession, top_keys_df.collect(), top_keys_df.schema)
    )
    return HotKeySplit(
        df.join(hot_keys_df, key_cols, "left_anti"),
        df.join(hot_keys_df, key_cols, "left_semi"),
        hot_keys_df,
    )


def attach_stored_labels(lines_df: DataFrame, home_df: DataFrame) -> DataFrame:
    """Inner-join lines to the home table to add each message's stored ``prediction``.

    The join is on the message key, so row order and partitioning don't matter. Each hot key's
    single stored label is broadcast to avoid shuffling its lines.
    """
    labels_df = home_df.select(*KEY, "prediction")
    regular_df, hot_df, hot_keys_df = split_hot_keys(lines_df, KEY)
    hot_labels_df = broadcast(labels_df.join(hot_keys_df, KEY, "left_semi"))
    return regular_df.join(labels_df, KEY).unionByName(hot_df.join(hot_labels_df, KEY))
