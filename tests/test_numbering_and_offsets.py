"""Test order-dependent operators against brute-force reference results."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import to_sorted_rows
from tillstream.operators.joins import join_lookup
from tillstream.operators.offsets import find_offset_gaps
from tillstream.runtime import create_local_df
from tillstream.schemas import MESSAGE_KEY_SCHEMA


@pytest.mark.parametrize("density", [0.002, 0.05, 0.6, 0.98])
def test_offset_gaps_match_brute_force(spark, density):
    rng = Random(4)
    boundaries = (-64, 0, 2**13, 2**28, 2**31, 2**45, 2**62)
    keys = [
        (p, boundary + delta)
        for p in (0, 1)
        for boundary in boundaries
        for delta in range(-300, 300)
    ]
    stored_keys = [key for key in keys if rng.random() < density] + [
        (2, 63),
        (2, 191),
        (3, 5),
    ]
    topic_keys = [key for key in keys if rng.random() < 0.7] * 2 + [
        (2, n) for n in range(256)
    ]
    expected = [
        (
            p,
            low + 1,
            high - 1,
            high - low - 1,
            len({k for k in topic_keys if (p, low) < k < (p, high)}),
        )
        for (p, low), (next_p, high) in pairwise(sorted(set(stored_keys)))
        if p == next_p and high - low > 1
    ]
    gaps_df = find_offset_gaps(
        *(
            create_local_df(spark, rows, MESSAGE_KEY_SCHEMA)
            for rows in (stored_keys, topic_keys)
        )
    )
    assert sorted(map(tuple, gaps_df.collect())) == expected


def test_lookup_too_large_to_broadcast_is_salted(spark, settings_of):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 97) AS key"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS value")
    salted_df = join_lookup(skewed_df, lookup_df, "key", broadcast_rows=10)
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        join_lookup(skewed_df, lookup_df, "key")
    )
    assert to_sorted_rows(salted_df) == to_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_stats = (
        salted_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("value"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 9_000
