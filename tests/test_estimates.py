"""Tests that samples and sketches stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, read_table_rows
from tillstream.plans.analytics import (
    cluster_reach_approx,
    cluster_sample,
    feature_quantiles_approx,
)
from tillstream.reports.clusters import (
    PERCENTILES,
    estimate_reach,
    feature_quantiles,
    reach_sketches,
    sample_clusters,
)
from tillstream.schemas import FEATURES, KEY
from tillstream.sources.shop_data import read_table


def test_stratified_sample_has_expected_sizes_and_distributions(spark, data_dir):
    groups = defaultdict(dict)
    samples = defaultdict(dict)
    for row in read_table_rows(data_dir, "home_lines"):
        groups[row["prediction"]][row["src_partition"], row["src_offset"]] = row
    for row in cluster_sample(spark, data_dir).toArrow().to_pylist():
        samples[row["prediction"]][row["src_partition"], row["src_offset"]] = row
    assert samples.keys() == groups.keys()
    for label, group in groups.items():
        sample = samples[label]
        weight_fields = {
            "group_rows": len(group),
            "sample_weight": len(group) / len(sample),
        }
        assert len(sample) == min(200, len(group))
        assert all(row == group[key] | weight_fields for key, row in sample.items())
        for column in (*KEY, "batch_no", *FEATURES):
            group_values, sample_values = (
                sorted(row[column] for row in rows.values() if row[column] is not None)
                for rows in (group, sample)
            )
            for value in set(group_values):
                sample_cdf = bisect_right(sample_values, value) / len(sample)
                assert (
                    abs(sample_cdf - bisect_right(group_values, value) / len(group))
                    <= 0.2
                )


def test_sample_depends_on_seed_not_partitioning(spark, data_dirs):
    home_df = read_table(spark, data_dirs["sf0.01"], "home_lines")
    assert_same_rows(sample_clusters(home_df.repartition(7)), sample_clusters(home_df))
    assert (
        not sample_clusters(home_df, seed=2)
        .exceptAll(sample_clusters(home_df))
        .isEmpty()
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "home_lines"):
        for feature in FEATURES:
            if row[feature] is not None:
                values[row["batch_no"], feature].append(float(row[feature]))
    rows = sorted(feature_quantiles_approx(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(values) for p in PERCENTILES
    ]
    for row in rows:
        ordered = sorted(values[row.batch_no, row.feature])
        min_rank = bisect_left(ordered, row.estimate) + 1
        max_rank = bisect_right(ordered, row.estimate)
        tolerance = 0.001 * len(ordered) + 1
        assert row.value_count == len(ordered)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct / 100 * len(ordered) <= max_rank + tolerance
        )


def test_quantile_error_is_bounded_after_sketch_compression_and_merge(spark):
    size = 600_000
    home_df = spark.range(0, size, 1, 40).selectExpr(
        "0L AS batch_no",
        "int(id + 1) AS quantity",
        f"id * 7919 % {size} + 1 AS unit_price",
    )
    for row in feature_quantiles(home_df).collect():
        assert row.estimate == pytest.approx(row.pct / 100 * size, abs=0.001 * size)


def test_reach_is_within_five_percent_at_every_grouping_level(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "home_lines"):
        if row["prediction"] is not None and row["invoice_date"] is not None:
            for label in (row["prediction"], None):
                for month in (row["invoice_date"].date().replace(day=1), None):
                    groups[label, month].append(row)
    rows = cluster_reach_approx(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for label, month, line_count, *estimates in rows:
        assert line_count == len(groups[label, month])
        for estimate, column in zip(
            estimates, ("customer_id", "invoice_no", "stock_code")
        ):
            exact_count = len({row[column] for row in groups[label, month]} - {None})
            assert estimate == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )


def test_reach_counts_empty_strings_and_is_accurate_at_high_cardinality(spark):
    home_df = spark.range(400_000).selectExpr(
        "int(id % 2) AS prediction",
        "timestamp_ntz'2023-05-06 10:00:00' AS invoice_date",
        "string(NULL) AS customer_id",
        "string(id div 2) AS invoice_no",
        "'' AS stock_code",
    )
    for row in estimate_reach(reach_sketches(home_df)).collect():
        assert (row.customers, row.products) == (0, 1)
        assert row.invoices == pytest.approx(200_000, rel=0.05)
