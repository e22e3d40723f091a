"""Tests for the physical plan properties required to run at scale."""

import re
from collections import Counter

import pytest

from tests.support import assert_same_rows
from tillstream.operators import offsets
from tillstream.operators.conform import conform
from tillstream.operators.joins import attach_stored_labels
from tillstream.plans import (
    analytics,
    audits,
    ingest,
    messages,
    offline_models,
    online_models,
)
from tillstream.schemas import KEY, MAX_LENGTHS
from tillstream.sources.shop_data import read_table

LAZY_QUERIES = [
    analytics.cluster_monthly_trend,
    analytics.cluster_outliers,
    analytics.cluster_profile,
    analytics.cluster_sample,
    analytics.cluster_top_products,
    analytics.customer_cluster_migration,
    analytics.market_cluster_mix,
    analytics.market_summary,
    audits.partition_lag,
    audits.stored_offset_gaps,
    ingest.csv_file_audit,
    ingest.workbook_profile,
    messages.cast_loss_report,
    offline_models.cluster_silhouette,
    offline_models.label_agreement,
    online_models.cluster_stats,
]


@pytest.fixture
def plan_of(capsys, settings_of):
    settings_of({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dirs, plan_of, query):
    plan = plan_of(query(spark, data_dirs["sf0.001"]))
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan


def test_offset_filter_is_pushed_down_to_scan(spark, data_dirs, plan_of):
    messages_df = read_table(spark, data_dirs["sf0.001"], "topic_messages")
    unread_df = messages_df.where(offsets.is_above_offsets({0: 41, 3: 7}))
    [pushed_filters] = re.findall("PushedFilters.*", plan_of(unread_df))
    assert "And(EqualTo(src_partition,3),GreaterThan(src_offset,7))" in pushed_filters


def test_semi_join_on_message_key_avoids_shuffle(
    spark, data_dirs, plan_of, monkeypatch
):
    messages_df = read_table(spark, data_dirs["sf0.001"], "topic_messages")
    stored_df = read_table(spark, data_dirs["sf0.001"], "other_lines")
    matched_df = offsets.semi_join_on_message_key(messages_df, stored_df)
    assert ") Exchange" not in plan_of(matched_df)
    assert_same_rows(matched_df, messages_df.join(stored_df, KEY, "semi"))
    monkeypatch.setattr(offsets, "BROADCAST_WORDS", 0)
    assert_same_rows(
        offsets.semi_join_on_message_key(messages_df, stored_df), matched_df
    )


def test_prediction_avoids_shuffle_and_pushes_down_filter(spark, data_dirs, plan_of):
    plan = plan_of(online_models.kmeans_predict(spark, data_dirs["sf0.001"]))
    assert "Exchange" not in plan
    assert "EqualTo(country,United Kingdom)" in plan


@pytest.mark.parametrize(
    "query", [analytics.cluster_outliers, analytics.cluster_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dirs, plan_of, query):
    plan = plan_of(query(spark, data_dirs["sf0.001"]))
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan


@pytest.fixture
def skewed_lines(spark, settings_of):
    """Return 90,000 rows: a third are distinct on one hot key, a tenth are duplicates on another."""
    settings_of(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "0L AS src_partition",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 IN (1, 2, 4) THEN -2 ELSE id END AS src_offset",
        "0L AS batch_no",
        "if(id % 3 = 0, double(id), 1D) AS unit_price",
        *(f"'' AS {name}" for name in MAX_LENGTHS),
    )


def max_partition_rows(df) -> int:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


def test_conform_distributes_hot_keys_and_flags_duplicate_keys(skewed_lines):
    conformed_df = conform(skewed_lines)
    violation_counts = dict(conformed_df.groupBy("violations").count().collect())
    assert violation_counts == {"duplicate_key": 30_000, "": 51_001}
    assert max_partition_rows(conformed_df) < 9_000


def test_label_join_distributes_hot_keys(spark, skewed_lines):
    home_df = spark.range(-1, 300).selectExpr("0L", "id", "7").toDF(*KEY, "prediction")
    labelled_df = attach_stored_labels(skewed_lines, home_df)
    assert_same_rows(labelled_df, skewed_lines.join(home_df, KEY))
    assert max_partition_rows(labelled_df) < 5_000


def test_conform_without_hot_keys_shuffles_once(spark, data_dirs, plan_of):
    plan = plan_of(conform(read_table(spark, data_dirs["sf0.001"], "pending_lines")))
    assert (plan.count(") Exchange"), plan.count(") Scan"), plan.count("Join")) == (
        1,
        1,
        0,
    )
