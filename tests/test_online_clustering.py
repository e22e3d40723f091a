"""Test the decayed mini-batch update against MLlib's streaming k-means semantics."""

import logging

import numpy as np
import pytest

from tests.support import make_df
from tillstream.clustering.assign import tally, with_prediction
from tillstream.clustering.model import Cluster, OnlineSettings, decayed_step
from tillstream.clustering.per_group import (
    explode_clusters,
    group_models_schema,
    update_group_models,
)
from tillstream.clustering.saved import (
    load_model,
    load_models,
    read_saved_models,
    save_models,
)
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, TEXT, build_schema

POINTS_SCHEMA = build_schema(quantity=DOUBLE, unit_price=DOUBLE)


def run_step(spark, model, points, decay):
    [cluster_stats] = tally(create_local_df(spark, points, POINTS_SCHEMA), [model])
    return decayed_step(model, cluster_stats, decay)


def test_dying_cluster_is_replaced_by_splitting_largest_cluster(spark):
    model = Cluster(0, (0.0, 0.0), 1.0), Cluster(1, (100.0, 100.0), 1e-9)
    largest, smallest = run_step(spark, model, [(2.0, 4.0)], decay=1.0)
    assert (largest.center, smallest.center) == (
        (1 + 1e-14, 2 + 2e-14),
        (1 - 1e-14, 2 - 2e-14),
    )
    assert largest.weight == smallest.weight == 1.0000000005
    assert largest.was_split and smallest.was_split


def test_ties_use_lowest_cluster_number_and_invalid_points_get_null(spark):
    model = Cluster(3, (2.0, 0.0)), Cluster(8, (0.0, 0.0))
    points = [
        (1.0, 0.0),
        (0.0, 0.0),
        (1e300, 0.0),
        (None, 1.0),
        (np.nan, 1.0),
        (1.0, -np.inf),
    ]
    labelled_rows = with_prediction(
        create_local_df(spark, points, POINTS_SCHEMA), model
    ).collect()
    assert [row.prediction for row in labelled_rows] == [3, 8, 3, None, None, None]


def test_group_model_updates_match_standalone_models_including_splits(spark):
    settings = OnlineSettings(k=3, decay=1e-5)
    batches = [
        {"a": [(4.0, 1.0), (-8.0, 2.0)], None: [(1.0, 1.0)]},
        {"a": [(16.0, 0.5)], "": [(None, 1.0)]},
        {"": [(2.0, 2.0), (np.inf, 0.0)]},
        {"a": [(64.0, 8.0), (-2.0, 0.25)]},
    ]
    schema = group_models_schema("market")
    models_df, expected_models, split_count = make_df(spark, schema, []), {}, 0
    for batch in batches:
        rows = [
            (*point, market) for market, points in batch.items() for point in points
        ]
        batch_df = create_local_df(
            spark, rows, build_schema(POINTS_SCHEMA, market=TEXT)
        )
        updated_df = update_group_models(batch_df, models_df, "market", settings)
        models_df = make_df(spark, schema, updated_df.toArrow().to_pylist())
        for market in {*expected_models, *batch} - {None}:
            previous_model = expected_models.get(market, settings.seeded_model())
            expected_models[market] = run_step(
                spark, previous_model, batch.get(market, []), settings.decay
            )
            split_count += any(cluster.was_split for cluster in expected_models[market])
    assert split_count > 2
    assert {
        (row.market, row.cluster_no): (tuple(row.center), row.weight)
        for row in explode_clusters(models_df).collect()
    } == {
        (market, cluster.number): (cluster.center, cluster.weight)
        for market, model in expected_models.items()
        for cluster in model
    }


def test_loads_latest_version_of_saved_models(spark, tmp_path):
    first = OnlineSettings().seeded_model()
    second = OnlineSettings(k=2, seed=4).seeded_model()
    save_models(spark, {"old": first}, str(tmp_path))
    save_models(spark, {"current": second, "spare": first}, str(tmp_path))
    saved_df = read_saved_models(spark, str(tmp_path))
    assert load_models(saved_df) == {"current": second, "spare": first}
    assert load_model(saved_df, "old") == ()


@pytest.mark.parametrize("wrong", [{"k": 0}, {"decay": 1.5}, {"features": ()}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        OnlineSettings(**wrong)
