"""Test k-means fits against a multi-restart baseline and metrics against pairwise calculations."""

from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, read_table_rows
from tillstream.clustering import offline
from tillstream.clustering.evaluation import (
    agreement_with_labels,
    model_from_labels,
    compute_silhouette_scores,
)
from tillstream.clustering.model import Cluster, total_cost
from tillstream.plans.offline_models import customer_segments, kmeans_choose_k
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, HOME_LINES_SCHEMA, build_schema
from tillstream.sources.shop_data import read_table

POINTS_SCHEMA = build_schema(quantity=DOUBLE, unit_price=DOUBLE)


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centers[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def compute_cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_known_cost(all_points: np.ndarray, k: int, restarts: int = 25) -> float:
    """Return the lowest cost across k-means++ restarts on the full dataset."""
    points, weights = np.unique(all_points, axis=0, return_counts=True)
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(restarts):
        centers = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < k:
            costs = weights * distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(40):
            member_weights = (
                distances(points, centers).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            centers = (
                member_weights
                @ points
                / np.maximum(member_weights.sum(axis=1, keepdims=True), 1)
            )
        best_cost = min(
            best_cost, (weights * distances(points, centers).min(axis=1)).sum()
        )
    return best_cost


def test_fit_is_converged_and_near_optimal_for_each_k(spark, data_dir):
    pairs = [
        (row["quantity"], row["unit_price"])
        for row in read_table_rows(data_dir, "home_lines")
    ]
    points = np.array(
        [pair for pair in pairs if None not in pair], dtype=float
    ).reshape(-1, 2)
    fits = defaultdict(list)
    for row in sorted(kmeans_choose_k(spark, data_dir).collect()):
        fits[row.k].append(row)
    assert list(fits) == list(range(2, min(10, len(np.unique(points, axis=0))) + 1))
    for k, rows in fits.items():
        centers = np.array([(row.center_quantity, row.center_price) for row in rows])
        sq_distances = distances(points, centers)
        labels = sq_distances.argmin(axis=1)
        costs = sq_distances.min(axis=1)
        assert centers.tolist() == sorted(centers.tolist())
        assert [row.cluster_no for row in rows] == list(range(k))
        assert [row.points for row in rows] == list(np.bincount(labels))
        assert all(row.points > 0 and row.total_points == len(points) for row in rows)
        assert [row.cost for row in rows] == pytest.approx(np.bincount(labels, costs))
        assert (
            distances(points, compute_cluster_means(points, labels)).min(axis=1).sum()
            >= 0.99 * costs.sum()
        )
        assert costs.sum() <= 1.1 * best_known_cost(points, k)
    total_costs = [sum(row.cost for row in rows) for rows in fits.values()]
    assert all(cost > next_cost for cost, next_cost in pairwise(total_costs))


def test_fits_do_not_depend_on_partitioning(spark, data_dirs):
    home_df = read_table(spark, data_dirs["sf0.01"], "home_lines")
    first, second = (
        offline.fit_k_values(df, [3, 7]) for df in (home_df, home_df.repartition(13))
    )
    assert [fit.centers for fit in first.values()] == [
        fit.centers for fit in second.values()
    ]


def test_separates_close_points_at_large_magnitudes(spark):
    distinct_points = [
        (0.0, 0.1),
        (0.0, 0.11),
        (1.0, 0.1),
        (2e9, 5.0),
        (2e9, 5.01),
        (-7e5, 3.0),
    ]
    fits = offline.fit_k_values(
        create_local_df(spark, distinct_points * 3, POINTS_SCHEMA), range(2, 11)
    )
    assert list(fits) == [2, 3, 4, 5, 6]
    assert [cluster.center for cluster in fits[6].centers] == sorted(distinct_points)
    assert total_cost(fits[6].tallies) == 0


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        offline, "starting_centers", lambda *_: {2: [(0.0, 0.0), (-99.0, 0.0)]}
    )
    points_df = create_local_df(
        spark, [(0.0, 0.0), (2.0, 0.0), (50.0, 0.0)], POINTS_SCHEMA
    )
    fit = offline.fit_k_values(points_df, [2])[2]
    assert [cluster.center for cluster in fit.centers] == [(1.0, 0.0), (50.0, 0.0)]


def test_customer_segments_are_near_optimal_and_ordered_by_revenue(spark, data_dir):
    sales = defaultdict(list)
    for row in read_table_rows(data_dir, "home_lines"):
        if None not in map(
            row.get, ("customer_id", "invoice_date", "quantity", "unit_price")
        ):
            sales[row["customer_id"]].append(row)
    last_sale_dates = {
        customer_id: max(r["invoice_date"] for r in rows).date()
        for customer_id, rows in sales.items()
    }
    expected_rfm = {
        customer_id: (
            (max(last_sale_dates.values()) - last_sale_dates[customer_id]).days,
            len({row["invoice_no"] for row in rows}),
            sum(row["quantity"] * row["unit_price"] for row in rows),
        )
        for customer_id, rows in sales.items()
    }
    segments_df = customer_segments(spark, data_dir)
    customers = segments_df.collect()
    assert {row.customer_id: row[1:4] for row in customers} == expected_rfm
    if not customers:
        return

    rfm = np.array([row[1:4] for row in customers], dtype=float)
    log_rfm = np.log1p(np.maximum(rfm, 0))
    stddevs = np.where(np.ptp(log_rfm, axis=0) > 0, log_rfm.std(axis=0), np.inf)
    points = (log_rfm - log_rfm.mean(axis=0)) / stddevs
    labels = np.array([row.segment for row in customers])
    k = min(5, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(k))
    sq_distances = distances(points, compute_cluster_means(points, labels))
    cost = sq_distances[np.arange(len(points)), labels].sum()
    assert cost <= 1.1 * best_known_cost(points, k)
    assert sq_distances.min(axis=1).sum() >= 0.99 * cost
    assert np.all(np.diff(compute_cluster_means(rfm, labels)[:, 2]) >= 0)
    assert_same_rows(customer_segments(spark, data_dir), segments_df)


def make_labelled_points_df(spark, points: list[tuple]):
    columns = "quantity", "unit_price", "prediction", "batch_no"
    return make_df(
        spark, HOME_LINES_SCHEMA, (dict(zip(columns, point)) for point in points)
    )


@pytest.fixture(scope="module")
def few_points() -> list[tuple]:
    randrange = Random(6).randrange
    random_points = [
        (randrange(9), Decimal(randrange(40)) / 4, randrange(3)) for _ in range(60)
    ]
    duplicate_points = [(5, Decimal("0.10"), label) for label in (8, 8, 9, 9)]
    return [*random_points, *duplicate_points, (50, Decimal(1), 7)]


def test_silhouette_scores_match_brute_force(spark, few_points):
    points = np.array(few_points, dtype=float)[:, :2]
    labels = np.array([p[2] for p in few_points])
    scores = defaultdict(list)
    for sq_distances, label in zip(distances(points, points), labels):
        num_other_members = (labels == label).sum() - 1
        intra_dist = sq_distances[labels == label].sum() / max(num_other_members, 1)
        inter_dist = min(
            sq_distances[labels == other].mean() for other in set(labels) - {label}
        )
        is_defined = num_other_members and max(intra_dist, inter_dist)
        scores[label].append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if is_defined else 0
        )
    actual = compute_silhouette_scores(
        make_labelled_points_df(spark, few_points)
    ).collect()
    assert {row.prediction: row.silhouette for row in actual} == pytest.approx(
        {label: np.mean(values) for label, values in scores.items()}
    )
    assert actual[0].overall_silhouette == pytest.approx(
        np.mean(sum(scores.values(), []))
    )


def test_adjusted_rand_index_matches_brute_force(spark, few_points):
    model = Cluster(0, (2.0, 5.0)), Cluster(1, (7.0, 5.0))
    labels = [(stored_label, quantity > 4) for quantity, _, stored_label in few_points]
    same_cluster = np.array(
        [(a[0] == b[0], a[1] == b[1]) for a, b in combinations(labels, 2)]
    )
    chance_pairs = same_cluster.sum(axis=0).prod() / len(same_cluster)
    expected = (same_cluster.all(axis=1).sum() - chance_pairs) / (
        same_cluster.sum() / 2 - chance_pairs
    )
    [row] = agreement_with_labels(
        make_labelled_points_df(spark, few_points), {"two": model}
    ).collect()
    assert row.adjusted_rand == pytest.approx(expected)


def test_fully_decayed_cluster_keeps_its_center(spark):
    points = [(4, Decimal(2), 0, 0)] + [
        (1, Decimal(1), 1, batch_no) for batch_no in range(1, 400)
    ]
    stale_cluster, recent_cluster = model_from_labels(
        make_labelled_points_df(spark, points), decay=0.1
    )
    assert (stale_cluster.center, stale_cluster.weight) == ((4.0, 2.0), 0.0)
    assert recent_cluster.weight == pytest.approx(1 / 0.9)
