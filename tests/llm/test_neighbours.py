"""Tests for nearest neighbours: recall against brute force, exact scores, ties, invalid vectors."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    get_test_data_dir,
    read_test_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillstream.llm.centroids import CentroidGraph
from tillstream.llm.neighbours import IndexSettings, nearest_neighbours
from tillstream.llm.queries import nearest_embeddings


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    points += 0.3 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def measure_recall(results, points: np.ndarray) -> float:
    """Return recall@5, asserting every 50th point has five ranked neighbours with exact scores."""
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(results, key=lambda row: row["rank"]):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(points), 50))
    for query_id, rows in neighbours_by_query.items():
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], abs=1e-14) for row in rows
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:5])
        )
    return hits / (5 * len(neighbours_by_query))


def test_recall_on_provided_embeddings(spark):
    rows = sorted(read_test_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    results = nearest_embeddings(spark, get_test_data_dir("sf0.1")).collect()
    assert measure_recall(results, np.array([row["embedding"] for row in rows])) >= 0.9


def test_recall_with_heavily_duplicated_vector(spark):
    points = make_clustered_vectors(3000)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    results = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        IndexSettings(block_rows=16),
    )
    results = results.collect()
    assert measure_recall(results, points) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 150) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [3e200, 4e200]),
        (12, [-2.0]),
        (12, [-2.0]),
        (9, [3.0, -4.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    results = collect_sorted(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id IN (0, 2, 4, 10)"))
    )
    assert [row[:2] for row in results] == [(10, 1), (10, 2), (10, 3)]
    assert {row[2]: row[3] for row in results} == pytest.approx(
        {9: 0.6, 11: 0.6, 12: -1.0}
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_posting_lists_are_balanced_and_graph_search_matches_full_scan():
    points = make_clustered_vectors(6000)
    graph = CentroidGraph.fit(points, 100)
    assignments = graph.closure(points, replicas=4, slack=0.25)
    assert np.bincount(assignments[:, 0]).max() <= 2.5 * len(points) / 100
    assert 1 < (assignments >= 0).sum(axis=1).mean() < 4
    graph_results = [
        set(graph.select(point, 2.0, np.ones(100, bool))) for point in points[:200]
    ]
    distances = 2 - 2 * points[:200] @ graph.centroids.T
    scan_results = [set(np.flatnonzero(row <= 2.0 * row.min())) for row in distances]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(graph_results, scan_results)
            ]
        )
        >= 0.95
    )
    assert np.mean(list(map(len, graph_results))) < 10
