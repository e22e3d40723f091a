"""Batch k-means. Each pass assigns all points in Spark and collects only cluster statistics."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillstream.clustering.assign import (
    count_points,
    has_features,
    tally,
    with_prediction,
)
from tillstream.clustering.model import (
    Cluster,
    Model,
    Point,
    StatsByCluster,
    ClusterStats,
    move_centers_to_means,
    total_cost,
)
from tillstream.clustering.scaling import Scaler
from tillstream.clustering.seeding import starting_centers, round_point
from tillstream.runtime import cached
from tillstream.schemas import FEATURES

MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE = 1e-4

# `fit_k_values` stops once updating the centres would reduce the cost by at most this fraction.
_MIN_COST_IMPROVEMENT = 5e-4


@dataclass(frozen=True)
class FitResult:
    """Fitted centres and the statistics of the points assigned to them."""

    centers: Model
    tallies: StatsByCluster
    rounds: int

    @property
    def model(self) -> Model:
        """The fitted centres, each weighted by its point count."""
        return tuple(
            replace(cluster, weight=float(stats.points))
            for cluster, stats in self.clusters()
        )

    def clusters(self) -> list[tuple[Cluster, ClusterStats]]:
        return [
            (cluster, self.tallies.get(cluster.number, ClusterStats()))
            for cluster in self.centers
        ]


def refit(
    lines_df: DataFrame,
    start: Model,
    features: Sequence[str] = FEATURES,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> FitResult:
    """Run Lloyd's algorithm from ``start`` until no centre moves more than ``tolerance``."""
    if not start:
        return FitResult(start, {}, 0)
    with cached(_distinct_points(lines_df, features)) as points_df:
        model = start
        [cluster_stats] = tally(points_df, [model], features)
        for iteration in count(1):
            updated = move_centers_to_means(model, cluster_stats)
            max_shift = max(
                math.dist(old.center, new.center) for old, new in zip(model, updated)
            )
            if max_shift > 0:
                [cluster_stats] = tally(points_df, [updated], features)
            if max_shift <= tolerance or iteration >= max_iterations:
                return FitResult(updated, cluster_stats, iteration)
            model = updated


def refit_scaled(
    lines_df: DataFrame, start: Model, features: Sequence[str] = FEATURES
) -> tuple[FitResult, Scaler]:
    """Run `refit` on standardised features. ``start`` and the fitted centres are z-scores too."""
    points_df = lines_df.filter(has_features(features))
    scaler = Scaler.fit(points_df, features)
    return refit(scaler.scale(points_df), start, features), scaler


def fit_k_values(
    lines_df: DataFrame,
    k_values: Iterable[int],
    features: Sequence[str] = FEATURES,
    seed: int = 1,
) -> dict[int, FitResult]:
    """Fit a near-optimal model for each k that doesn't exceed the number of distinct points.

    All models share each pass over the points, and each iterates until it converges. No cluster
    is empty, clusters are numbered in the sort order of their centres, and the result is
    deterministic for the same points and seed.
    """
    with cached(_distinct_points(lines_df, features)) as points_df:
        initial_centers = starting_centers(points_df, features, k_values, seed)
        unconverged = {
            k: _model_from_centers(centers) for k, centers in initial_centers.items()
        }
        results = {}
        for iteration in count(1):
            if not unconverged:
                return dict(sorted(results.items()))
            models, unconverged = unconverged, {}
            stats_per_model = tally(points_df, list(models.values()), features)
            for (k, model), cluster_stats in zip(models.items(), stats_per_model):
                means = [round_point(stats.mean) for stats in cluster_stats.values()]
                if len(means) < k:
                    replacement_centers = _farthest_points(
                        points_df, model, features, k - len(means)
                    )
                    unconverged[k] = _model_from_centers(means + replacement_centers)
                elif _should_update_centers(model, cluster_stats):
                    unconverged[k] = _model_from_centers(means)
                else:
                    results[k] = FitResult(model, cluster_stats, iteration)


def _distinct_points(lines_df: DataFrame, features: Sequence[str]) -> DataFrame:
    double_cols = {name: col(name).cast("double") for name in features}
    return count_points(lines_df, features=features).withColumns(double_cols)


def _model_from_centers(centers: Iterable[Point]) -> Model:
    return tuple(
        Cluster(cluster_no, center) for cluster_no, center in enumerate(sorted(centers))
    )


def _should_update_centers(model: Model, cluster_stats: StatsByCluster) -> bool:
    """Return whether moving each centre to its cluster mean reduces the cost enough to continue."""
    cost_reduction = sum(
        stats.points * math.dist(model[cluster_no].center, round_point(stats.mean)) ** 2
        for cluster_no, stats in cluster_stats.items()
    )
    return cost_reduction > _MIN_COST_IMPROVEMENT * total_cost(cluster_stats)


def _farthest_points(
    points: DataFrame, model: Model, features: Sequence[str], limit: int
) -> list[Point]:
    """Return the points farthest from their nearest centre, used to reseed empty clusters."""
    scored_df = with_prediction(points, model, features)
    farthest_df = scored_df.orderBy(desc("squared_distance"), *features).select(
        *features
    )
    return [tuple(row) for row in farthest_df.take(limit)]
