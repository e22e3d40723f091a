"""K-means model types and centre updates based on cluster statistics aggregated by Spark."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np

from tillstream.schemas import FEATURES

# A cluster is dying when its weight falls below DYING_CLUSTER_RATIO times the largest weight. It
# is reseeded by splitting the largest cluster, with SPLIT_PERTURBATION as the relative offset
# applied to each coordinate.
DYING_CLUSTER_RATIO = 1e-8
SPLIT_PERTURBATION = 1e-14

Point = tuple[float, ...]


@dataclass(frozen=True)
class Cluster:
    """A centre, its decayed weight, and the point count and split flag from the latest update."""

    number: int
    center: Point
    weight: float = 0.0
    points: int = 0
    was_split: bool = False


@dataclass(frozen=True)
class ClusterStats:
    """Count, feature sums and sum of squared distances of the points assigned to a cluster."""

    points: int = 0
    sums: Point = ()
    cost: float = 0.0

    @property
    def mean(self) -> Point:
        return tuple(total / self.points for total in self.sums)


# Clusters sorted by number. An empty tuple represents a missing model and assigns no labels.
Model = tuple[Cluster, ...]
# Statistics keyed by cluster number; empty clusters have no entry.
StatsByCluster = Mapping[int, ClusterStats]


@dataclass(frozen=True)
class OnlineSettings:
    """Online k-means parameters. ``decay`` is the fraction of weight retained per batch."""

    k: int = 5
    decay: float = 0.9
    seed: int = 1
    features: tuple[str, ...] = FEATURES

    def __post_init__(self):
        if self.k < 1 or not self.features:
            raise ValueError("a model needs at least one cluster and one feature")
        if not 0 <= self.decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, not {self.decay}")

    def seeded_model(self) -> Model:
        """Return standard normal centres of weight 1, matching MLlib's for the same seed."""
        centers = (
            np.random.RandomState(self.seed).randn(self.k, len(self.features)).tolist()
        )
        return tuple(
            Cluster(cluster_no, tuple(center), 1.0)
            for cluster_no, center in enumerate(centers)
        )


def decayed_step(model: Model, tallies: StatsByCluster, decay: float) -> Model:
    """Apply a mini-batch update: decay the weights, add the batch and reseed one dying cluster."""
    updated = tuple(
        _update_cluster(cluster, tallies.get(cluster.number), decay)
        for cluster in model
    )
    return _reseed_dying_cluster(updated) if updated else updated


def move_centers_to_means(model: Model, tallies: StatsByCluster) -> Model:
    """Move each centre to the mean of its points, leaving empty clusters unchanged."""
    return tuple(
        (
            replace(cluster, center=tallies[cluster.number].mean)
            if cluster.number in tallies
            else cluster
        )
        for cluster in model
    )


def total_cost(tallies: StatsByCluster) -> float:
    return float(sum(stats.cost for stats in tallies.values()))


def total_points(tallies: StatsByCluster) -> int:
    return sum(stats.points for stats in tallies.values())


def _update_cluster(
    cluster: Cluster, stats: ClusterStats | None, decay: float
) -> Cluster:
    decayed_weight = cluster.weight * decay
    if stats is None:
        return Cluster(cluster.number, cluster.center, decayed_weight)
    weight = decayed_weight + stats.points
    center = tuple(
        (x * decayed_weight + total) / weight
        for x, total in zip(cluster.center, stats.sums)
    )
    return Cluster(cluster.number, center, weight, stats.points)


def _reseed_dying_cluster(model: Model) -> Model:
    largest = max(model, key=lambda cluster: cluster.weight)
    smallest = min(model, key=lambda cluster: cluster.weight)
    if smallest.weight >= DYING_CLUSTER_RATIO * largest.weight:
        return model
    weight = (largest.weight + smallest.weight) / 2
    signs = {largest.number: 1, smallest.number: -1}

    def apply_split(cluster: Cluster) -> Cluster:
        perturbation = signs[cluster.number] * SPLIT_PERTURBATION
        center = tuple(x + perturbation * max(abs(x), 1.0) for x in largest.center)
        return replace(cluster, center=center, weight=weight, was_split=True)

    return tuple(
        apply_split(cluster) if cluster.number in signs else cluster
        for cluster in model
    )
