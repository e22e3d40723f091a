"""K-means initialisation that is robust to long-tailed data.

Random initialisation misses the few bulk orders that dominate the cost. Instead, Spark aggregates
all points into a bounded number of grid cells, subdividing those with a large extent or weight.
Greedy k-means++ (Arthur and Vassilvitskii, 2007) then selects centres from the cell means.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit
from pyspark.sql.types import ArrayType

from tillstream.clustering.assign import COPIES
from tillstream.clustering.model import Point
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, LONG, build_schema

# Limit the cells split and (approximately) created per pass, to bound what the driver collects.
_MAX_SPLITS_PER_PASS = 256
_NEW_CELLS_PER_PASS = 2048
_MAX_CELLS = 500_000
# Stop refining once the within-cell cost is bounded by this fraction of the clustering cost.
_MAX_WITHIN_CELL_COST_RATIO = 0.1

_RESTARTS = 8
_CANDIDATES = 8
_CONVERGENCE_TOLERANCE = 1e-4

_SPLITS_SCHEMA = build_schema(
    cell=LONG,
    first_part=LONG,
    slices=LONG,
    low=ArrayType(DOUBLE),
    extent=ArrayType(DOUBLE),
)


class _Cells(NamedTuple):
    ids: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    extents: np.ndarray

    def hidden_costs(self) -> np.ndarray:
        """Return an upper bound on each cell's sum of squared distances to its mean."""
        return self.weights * (self.extents**2).sum(axis=1) / 4

    def distances(self, centers: np.ndarray) -> np.ndarray:
        """Return the squared distance matrix, with one row per centre and one column per cell."""
        return sum(
            (centers[:, [axis]] - values) ** 2
            for axis, values in enumerate(self.means.T)
        )

    def cost(self, centers: np.ndarray) -> float:
        return (self.distances(centers).min(axis=0) * self.weights).sum()


def round_point(point: Iterable[float]) -> Point:
    """Round to 12 significant digits, since the remaining digits depend on summation order."""
    return tuple(float(f"{value:.12g}") for value in point)


def starting_centers(
    points_df: DataFrame, features: Sequence[str], k_values: Iterable[int], seed: int
) -> dict[int, list[Point]]:
    """Return initial centres for each k that doesn't exceed the number of points.

    ``points_df`` must contain distinct points with their counts.
    """
    k_values = sorted(k_values)
    rng = np.random.default_rng(seed)
    cells = _build_coreset(points_df, features, max(k_values), rng)
    centers_by_k, centers = {}, np.empty((0, len(features)))
    for k in (k for k in k_values if k <= len(cells.ids)):
        # Include a warm start from the previous solution, so the cost decreases as k increases.
        initial_centers = [centers] + [centers[:0]] * _RESTARTS
        centers = min(
            (_fit_weighted_kmeans(cells, init, k, rng) for init in initial_centers),
            key=cells.cost,
        )
        centers_by_k[k] = [round_point(center) for center in centers]
    return centers_by_k


def _build_coreset(
    points_df: DataFrame, features: Sequence[str], k: int, rng: Generator
) -> _Cells:
    points_df = points_df.withColumn("cell", lit(0))
    cells = _collect_cell_stats(points_df, features)
    while True:
        has_enough_cells = len(cells.ids) > k
        cost = (
            cells.cost(_fit_weighted_kmeans(cells, cells.means[:0], k, rng))
            if has_enough_cells
            else 0
        )
        if cells.hidden_costs().sum() <= _MAX_WITHIN_CELL_COST_RATIO * cost:
            return cells
        points_df = _split_costliest_cells(points_df, features, cells)
        previous_cells = cells
        cells = _collect_cell_stats(points_df, features)
        if not len(previous_cells.ids) < len(cells.ids) <= _MAX_CELLS:
            raise ValueError(
                f"no grid of up to {_MAX_CELLS} cells describes these points closely"
            )


def _collect_cell_stats(points_df: DataFrame, features: Sequence[str]) -> _Cells:
    def aggregate_features(template: str):
        return array(*(expr(template.format(f"`{name}`")) for name in features))

    stats_df = points_df.groupBy("cell").agg(
        F.sum(COPIES).alias("weight"),
        aggregate_features(f"sum({{}} * {COPIES}) / sum({COPIES})").alias("mean"),
        aggregate_features("min({})").alias("low"),
        aggregate_features("max({0}) - min({0})").alias("extent"),
    )
    rows = sorted(stats_df.collect())
    shape = (len(rows), len(features))
    return _Cells(
        np.array([row.cell for row in rows]),
        np.array([row.weight for row in rows], dtype=float),
        np.reshape([round_point(row.mean) for row in rows], shape),
        np.reshape([row.low for row in rows], shape),
        np.reshape([row.extent for row in rows], shape),
    )


def _split_costliest_cells(
    points_df: DataFrame, features: Sequence[str], cells: _Cells
) -> DataFrame:
    """Split the cells with the highest cost bounds into uniform grids and reassign cell IDs."""
    dimensions = len(features)
    priorities = cells.hidden_costs() ** (dimensions / (dimensions + 2))
    split_indices = np.argsort(-priorities, kind="stable")[:_MAX_SPLITS_PER_PASS]
    subcell_budget = (
        _NEW_CELLS_PER_PASS
        * priorities[split_indices]
        / priorities[split_indices].sum()
    )
    bins_per_axis = np.ones(len(priorities), dtype=np.int64)
    bins_per_axis[split_indices] = np.maximum(2, subcell_budget ** (1 / dimensions))
    subcell_counts = bins_per_axis**dimensions
    split_plan = (
        cells.ids,
        subcell_counts.cumsum() - subcell_counts,
        bins_per_axis,
        cells.lows,
        cells.extents,
    )
    splits_df = create_local_df(
        points_df.sparkSession,
        zip(*(column.tolist() for column in split_plan)),
        _SPLITS_SCHEMA,
    )

    subcell_index = lit(0)
    for axis, name in enumerate(features):
        relative_position = (
            f"coalesce(try_divide(`{name}` - low[{axis}], extent[{axis}]), 0)"
        )
        subcell_index = subcell_index * col("slices") + expr(
            f"least(floor({relative_position} * slices), slices - 1)"
        )
    cell_id = (col("first_part") + subcell_index).alias("cell")
    return points_df.join(broadcast(splits_df), "cell").select(
        *features, COPIES, cell_id
    )


def _fit_weighted_kmeans(
    cells: _Cells, centers: np.ndarray, k: int, rng: Generator
) -> np.ndarray:
    """Extend ``centers`` to ``k`` by greedy k-means++, then run Lloyd's algorithm on the cells."""
    while len(centers) < k:
        min_distances = cells.distances(centers).min(axis=0, initial=np.inf)
        sampling_weights = (
            cells.weights * min_distances
            if 0 < min_distances.max() < np.inf
            else cells.weights
        )
        candidates = cells.means[
            rng.choice(
                len(sampling_weights),
                _CANDIDATES,
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        costs = (
            np.minimum(min_distances, cells.distances(candidates)) * cells.weights
        ).sum(axis=1)
        centers = np.vstack(
            [centers, candidates[costs.argmin() if len(centers) else 0]]
        )

    previous_cost = np.inf
    while True:
        distances = cells.distances(centers)
        cost = (distances.min(axis=0) * cells.weights).sum()
        if not cost < previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            return centers
        labels = distances.argmin(axis=0)
        weights = np.bincount(labels, cells.weights, k)[:, None]
        sums = np.transpose(
            [np.bincount(labels, cells.weights * x, k) for x in cells.means.T]
        )
        centers = np.divide(sums, weights, out=centers.copy(), where=weights > 0)
        previous_cost = cost
