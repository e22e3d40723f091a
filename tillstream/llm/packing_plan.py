"""Plan sequence packing with the configuration linear program (LP) for bin packing.

A configuration is a multiset of piece lengths that fits in one sequence. The LP minimises the
number of sequences needed to cover the length histogram. Its size depends only on the sequence
capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import compress

import numpy as np

type Configuration = tuple[tuple[int, int], ...]

_PRICING_ROUNDS = 24
_UPDATES_PER_ROUND = 30
# Inverse temperature of the exponential configuration weights, in the first and last rounds.
_SHARPNESS = (100, 2000)
_NEGLIGIBLE_SHARE = 1e-4
_EPSILON = 1e-30


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, int]:
    """Map configurations, as (length, copies) pairs, to counts that exactly cover ``histogram``."""
    if not histogram:
        return {}
    return round_uses(solve_relaxation(histogram, capacity), histogram, capacity)


def solve_relaxation(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation, returning a fractional count per configuration.

    Each length has a dual price, initially about its fraction of a sequence. A configuration's
    weight is exponential in the total price of its pieces minus its cost of one sequence. Each
    round, a knapsack adds the highest-value configurations, and multiplicative updates adjust the
    prices until the weights cover every length. This approaches the optimum as sharpness grows.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    mean_demand = demand.sum() / len(histogram)
    frequency_bias = np.log(demand / demand.sum() + _EPSILON) / 2
    prices = np.maximum(
        np.arange(capacity + 1) / capacity + frequency_bias / _SHARPNESS[0], 0
    )
    prices[demand == 0] = 0
    rng = np.random.default_rng(0)
    weights: dict[Configuration, float] = {}
    for sharpness in np.geomspace(*_SHARPNESS, _PRICING_ROUNDS):
        candidates = price_configurations(prices, histogram, 1 / sharpness, rng)
        configs = list(weights | dict.fromkeys(candidates))
        weights, prices = _update_weights(
            configs, prices, demand / mean_demand, sharpness
        )
    return {config: weight * mean_demand for config, weight in weights.items()}


def price_configurations(
    prices: np.ndarray,
    histogram: dict[int, int],
    noise: float,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Find the highest-value configuration containing each length, using a single knapsack pass.

    Choices within about ``noise`` of the best are picked at random. Otherwise every configuration
    would be filled with the same few lengths.
    """
    capacity = len(prices) - 1
    item_values = np.full(capacity + 1, -np.inf)
    item_values[[1, *histogram]] = prices[[1, *histogram]]
    best_values = np.zeros(capacity + 1)
    solutions: list[dict[int, int]] = [{}]
    for size in range(1, capacity):
        candidate_values = item_values[1 : size + 1] + best_values[size - 1 :: -1]
        length = (
            int((candidate_values + noise * rng.standard_exponential(size)).argmax())
            + 1
        )
        best_values[size] = candidate_values[length - 1]
        solutions.append(_with_piece(solutions[size - length], length, histogram))
    return [
        _to_configuration(_with_piece(solutions[capacity - length], length, histogram))
        for length in sorted(histogram)
    ]


def _update_weights(
    configs: list[Configuration],
    prices: np.ndarray,
    demand: np.ndarray,
    sharpness: float,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Scale weights by each length's demand-to-coverage ratio; prune negligible configurations."""
    config_idx = np.repeat(np.arange(len(configs)), list(map(len, configs)))
    length, copies = np.array([entry for config in configs for entry in config]).T
    piece_counts = np.bincount(config_idx, copies)[config_idx]
    for _ in range(_UPDATES_PER_ROUND):
        surplus = np.bincount(config_idx, copies * prices[length]) - 1
        weights = np.exp(np.clip(sharpness * surplus, -60, 60))
        supply = copies * weights[config_idx]
        coverage = np.bincount(length, supply, len(demand)) + _EPSILON
        # Every piece scales its configuration's weight, so divide the step by the mean piece count.
        mean_pieces = (
            np.bincount(length, supply * piece_counts, len(demand)) + _EPSILON
        ) / coverage
        prices = np.maximum(
            prices + np.log((demand + _EPSILON) / coverage) / mean_pieces / sharpness, 0
        )
    is_significant = (
        np.bincount(config_idx, supply / demand[length]) > _NEGLIGIBLE_SHARE
    )
    return dict(compress(zip(configs, weights.tolist()), is_significant)), prices


def round_uses(
    fractional_counts: dict[Configuration, float],
    histogram: dict[int, int],
    capacity: int,
) -> dict[Configuration, int]:
    """Round the fractional counts down, then pack the remaining pieces by best-fit decreasing."""
    remaining = dict(histogram)
    bins: list[tuple[int, Configuration, int]] = []

    def add_bins(config: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(length * copies for length, copies in config)
            insort(bins, (free_space, config, count))

    for config, weight in sorted(fractional_counts.items(), key=lambda item: -item[1]):
        count = min(int(weight + 0.01), _max_uses(config, remaining))
        add_bins(config, count)
        for length, copies in config:
            remaining[length] -= copies * count

    add_bins((), sum(remaining.values()))
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            free_space, config, count = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining[length])
            filled = min(count, remaining[length] // copies)
            add_bins(
                _to_configuration(Counter(dict(config)) + Counter({length: copies})),
                filled,
            )
            add_bins(config, count - filled)
            remaining[length] -= copies * filled

    plan: Counter[Configuration] = Counter()
    for _, config, count in bins:
        if config:
            plan[config] += count
    return dict(plan)


def _with_piece(
    counts: dict[int, int], length: int, histogram: dict[int, int]
) -> dict[int, int]:
    """Return ``counts`` with one more piece of ``length``, if the corpus has that many."""
    copies = counts.get(length, 0) + 1
    return counts | {length: copies} if copies <= histogram.get(length, 0) else counts


def _to_configuration(counts: dict[int, int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _max_uses(config: Configuration, histogram: dict[int, int]) -> int:
    return min(histogram[length] // copies for length, copies in config)
