"""Plan a bin packing from a histogram of item lengths by solving and rounding the configuration linear program (LP).

A *configuration* is one way to fill a bin. The LP (Gilmore and Gomory, 1961) chooses how often to use each one to meet
the demand for every length with the fewest bins. Its size depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

Configuration = tuple[tuple[int, int], ...]
"""(length, copies) pairs, sorted by descending length."""

_STEPS_PER_PRICING = 25
_PRICE_LEARNING_RATE = 0.3
_NEW_CONFIGURATION_SHARE = 0.01
_NEGLIGIBLE_SHARE = 1e-4
_ROUNDING_SCALES = (1.0, 0.99, 0.97, 0.9, 0.75, 0.5)


@dataclass(frozen=True)
class FractionalPlan:
    """The fractional usage of each configuration, and a lower bound on the number of bins in any packing."""

    usage: dict[Configuration, float]
    lower_bound: float


def plan_bins(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, int]:
    """Return the number of bins per configuration. Together the bins hold exactly the items in ``histogram``.

    The fractional plan is rounded down and the remaining items are packed by best fit. A slightly larger remainder can
    give best fit the short items it needs, so the plan is rounded at several scales and the best result is kept.
    """
    usage = solve_fractional(histogram, capacity).usage
    rounded_plans = (
        _round_plan(usage, scale, histogram, capacity) for scale in _ROUNDING_SCALES
    )
    return min(rounded_plans, key=lambda bins: sum(bins.values()))


def solve_fractional(
    histogram: Mapping[int, int], capacity: int, pricing_rounds: int = 40
) -> FractionalPlan:
    """Solve the LP approximately, using multiplicative weight updates on both the primal and the dual.

    Each length has a dual price, initially its fraction of the capacity. The price increases while demand for that
    length exceeds supply, and each configuration's usage is multiplied by its value at those prices. Between updates,
    a knapsack step generates the configurations whose value exceeds their cost of one bin (column generation), and
    those with negligible usage are pruned.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(demand).tolist()
    if not lengths:
        return FractionalPlan({}, 0.0)

    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    usage: dict[Configuration, float] = {}
    lower_bound = float(demand @ prices)
    candidates = list(_initial_configurations(lengths, capacity))
    for _ in range(pricing_rounds):
        for configuration in candidates:
            usage.setdefault(
                configuration,
                _NEW_CONFIGURATION_SHARE * min(demand[n] / k for n, k in configuration),
            )
        usage, demand_ratio = _reweight_usage(usage, prices, demand)
        prices *= demand_ratio**_PRICE_LEARNING_RATE
        candidates, max_value = price_configurations(prices)
        lower_bound = max(lower_bound, float(demand @ prices) / max_value)
    return FractionalPlan(usage, lower_bound)


def price_configurations(prices: np.ndarray) -> tuple[list[Configuration], float]:
    """Return the best configuration containing each length, if its value exceeds 1, and the maximum value overall.

    ``prices`` is indexed by length, up to the capacity. All lengths share one unbounded-knapsack table.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_items: list[dict[int, int]] = [{}]
    for size in range(1, capacity + 1):
        candidate_values = best_values[:size] + prices[size:0:-1]
        remainder = int(candidate_values.argmax())
        best_values[size] = candidate_values[remainder]
        best_items.append(
            _add_items(best_items[remainder], size - remainder, 1)
            if prices[size - remainder]
            else best_items[remainder]
        )
    improving_lengths = np.flatnonzero(
        (prices > 0) & (prices + best_values[::-1] > 1)
    ).tolist()
    return [
        _to_configuration(_add_items(best_items[capacity - length], length, 1))
        for length in improving_lengths
    ], float(best_values[capacity])


def _initial_configurations(
    lengths: list[int], capacity: int
) -> Iterable[Configuration]:
    """Yield configurations covering every length: single-length bins, and full bins of one length plus one item."""
    length_set = set(lengths)
    for length in lengths:
        yield ((length, capacity // length),)
        for copies in range(1, min(capacity // length, 3) + 1):
            if capacity - copies * length in length_set:
                yield _to_configuration(
                    _add_items({length: copies}, capacity - copies * length, 1)
                )


def _reweight_usage(
    usage: Mapping[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Apply multiplicative updates, and return the pruned usage and each length's demand-to-supply ratio."""
    entries = [
        (row, *entry)
        for row, configuration in enumerate(usage)
        for entry in configuration
    ]
    row, length, copies = np.array(entries).T
    weights = np.fromiter(usage.values(), float)
    for _ in range(_STEPS_PER_PRICING):
        supply = np.bincount(length, copies * weights[row], len(demand))
        demand_ratio = np.divide(
            demand, supply, out=np.ones_like(demand), where=supply > 0
        )
        weights *= np.bincount(row, copies * (prices * demand_ratio)[length])
    is_active = (
        np.bincount(row, copies * weights[row] / demand[length]) > _NEGLIGIBLE_SHARE
    )
    return {
        c: weight for c, weight, keep in zip(usage, weights.tolist(), is_active) if keep
    }, demand_ratio


def _round_plan(
    usage: Mapping[Configuration, float],
    scale: float,
    histogram: Mapping[int, int],
    capacity: int,
) -> dict[Configuration, int]:
    remaining = dict(histogram)
    bins = {}
    for configuration, weight in sorted(usage.items(), key=lambda item: -item[1]):
        count = min(
            int(scale * weight + 1e-6),
            *(remaining[length] // copies for length, copies in configuration),
        )
        if count:
            bins[configuration] = count
            for length, copies in configuration:
                remaining[length] -= count * copies
    return pack_best_fit(bins, remaining, capacity)


def pack_best_fit(
    bins: Mapping[Configuration, int], items: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Add ``items`` to ``bins`` using best-fit decreasing. Identical bins are updated as a group."""
    groups = sorted(
        (capacity - sum(n * k for n, k in content), content, count)
        for content, count in bins.items()
    )
    for length, remaining in sorted(items.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, content, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            bins_used = min(count, remaining // copies)
            remaining -= bins_used * copies
            insort(
                groups,
                (
                    free_space - copies * length,
                    _to_configuration(_add_items(dict(content), length, copies)),
                    bins_used,
                ),
            )
            if content and count > bins_used:
                insort(groups, (free_space, content, count - bins_used))
    packed: Counter[Configuration] = Counter()
    for _, content, count in groups:
        packed[content] += count
    return dict(packed)


def _add_items(content: Mapping[int, int], length: int, copies: int) -> dict[int, int]:
    return {**content, length: content.get(length, 0) + copies}


def _to_configuration(content: Mapping[int, int]) -> Configuration:
    return tuple(sorted(content.items(), reverse=True))
