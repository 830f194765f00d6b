"""Compute a bin-packing plan for training sequences from the histogram of piece lengths alone.

A *pattern* is a list of lengths that fit into one sequence. The configuration linear program (Gilmore and
Gomory) determines how often to use each pattern to cover all pieces with the fewest sequences. Running time
depends on the capacity and only logarithmically on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Each step covers this fraction of the remaining demand for a pattern's scarcest length.
_STEP_SIZE = 0.05
# Exponent controlling how fast a length's price decays as its demand is covered.
_SHARPNESS = 0.5
# Patterns within this relative tolerance of the best value are accepted without re-solving the knapsack.
_TOLERANCE = 0.015
# Scale factors to try before rounding: scaling the solution down leaves more flexibility for the last pieces.
_ROUNDING_FRACTIONS = (1.0, 0.99, 0.9)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece has exactly one slot."""
    solution = solve_fractional_patterns(histogram, capacity)
    candidates = (
        {pattern: amount * scale for pattern, amount in solution.items()}
        for scale in _ROUNDING_FRACTIONS
    )
    return min(
        (round_patterns(candidate, histogram, capacity) for candidate in candidates),
        key=Counter.total,
    )


def solve_fractional_patterns(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Approximately solve the configuration linear program using multiplicative weights.

    Each length has a price, initially the length itself. Each iteration solves a knapsack to find the most valuable
    patterns, adds a step of each to the solution, and scales down the prices of its lengths according to the fraction
    covered. Under-covered lengths become relatively expensive, so they get priority for complementary lengths.
    """
    demand = [float(histogram.get(length, 0)) for length in range(capacity + 1)]
    prices = [float(length) if count else 0.0 for length, count in enumerate(demand)]
    solution: dict[Pattern, float] = defaultdict(float)
    while any(prices):
        price_snapshot = np.array(prices)
        values, choices = _solve_knapsack(price_snapshot)
        threshold = (1 - _TOLERANCE) * values[-1]
        # The DP table also gives the best pattern containing each length: that length plus the best fill of the rest.
        anchors = np.flatnonzero(
            (price_snapshot > 0) & (price_snapshot + values[::-1] >= threshold)
        )
        for anchor in anchors[::-1].tolist():
            pattern = _reconstruct_pattern(anchor, capacity, choices)
            if sum(prices[length] for length in pattern) < threshold or not all(
                demand[length] for length in pattern
            ):
                continue
            length_counts = Counter(pattern)
            max_amount = min(
                demand[length] / repeats for length, repeats in length_counts.items()
            )
            amount = max(_STEP_SIZE * max_amount, min(max_amount, 1.0))
            solution[pattern] += amount
            for length, repeats in length_counts.items():
                remaining = max(round(demand[length] - amount * repeats, 9), 0.0)
                prices[length] *= (remaining / demand[length]) ** _SHARPNESS
                demand[length] = remaining
    return solution


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning for each capacity the best value and a length that attains it, or 0."""
    values = np.zeros(len(prices))
    choices = [0] * len(prices)
    reversed_prices = prices[:0:-1].copy()
    for capacity in range(int(np.flatnonzero(prices)[0]), len(prices)):
        totals = values[:capacity] + reversed_prices[-capacity:]
        remaining = int(totals.argmax())
        values[capacity] = totals[remaining]
        choices[capacity] = (
            capacity - remaining if prices[capacity - remaining] else choices[remaining]
        )
    return values, choices


def _reconstruct_pattern(anchor: int, capacity: int, choices: list[int]) -> Pattern:
    lengths, free_space = [anchor], capacity - anchor
    while choices[free_space]:
        lengths.append(choices[free_space])
        free_space -= choices[free_space]
    return tuple(sorted(lengths, reverse=True))


def round_patterns(
    solution: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Round the fractional solution down, then pack the remaining pieces using best-fit decreasing."""
    demand = Counter(histogram)
    bins: list[tuple[int, Pattern, int]] = []
    for pattern, amount in solution.items():
        length_counts = Counter(pattern)
        count = min(
            int(amount),
            *(demand[length] // repeats for length, repeats in length_counts.items())
        )
        if count:
            demand.subtract(
                {length: count * repeats for length, repeats in length_counts.items()}
            )
            bins.append((capacity - sum(pattern), pattern, count))
    bins.sort()

    for length, num_pieces in sorted(demand.items(), reverse=True):
        while num_pieces:
            index = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), num_pieces)
            )
            pieces_per_bin = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // pieces_per_bin)
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    pattern + (length,) * pieces_per_bin,
                    num_filled,
                ),
            )
            if pattern and count > num_filled:
                insort(bins, (free_space, pattern, count - num_filled))
            num_pieces -= pieces_per_bin * num_filled

    plan: Counter[Pattern] = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan
