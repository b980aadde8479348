"""Cutting-stock patterns: which lengths to put together so that few sequences are needed.

The linear program over patterns is solved by column generation. A basis of one pattern per length
is priced by an unbounded knapsack over the dual values, and the best new pattern enters, until no
pattern can lower the objective by more than the tolerance. The size of the problem depends on the
number of distinct lengths alone, not on the number of documents.
"""

from __future__ import annotations

import numpy as np

Pattern = tuple[np.ndarray, int]  # pieces of each length in one sequence, number of such sequences


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pieces that fit: lengths 1..n in a sequence of n, each at its price."""
    n = len(prices)
    value, pick = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        gains = prices[:room] + value[room - 1 :: -1]
        pick[room] = int(gains.argmax()) + 1
        value[room] = gains[pick[room] - 1]
        if value[room] <= value[room - 1]:
            value[room], pick[room] = value[room - 1], 0
    pattern, room = np.zeros(n, int), n
    while room:
        if pick[room]:
            pattern[pick[room] - 1] += 1
        room -= max(pick[room], 1)
    return float(value[n]), pattern


def solve(demand: np.ndarray, tolerance: float = 2e-4) -> list[Pattern]:
    """Patterns, with the (fractional solution's) rounded-down counts, for ``demand`` pieces of
    lengths 1..n in sequences of length n. Pieces that rounding leaves over are not covered."""
    n = len(demand)
    patterns = np.diag(n // np.arange(1, n + 1)).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(20 * n):
        value, pattern = best_pattern(inverse.sum(axis=0))
        # used.sum() / value bounds the optimum from below.
        if value <= 1 + 1e-9 or used.sum() * (1 - 1 / value) <= max(0.5, tolerance * used.sum()):
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        used -= ratios[out] * step
        used[out] = ratios[out]
        np.maximum(used, 0, out=used)
        inverse[out] /= step[out]
        rest = step.copy()
        rest[out] = 0
        inverse -= np.outer(rest, inverse[out])
        patterns[:, out] = pattern
    counts = np.floor(used + 1e-6).astype(int)
    return [(patterns[:, i].astype(int), int(c)) for i, c in enumerate(counts) if c]


def fill(left: np.ndarray) -> list[Pattern]:
    """Patterns for the pieces that rounding left: the longest first, each where it fits tightest."""
    n = len(left)
    rooms, contents = np.zeros(0, int), []
    for length in range(n, 0, -1):
        for _ in range(int(left[length - 1])):
            fits = np.where(rooms >= length, rooms, n + 1)
            at = int(fits.argmin()) if len(rooms) else 0
            if not len(rooms) or fits[at] > n:
                at, rooms = len(rooms), np.append(rooms, n)
                contents.append(np.zeros(n, int))
            rooms[at] -= length
            contents[at][length - 1] += 1
    return [(pattern, 1) for pattern in contents]


def plan(demand: np.ndarray) -> list[Pattern]:
    """Patterns that hold every piece of ``demand`` (number of pieces of lengths 1..n)."""
    patterns = solve(demand)
    covered = sum((p * c for p, c in patterns), np.zeros_like(demand))
    return patterns + fill(np.maximum(demand - covered, 0))
