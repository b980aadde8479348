"""Weighted MinHash signatures of texts by throwing darts.

A text is a weighted set: its runs of five words, each with its number of occurrences. Hashing
throws the same endless stream of darts at every run of words, at places given by a weight and a
rank. A text catches the darts that fall below its weight of that run and below a rank bound chosen
so that it catches a few for every coordinate. The lowest dart of each coordinate is the signature's
value there; two texts agree in a coordinate with the probability of their weighted similarity. The
work depends on the text's length plus the signature's size, not on their product.
"""

from __future__ import annotations

import math

import numpy as np

SHINGLE_WORDS = 5
SLABS = 16  # slabs of the rank axis per unit of rank
_INVERSE = pow(0x9E3779B97F4A7C15, -1, 2**64)
# A slab holds more than n darts of one occurrence when its hash reaches the n-th bound.
_BOUNDS = np.array(
    [math.ldexp(sum(math.exp(-1 / SLABS) / SLABS**i / math.factorial(i) for i in range(n + 1)), 64) for n in range(6)]
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def normal(text: str | None) -> str:
    """The text in lower case with single spaces between words; NULL is empty."""
    return " ".join((text or "").lower().split())


def shingles(text: str) -> np.ndarray:
    """A hash for every run of five words of a normal text, or for all its words if they are fewer."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
    if len(data) == 1:
        return np.zeros(0, np.uint64)
    powers = np.full(len(data), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # The sum over a word, moved to the front, is the same wherever the word stands.
    back = np.full(len(data), _INVERSE, np.uint64)
    back[0] = 1
    words = mix((sums[ends] - sums[starts]) * np.multiply.accumulate(back)[starts])
    run = min(SHINGLE_WORDS, len(words))
    n = len(words) - run + 1
    return mix(sum((mix(words[i : i + n] + np.uint64(i)) for i in range(run)), np.zeros(n, np.uint64)))


def occurrences(runs: np.ndarray) -> np.ndarray:
    """Hashes in which the n-th occurrence of a run differs from its others: one unit of weight each."""
    runs = np.sort(runs)
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.zeros(0, int)
    place = np.arange(len(runs)) - np.repeat(first, np.diff([*first, len(runs)]))
    return mix(runs + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def signature(units: np.ndarray, size: int) -> np.ndarray:
    """The lowest dart of each of ``size`` coordinates, for a text's occurrences; zeros for none."""
    if not len(units):
        return np.zeros(size, np.uint64)
    bound = (size * math.log(size) + 2 * size) / len(units)
    while True:
        slabs = np.arange(math.ceil(bound * SLABS), dtype=np.uint64)
        seeds = mix(units[:, None] ^ mix(slabs + np.uint64(1))[None, :])
        row, slab = np.nonzero(seeds >= np.uint64(_BOUNDS[0]))
        hit = seeds[row, slab]
        darts, ranks = [], []
        for n, least in enumerate(_BOUNDS):
            more = hit >= np.uint64(min(least, 2**64 - 2048))
            dart = mix(hit[more] + np.uint64(n + 1))
            darts.append(dart)
            ranks.append((slab[more] + mix(dart + np.uint64(1)) / 2.0**64) / SLABS)
        dart, rank = np.concatenate(darts), np.concatenate(ranks)
        caught = rank < bound
        dart, rank = dart[caught], rank[caught]
        order = np.argsort(-rank, kind="stable")
        lowest = np.zeros(size, np.uint64)
        lowest[(dart[order] % np.uint64(size)).astype(int)] = dart[order]  # the last write is the lowest
        if len(np.unique(dart % np.uint64(size))) == size:
            return lowest
        bound *= 2


def likeness(first: np.ndarray, second: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' occurrences; two empty texts are alike."""
    both = len(np.intersect1d(first, second, assume_unique=True))
    return both / max(len(first) + len(second) - both, 1) if len(first) or len(second) else 1.0
