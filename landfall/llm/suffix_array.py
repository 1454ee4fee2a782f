"""Suffix arrays by the difference-cover algorithm."""

from __future__ import annotations

import numpy as np


def _ranked(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Each value's place among the distinct values, from 1, and how many there are."""
    order = np.argsort(values)
    steps = np.ones(len(values), np.int64)
    steps[1:] = values[order][1:] != values[order][:-1]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(steps)
    return ranks, int(steps.sum())


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of numbers above zero, in lexical order; a prefix comes first.

    Suffixes that start at a place not divisible by three are sorted by their
    first three numbers; where those tie, the suffixes of the sequence of their
    names are sorted in turn. The others are sorted by their first number and the
    rank of what follows, and are merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.zeros(n + 4, np.int64)
    t[:n] = text
    symbols, ranks = int(t.max()) + 1, np.int64(n + 2)
    pairs = t[:-1] * symbols + t[1:]
    if symbols**2 * max(symbols, n + 2) >= 2**63:
        pairs, symbols = _ranked(pairs)[0], max(symbols, n + 2)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = _ranked(pairs[sample] * symbols + t[sample + 2])
    if distinct < len(sample):
        names[suffix_array(names)] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    ordered = np.empty(len(sample), np.int64)
    ordered[names - 1] = sample
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(t[rest] * ranks + rank[rest + 1])]
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted(t[one] * ranks + rank[one + 1], t[rest] * ranks + rank[rest + 1])
    before += np.searchsorted(pairs[two] * ranks + rank[two + 2], pairs[rest] * ranks + rank[rest + 2])
    merged = np.empty(n, np.int64)
    taken = np.zeros(n, bool)
    places = before + np.arange(len(rest))
    taken[places] = True
    merged[places], merged[~taken] = rest, ordered
    return merged
