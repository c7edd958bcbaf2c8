"""Hashes of every window of a byte or word sequence, from one running sum.

With an odd base b, the sum of x[i] * b**i modulo 2**64 over a window, times
b**-start, is the same wherever the window stands. All arithmetic wraps.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_tables = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1); the table is kept and grows when needed."""
    table = _tables[base]
    if len(table) < count:
        grown = np.empty(max(count, 2 * len(table), 1 << 16), np.uint64)
        grown[0], done = 1, 1
        with np.errstate(over="ignore"):
            while done < len(grown):
                more = min(done, len(grown) - done)
                grown[done : done + more] = grown[:more] * (grown[done - 1] * np.uint64(base))
                done += more
        _tables[base] = table = grown
    return table[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running(values: np.ndarray) -> np.ndarray:
    """Running sums, one longer than ``values``, for ``between``."""
    out = np.zeros(len(values) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=out[1:])
    return out


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unmixed hashes of the sequences from ``start`` up to ``end``."""
    with np.errstate(over="ignore"):
        return (sums[end] - sums[start]) * powers(INVERSE, len(sums))[start]


def windows(sums: np.ndarray, length: int) -> np.ndarray:
    """Mixed hashes of all windows of ``length``."""
    if len(sums) <= length:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(sums) - length))


SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    edge = np.diff(np.concatenate(([True], SPACE[text], [True])).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[:-rest], x[rest:]) if rest else x
