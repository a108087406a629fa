"""BagMinHash signatures: equal components estimate the weighted Jaccard similarity of multisets.

Every element owns a hierarchy of Poisson processes, one for each band of weights
[0, 1), [1, 2), [2, 4), ...  A point of a process has an arrival time, a signature
component and a weight level; it counts for a multiset that holds the element with
more than that weight.  A component is the earliest point that counts, so two multisets
agree in it with a probability of exactly (sum of minima) / (sum of maxima).
Only points before a time by which all components are almost surely filled are made,
so long documents cost little more than short ones; if one is still empty, time doubles.
"""

from __future__ import annotations

import numpy as np

from tidewire.llm.text_arrays import mix

_STEP = np.uint64(0xA0761D6478BD642F)
#: Points made at once for each element that is still early enough.
_RUNS = (1, 1, 2, 4, 8, 16, 32)
_LAST_RUN = 64


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _weight_bands(weights: np.ndarray) -> list[tuple[float, float]]:
    """Lower ends and widths of the bands that the largest weight reaches."""
    bands, top = [(0.0, 1.0)], 1.0
    while top < weights.max():
        bands.append((top, top))
        top *= 2
    return bands


def signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """An ``n_rows`` x ``size`` array of 32-bit components; a row without elements is all ones.

    ``rows``, ``elements`` and ``weights`` list each row's distinct elements with their counts.
    """
    out = np.full(n_rows * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    totals = np.bincount(rows, weights, n_rows)
    ends = size * (np.log(size) + 3) / np.maximum(totals, 1)
    while len(rows):
        for k, (low, width) in enumerate(_weight_bands(weights)):
            reached = weights > low if k else slice(None)
            _add_points(out, rows[reached], mix(elements[reached] + np.uint64(k)), weights[reached], low, width, ends, size)
        empty = (out.reshape(n_rows, size) == np.iinfo(np.uint64).max).any(axis=1)
        again = empty[rows]
        rows, elements, weights, ends = rows[again], elements[again], weights[again], ends * 2
    return (out & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_rows, size)


def _add_points(out: np.ndarray, rows: np.ndarray, seeds: np.ndarray, weights: np.ndarray, low: float, width: float,
                ends: np.ndarray, size: int) -> None:
    """Put each process's points before its row's end into the row's components, the earliest first."""
    times, turn = np.zeros(len(rows)), 0
    while len(rows):
        run = _RUNS[turn] if turn < len(_RUNS) else _LAST_RUN
        points = mix(seeds[:, None] + (np.arange(run, dtype=np.uint64) + np.uint64(turn << 8)) * _STEP)
        gaps = np.log(_uniform(points))
        gaps /= -width
        gaps[:, 0] += times
        arrivals = np.cumsum(gaps, axis=1)
        early = arrivals < ends[rows][:, None]
        at, _ = np.nonzero(early)
        points, when = mix(points[early]), arrivals[early]
        if low:
            counts = low + width * _uniform(mix(points)) < weights[at]
            at, points, when = at[counts], points[counts], when[counts]
        place = rows[at] * size + ((points >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        order = when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(out, place, order | (points & np.uint64(0xFFFFFFFF)))
        going = early[:, -1]
        rows, seeds, weights, times, turn = rows[going], seeds[going], weights[going], arrivals[going, -1], turn + 1
