"""Batched periodic run detection using the dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

A *basic factor* is a substring whose length is a power of two. Level k of the dictionary assigns an id to the factor
of length 2**k at every position, based on the ids of its two halves. Equal factors get the same id.
"""

import numpy as np


def find_maximal_runs(
    symbols: np.ndarray, min_repeats: int, min_length: int
) -> np.ndarray:
    """Rows of (start, period, length), sorted, for all runs of at least three repeats. Texts must share no symbol.

    Take a run of period q and the level whose factors are the shortest with at least q symbols. The factor at the
    run's start recurs every q symbols and nowhere between, so its occurrences form a progression that proposes q.
    A proposal is never a multiple of a run's period, since the factor would have recurred sooner.
    """
    levels = []
    candidates = [np.empty((0, 2), np.int64)]
    positions, keys = np.arange(len(symbols)), symbols
    while len(positions):
        size = 1 << len(levels)
        order = np.argsort(keys, kind="stable")
        occurrences = positions[order]
        is_first = np.diff(keys[order], prepend=-1) != 0
        candidates.append(
            _find_arithmetic_progressions(
                occurrences, is_first, 2 * size, min_repeats - 2
            )
        )

        # A factor's id is its first position. Prune unique factors, which cannot be part of a longer repeated one.
        factor_ids = np.arange(len(symbols) + 1, dtype=np.int32)
        factor_ids[occurrences] = occurrences[is_first][np.cumsum(is_first) - 1]
        levels.append(factor_ids)
        is_repeated = np.zeros(len(factor_ids), bool)
        is_repeated[occurrences] = ~(is_first & np.append(is_first[1:], True))
        positions = np.flatnonzero(is_repeated[:-size] & is_repeated[size:])
        keys = (
            factor_ids[positions].astype(np.int64) << 32 | factor_ids[positions + size]
        )

    anchors, periods = np.unique(np.concatenate(candidates), axis=0).T
    starts, stops = _extend(levels, anchors, periods)
    runs = np.column_stack([starts, periods, stops - starts])
    return np.unique(
        runs[stops - starts >= np.maximum(min_length, min_repeats * periods)], axis=0
    )


def _find_arithmetic_progressions(
    occurrences: np.ndarray, is_first: np.ndarray, max_gap: int, min_steps: int
) -> np.ndarray:
    """Return (first occurrence, step) rows for evenly spaced occurrences of a factor at most ``max_gap`` apart."""
    steps = np.where(is_first[1:], 0, np.diff(occurrences))
    starts = np.flatnonzero(np.diff(steps, prepend=0))
    long_enough = np.diff(starts, append=len(steps)) >= min_steps
    starts = starts[long_enough & (steps[starts] > 0) & (steps[starts] <= max_gap)]
    return np.column_stack([occurrences[starts], steps[starts]])


def _extend(
    levels: list[np.ndarray], anchors: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each run left and right from its anchor by comparing successively shorter factors one period apart."""
    starts, cursors = anchors.copy(), anchors.copy()
    for level, factor_ids in reversed(list(enumerate(levels))):
        size = 1 << level
        cursors += size * (factor_ids[cursors] == factor_ids[cursors + periods])
        previous = np.maximum(starts - size, 0)
        starts -= size * (
            (starts >= size) & (factor_ids[previous] == factor_ids[previous + periods])
        )
    return starts, cursors + periods
