"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its paths exceeds
``max_distance``. To distribute the work, the bits are partitioned into ``max_distance + 1`` blocks. Two matching
fingerprints agree on at least one block, so they share a subtrie in the trie that tests that block first, and subtries
can be searched independently. A subtrie that is too large for one task is split again on its remaining bits.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import get_shuffle_partitions
from pressgauge.operators.joins import lookup_join, estimate_numeric_bytes
from pressgauge.sources.scratch import materialize

# A subtrie is keyed by the mask of bits already tested (``fixed``) and the values of those bits (``prefix``).
SUBTRIE_KEYS = ["fixed", "prefix"]
SUBTRIE_ROWS = 20_000

# Approximate number of fingerprints per search (in whole subtries), and maximum number of node pairs per step.
ROWS_PER_SEARCH = 100_000
PAIRS_PER_STEP = 2**17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_rows: int = SUBTRIE_ROWS
) -> DataFrame:
    """Return (src, dst) edges spanning each connected component of matching, distinct ``fingerprint`` values.

    Every matching pair is found, but each search returns only its local spanning forest, so dense groups produce no
    more edges than they have members. Subtries with more than ``subtrie_rows`` fingerprints are split before searching.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    root_rows = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("fixed")
    )
    rows = _expand_subtries(root_rows, [0], max_distance)
    num_rows = (max_distance + 1) * fingerprints.count()
    ready_rows = rows.limit(0)
    while True:
        sizes = (
            rows.groupBy(*SUBTRIE_KEYS)
            .count()
            .filter(F.col("count") > max(subtrie_rows, 2**max_distance))
        )
        oversized = materialize(sizes, "subtries")
        num_oversized, num_members, masks = oversized.agg(
            F.count("*"), F.sum("count"), F.collect_set("fixed")
        ).first()
        if not num_oversized:
            break
        joined = lookup_join(
            rows, oversized, SUBTRIE_KEYS, estimate_numeric_bytes(num_oversized, 3)
        )
        ready_rows = ready_rows.unionByName(
            joined.filter(F.col("count").isNull()).drop("count")
        )
        rows = materialize(
            _expand_subtries(
                joined.filter(F.col("count").isNotNull()), masks, max_distance
            ),
            "subtries",
        )
        num_rows += max_distance * num_members

    def search(table: pa.Table) -> pa.Table:
        return _search_subtries(table, max_distance)

    num_buckets = max(
        4 * get_shuffle_partitions(rows.sparkSession), ceil(num_rows / ROWS_PER_SEARCH)
    )
    bucketed = ready_rows.unionByName(rows).withColumn(
        "search", F.pmod(F.xxhash64(*SUBTRIE_KEYS), F.lit(num_buckets))
    )
    return bucketed.groupBy("search").applyInArrow(search, "src bigint, dst bigint")


def _expand_subtries(rows: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """Explode each fingerprint into one subtrie per block of its free bits. ``masks`` are the values of ``fixed``."""

    def format_child_masks(mask: int) -> str:
        free_bits = [
            bit
            for bit in np.left_shift(1, np.arange(63, -1, -1)).tolist()
            if not mask & bit
        ]
        blocks = np.array_split(free_bits, max_distance + 1)
        return ", ".join(
            f"{mask | int(np.bitwise_or.reduce(block))}L" for block in blocks
        )

    map_entries = ", ".join(
        f"{mask}L, array({format_child_masks(mask)})" for mask in masks
    )
    exploded = rows.select(
        "fingerprint", F.explode(F.expr(f"map({map_entries})[fixed]")).alias("fixed")
    )
    return exploded.withColumn(
        "prefix", F.col("fingerprint").bitwiseAND(F.col("fixed"))
    )


class PatriciaTries:
    """Path-compressed binary tries over runs of sorted, distinct keys that begin at ``starts``.

    For each node, ``first`` is the index of its first key, ``undecided`` masks its branching bit and all lower bits
    (zero for a leaf), and its children are ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        first = starts
        last = np.append(starts[1:], len(keys)) - 1
        levels, num_nodes = [], 0
        while len(first):
            num_nodes += len(first)
            is_internal = first < last
            levels.append(
                (
                    first,
                    keys[first] ^ keys[last],
                    num_nodes + 2 * (np.cumsum(is_internal) - 1),
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            splits = _find_split_indices(keys, first, last)
            first = np.column_stack([first, splits]).ravel()
            last = np.column_stack([splits - 1, last]).ravel()
        self.first, self.undecided, self.child = map(np.concatenate, zip(*levels))
        for shift in (1, 2, 4, 8, 16, 32):
            self.undecided |= self.undecided >> shift
        self.path = keys[self.first]

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all keys in the same trie that differ in at most ``max_distance`` bits."""
        left_children = self.child[self.undecided > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIRS_PER_STEP:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            undecided = self.undecided[left] | self.undecided[right]
            within_distance = (
                np.bitwise_count((self.path[left] ^ self.path[right]) & ~undecided)
                <= max_distance
            )
            is_match = within_distance & (undecided == 0)
            is_active = within_distance & (undecided > 0)
            yield self.first[left[is_match]], self.first[right[is_match]]
            if is_active.any():
                left, right = left[is_active], right[is_active]
                higher = np.where(
                    self.undecided[left] >= self.undecided[right], left, right
                )
                children = self.child[higher]
                lower = left + right - higher
                stack.append(
                    (np.concatenate([children, children + 1]), np.tile(lower, 2))
                )


def _find_split_indices(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first key on the same branch as the range's last key."""
    low, high = first, last
    while (high - low > 1).any():
        middle = (low + high) // 2
        in_upper_branch = (keys[middle] ^ keys[last]) < (keys[middle] ^ keys[first])
        low = np.where(in_upper_branch, low, middle)
        high = np.where(in_upper_branch, middle, high)
    return high


def _search_subtries(table: pa.Table, max_distance: int) -> pa.Table:
    fixed, prefix, fingerprint = (
        table[name].to_numpy() for name in (*SUBTRIE_KEYS, "fingerprint")
    )
    order = np.lexsort((fingerprint.view(np.uint64), prefix, fixed))
    fixed = fixed[order]
    prefix = prefix[order]
    fingerprint = fingerprint[order]
    starts = np.flatnonzero(
        np.append(True, (fixed[1:] != fixed[:-1]) | (prefix[1:] != prefix[:-1]))
    )

    roots = np.arange(len(fingerprint))
    for left, right in PatriciaTries(fingerprint.view(np.uint64), starts).links(
        max_distance
    ):
        roots = _union_sets(roots, left, right)
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {"src": fingerprint[roots[is_non_root]], "dst": fingerprint[is_non_root]}
    )


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and compress paths, so every member points to the lowest index in its set."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
