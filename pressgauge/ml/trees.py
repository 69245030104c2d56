"""NumPy decision tree routines that run within a single task. :mod:`pressgauge.ml.forest` distributes them."""

from math import exp, factorial
from typing import NamedTuple

import numpy as np

MAX_BINS = 32

# Histograms and predictions are computed in blocks whose working arrays fit in the CPU cache.
BLOCK_ROWS = 40_000

# Up to this depth there are few enough nodes that evaluating each on all rows with bitmasks beats per-row traversal.
BITWISE_LEVELS = 8

# Lookup table from a random value of DRAW_BITS bits to a row's bootstrap count, distributed as Poisson(1).
DRAW_BITS = 12
POISSON_CDF = np.cumsum([exp(-1) / factorial(n) for n in range(12)])
BOOTSTRAP_COUNTS = POISSON_CDF.searchsorted(
    (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
).astype(np.uint8)

# An impurity decrease below this fraction of the node's weight is treated as rounding error.
EPSILON = 1e-12


class Tree(NamedTuple):
    """A decision tree stored as node arrays in breadth-first order, with ``depth`` levels below the root.

    The last ``nb_open`` nodes are open, meaning not yet evaluated for a split. A row goes to node ``left`` if its bin
    for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise. A leaf points to itself. ``weights`` holds each
    node's weighted class counts.
    """

    depth: int
    nb_open: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    weights: np.ndarray


def root(nb_classes: int) -> Tree:
    """Create an untrained tree with a single open root node."""
    return Tree(
        0,
        1,
        np.array([0]),
        np.array([MAX_BINS], np.uint8),
        np.array([0]),
        np.zeros((1, nb_classes)),
    )


def bin_edges(sample: np.ndarray) -> list[float]:
    """Compute bin edges: one bin per distinct value, or quantile bins if there are more than ``MAX_BINS`` values."""
    values, counts = np.unique(sample, return_counts=True)
    lower_indices = np.arange(MAX_BINS - 1)
    if len(values) > MAX_BINS:
        quantile_indices = counts.cumsum().searchsorted(
            (lower_indices + 1) * len(sample) / MAX_BINS
        )
        lower_indices = (
            np.maximum.accumulate(quantile_indices - lower_indices) + lower_indices
        )
    lower_indices = lower_indices[lower_indices < len(values) - 1]
    return (values[lower_indices] / 2 + values[lower_indices + 1] / 2).tolist()


def bin_features(columns: list, edges: list[list[float]]) -> np.ndarray:
    """Convert feature columns to a uint8 matrix of bin indices with shape (rows, features)."""
    return np.column_stack(
        [
            np.searchsorted(col_edges, col).astype(np.uint8)
            for col, col_edges in zip(columns, edges)
        ]
    )


def compute_split_masks(bins: np.ndarray) -> list[np.ndarray]:
    """Compute a bitmask per row block, feature and threshold, with a bit set for each row that goes right.

    All trees split on the same bins, so they can share the masks.
    """
    thresholds = np.arange(MAX_BINS + 1, dtype=np.uint8)[:, None]
    masks = []
    for offset in range(0, len(bins), BLOCK_ROWS):
        columns = bins[offset : offset + BLOCK_ROWS].T.copy()
        masks.append(
            np.concatenate(
                [np.packbits(column > thresholds, axis=1) for column in columns]
            )
        )
    return masks


def traverse_upper_levels(
    tree: Tree, block_masks: np.ndarray, nb_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Route a block through the bitwise levels. Return each row's path (one bit per level) and each path's end node."""
    levels = min(tree.depth, BITWISE_LEVELS)
    mask_indices = tree.feature * (MAX_BINS + 1) + tree.cut
    right = tree.left + (tree.cut < MAX_BINS)
    paths = np.zeros(nb_rows, np.uint8)
    end_nodes = np.zeros(1, np.intp)
    path_masks = np.empty((2**levels, block_masks.shape[1]), np.uint8)
    path_masks[0] = 0xFF
    for level in range(levels):
        node_masks = path_masks[: 2**level]
        right_masks = path_masks[2**level : 2 ** (level + 1)]
        # Indices are always in range; mode="clip" only avoids the buffered copy made by the default mode.
        block_masks.take(
            mask_indices.take(end_nodes), axis=0, out=right_masks, mode="clip"
        )
        right_masks &= node_masks
        if level + 1 < levels:
            node_masks ^= right_masks
        paths += (
            np.unpackbits(np.bitwise_or.reduce(right_masks), count=nb_rows) * 2**level
        )
        end_nodes = np.concatenate([tree.left.take(end_nodes), right.take(end_nodes)])
    return paths, end_nodes


def find_leaf_nodes(
    tree: Tree, nodes: np.ndarray, bins: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each row's leaf, continuing the traversal from the ``nodes`` reached after the bitwise levels.

    ``starts`` holds each row's offset in the flattened ``bins``.
    """
    for _ in range(BITWISE_LEVELS, tree.depth):
        nodes = tree.left.take(nodes) + (
            bins.take(starts + tree.feature.take(nodes)) > tree.cut.take(nodes)
        )
    return nodes


def bootstrap(hashes: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Derive each row's bootstrap count from its 32-bit hash and the tree's odd ``multiplier``."""
    return BOOTSTRAP_COUNTS.take(hashes * multiplier >> (32 - DRAW_BITS))


def compute_histograms(
    tree: Tree,
    candidate_features: np.ndarray,
    multiplier: np.uint32,
    bins: np.ndarray,
    labels: np.ndarray,
    hashes: np.ndarray,
    split_masks: list[np.ndarray] | None = None,
) -> np.ndarray:
    """Count bootstrap rows by bin and class for each entry of ``candidate_features`` (one column per open node).

    Histograms can be summed across partitions. Pass the result of :func:`compute_split_masks` to reuse it across trees.
    """
    nb_nodes, nb_classes = tree.weights.shape
    # Rows that end in an earlier leaf are counted in dummy slot 0, which is cheaper than filtering them out.
    slots = np.pad(np.arange(1, tree.nb_open + 1), (nb_nodes - tree.nb_open, 0))
    candidate_features = np.pad(candidate_features, ((0, 0), (1, 0))).take(
        slots, axis=1
    )
    node_offsets = slots * nb_classes * MAX_BINS
    histograms = np.zeros(
        (len(candidate_features), (tree.nb_open + 1) * MAX_BINS * nb_classes)
    )
    for offset, block_masks in zip(
        range(0, len(hashes), BLOCK_ROWS), split_masks or compute_split_masks(bins)
    ):
        sample_counts = bootstrap(hashes[offset : offset + BLOCK_ROWS], multiplier)
        paths, end_nodes = traverse_upper_levels(tree, block_masks, len(sample_counts))
        in_bag = np.flatnonzero(sample_counts > 0)
        sample_counts = sample_counts.take(in_bag).astype(float)
        starts = (in_bag + offset) * bins.shape[1]
        nodes = find_leaf_nodes(tree, end_nodes.take(paths.take(in_bag)), bins, starts)
        class_offsets = (
            node_offsets.take(nodes) + labels[offset:].take(in_bag) * MAX_BINS
        )
        for histogram, features in zip(histograms, candidate_features):
            histogram += np.bincount(
                class_offsets + bins.take(starts + features.take(nodes)),
                sample_counts,
                len(histogram),
            )
    return histograms[:, MAX_BINS * nb_classes :].astype(np.int32).ravel()


def split_open_nodes(
    tree: Tree,
    candidate_features: np.ndarray,
    histograms: np.ndarray,
    class_weights: list[float],
    min_leaf_rows: int,
) -> Tree:
    """Grow the tree by one level, giving each open node the valid split with the largest impurity decrease, if any."""
    counts = histograms.reshape(
        *candidate_features.shape, len(class_weights), MAX_BINS
    ).transpose(1, 0, 3, 2)
    left_counts = counts.cumsum(axis=2).reshape(tree.nb_open, -1, len(class_weights))
    child_counts = np.stack([left_counts, left_counts[:, -1:] - left_counts], axis=2)
    is_valid = child_counts.sum(axis=3).min(axis=2) >= min_leaf_rows
    child_counts = child_counts * class_weights
    parent_counts = left_counts[:, -1] * class_weights
    gains = np.where(
        is_valid,
        weighted_gini(parent_counts)[:, None] - weighted_gini(child_counts).sum(axis=2),
        0,
    )
    split_nodes = np.flatnonzero(
        gains.max(axis=1) > EPSILON * parent_counts.sum(axis=1)
    )
    best_splits = gains.argmax(axis=1)[split_nodes]

    first_open = len(tree.left) - tree.nb_open
    children = len(tree.left) + np.arange(2 * len(split_nodes))
    feature = np.pad(tree.feature, (0, len(children)))
    cut = np.pad(tree.cut, (0, len(children)), constant_values=MAX_BINS)
    left = np.concatenate([tree.left, children])
    parents = first_open + split_nodes
    feature[parents], cut[parents], left[parents] = (
        candidate_features[best_splits // MAX_BINS, split_nodes],
        best_splits % MAX_BINS,
        children[::2],
    )
    weights = np.concatenate(
        [
            tree.weights[:first_open],
            parent_counts,
            child_counts[split_nodes, best_splits].reshape(-1, len(class_weights)),
        ]
    )
    return Tree(tree.depth + 1, len(children), feature, cut, left, weights)


def weighted_gini(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the total weight, given per-class weights on the last axis."""
    return (weights * (1 - to_proportions(weights))).sum(axis=-1)


def to_proportions(amounts: np.ndarray) -> np.ndarray:
    """Normalise ``amounts`` to sum to 1 along the last axis, returning zeros where the total is 0."""
    total = amounts.sum(axis=-1, keepdims=True)
    return amounts / np.where(total > 0, total, 1)


def importances(tree: Tree, nb_features: int) -> np.ndarray:
    """Return each feature's fraction of the total impurity decrease over the tree's splits."""
    impurities = weighted_gini(tree.weights)
    parents = np.flatnonzero(tree.cut < MAX_BINS)
    decreases = (
        impurities[parents]
        - impurities[tree.left[parents]]
        - impurities[tree.left[parents] + 1]
    )
    return to_proportions(np.bincount(tree.feature[parents], decreases, nb_features))


def predict_classes(forest: list[Tree], bins: np.ndarray) -> np.ndarray:
    """Predict each row's class by soft voting, choosing the highest mean leaf probability across trees."""
    votes = np.zeros((len(bins), forest[0].weights.shape[1]))
    probs_by_tree = [to_proportions(tree.weights) for tree in forest]
    for offset, block_masks in zip(
        range(0, len(bins), BLOCK_ROWS), compute_split_masks(bins)
    ):
        block_votes = votes[offset : offset + BLOCK_ROWS]
        starts = (np.arange(len(block_votes)) + offset) * bins.shape[1]
        for tree, leaf_probs in zip(forest, probs_by_tree):
            paths, end_nodes = traverse_upper_levels(
                tree, block_masks, len(block_votes)
            )
            block_votes += leaf_probs.take(
                find_leaf_nodes(tree, end_nodes.take(paths), bins, starts), axis=0
            )
    return votes.argmax(axis=1)


def tree_to_columns(number: int, tree: Tree) -> dict[str, list]:
    """Serialise a tree and its ``number`` as the columns of a single-row table."""
    flat_tree = tree._replace(
        cut=tree.cut.astype(np.int64), weights=tree.weights.ravel()
    )
    return {"number": [number]} | {
        name: [value] for name, value in flat_tree._asdict().items()
    }
