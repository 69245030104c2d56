"""Subword lattices that sum over all segmentations under a fixed vocabulary, in log space, for batches of words."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm.batches import iter_text_slices

# Each word is prefixed with a space, as subword vocabularies expect, and ends with a sentinel outside the byte range.
WORD_END = 256
ALPHABET_SIZE = 257

# Bytes of input per lattice, chosen so that the lattice fits in the CPU cache.
LATTICE_BYTES = 2**16

# Long words, such as those in scripts without spaces, are split into sections of about this many bytes.
SECTION_BYTES = 64


class PieceTrie:
    """A byte trie of distinct pieces, including every single byte. Node 0 is the root; edge i leads to node i + 1."""

    def __init__(self, pieces: Sequence[bytes]):
        edges = {byte: byte + 1 for byte in range(256)}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * ALPHABET_SIZE + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.piece_at = np.full(len(edges) + 1, -1, dtype=np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offset, end offset and piece ID of every match in ``symbols``."""
        starts = np.flatnonzero(symbols != WORD_END)
        ends = starts + 1
        nodes = symbols[starts].astype(np.int64) + 1
        matches = []
        while len(starts):
            piece_ids = self.piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[matched], ends[matched], piece_ids[matched]))
            nodes = self.edges.get_indexer(nodes * ALPHABET_SIZE + symbols[ends]) + 1
            active = np.flatnonzero(nodes)
            starts = starts[active]
            ends = ends[active] + 1
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of words, with a node at each byte boundary and an arc for each matched piece.

    Every segmentation passes through any node that no piece spans, so a word's probability factorises exactly over
    the *sections* between such nodes. A short word is one section. Each section has a ``first`` and a ``last`` node.

    Arcs are sorted by start offset within their section. Each dynamic programming step processes all arcs at the same
    offset, so the Python loop scales with the longest section rather than the total length of the words.
    """

    def __init__(self, trie: PieceTrie, words: pa.BinaryArray):
        padded = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
        sizes = pc.binary_length(padded).to_numpy()
        word_starts = np.cumsum(sizes) - sizes
        word_ids = np.repeat(np.arange(len(words)), sizes)
        symbols = np.frombuffer(padded.buffers()[2], np.uint8, len(word_ids)).astype(
            np.int16
        )
        symbols[word_starts + sizes - 1] = WORD_END
        starts, ends, piece_ids = trie.occurrences(symbols)

        # Each cut point becomes two nodes: the last of one section and the first of the next.
        can_cut = (np.arange(len(symbols)) - word_starts[word_ids] >= SECTION_BYTES) & (
            symbols != WORD_END
        )
        cuts = _find_cut_points(starts, ends, can_cut)
        self.first = np.union1d(word_starts, cuts)
        if len(cuts):
            starts = starts + cuts.searchsorted(starts, "right")
            ends = ends + cuts.searchsorted(ends, "left")
            self.first += cuts.searchsorted(self.first, "right")
        self.word_at = np.insert(word_ids, cuts, word_ids[cuts])
        sizes = np.diff(self.first, append=len(self.word_at))
        self.last, self.section_start = self.first + sizes - 1, np.repeat(
            self.first, sizes
        )

        offsets = (np.arange(len(self.word_at)) - self.section_start).astype(
            np.min_scalar_type(sizes.max())
        )[starts]
        order = np.argsort(offsets, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = piece_ids[order]
        self.steps = np.append(0, np.cumsum(np.bincount(offsets)))

    def forward(self, arc_weights: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, marginalised over all paths from the start of its section.

        To score several models at once, pass one column of weights per model. The result has matching columns.
        """
        alpha = np.full((len(self.word_at), *arc_weights.shape[1:]), -np.inf)
        alpha[self.first] = 0.0
        for low, high in pairwise(self.steps):
            starts = self.starts[low:high]
            ends = self.ends[low:high]
            alpha[ends] = np.logaddexp(
                alpha.take(ends, axis=0),
                alpha.take(starts, axis=0) + arc_weights[low:high],
            )
        return alpha

    def arc_posteriors(self, arc_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each arc given its word, using the forward-backward algorithm."""
        beta = np.full(len(self.word_at), -np.inf)
        beta[self.last] = 0.0
        for high, low in pairwise(self.steps[::-1]):
            np.logaddexp.at(
                beta,
                self.starts[low:high],
                beta[self.ends[low:high]] + arc_weights[low:high],
            )
        normalized_alpha = self.forward(arc_weights) - beta[self.section_start]
        return np.exp(normalized_alpha[self.starts] + arc_weights + beta[self.ends])


def _find_cut_points(
    starts: np.ndarray, ends: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Return the first ``allowed`` position that no arc spans in each window of ``SECTION_BYTES``."""
    candidates = np.flatnonzero(allowed)
    if not len(candidates):
        return candidates
    max_ends = np.zeros(len(allowed), np.int64)
    np.maximum.at(max_ends, starts, ends)
    cut_points = candidates[
        np.maximum.accumulate(max_ends)[candidates - 1] == candidates
    ]
    return cut_points[np.diff(cut_points // SECTION_BYTES, prepend=-1) != 0]


def iter_lattices(
    trie: PieceTrie, words: pa.BinaryArray
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a (slice, lattice) pair for each consecutive batch of words."""
    return (
        (word_slice, Lattice(trie, words[word_slice]))
        for word_slice in iter_text_slices(words, LATTICE_BYTES)
    )


def log_marginals(
    trie: PieceTrie, words: pa.BinaryArray, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return natural-log word marginals over all segmentations, shaped (models, words), from (models, pieces) input."""
    marginals = np.empty((len(log_probabilities), len(words)))
    by_piece = np.ascontiguousarray(log_probabilities.T)
    for word_slice, lattice in iter_lattices(trie, words):
        section_log_probs = lattice.forward(by_piece.take(lattice.pieces, axis=0))[
            lattice.last
        ]
        for model_index, model_log_probs in enumerate(section_log_probs.T):
            marginals[model_index, word_slice] = np.bincount(
                lattice.word_at[lattice.last], model_log_probs
            )
    return marginals
