"""Helpers for Arrow text batches within a task: size-bounded slicing and dictionary encoding of words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about ten times the text size, so cap slices regardless of the session's batch size.
SLICE_BYTES = 8 * 2**20


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each holding at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. ``ids`` indexes into ``distinct`` and ``owners`` into the source texts."""

    distinct: pa.BinaryArray
    ids: np.ndarray
    owners: np.ndarray
    nb_texts: int

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = True) -> Self:
        """Split UTF-8 bytes on ASCII whitespace, lowercasing ASCII letters by default."""
        strings = texts.cast(pa.binary()).view(pa.string())
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if lower else strings
        )
        words = word_lists.flatten().view(pa.binary())
        non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        return np.bincount(
            self.owners, values[self.ids], minlength=self.nb_texts
        ).astype(np.float64)
