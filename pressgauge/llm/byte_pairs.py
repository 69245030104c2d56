"""Byte-level BPE tokenization of individual words using a public vocabulary."""

from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import Self

from pressgauge.llm.pre_tokens import SPLIT_PATTERN
from pressgauge.llm.tokenizer_files import resolve_tokenizer_path, read_ranks

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class BytePairTokenizer:
    """A tokenizer defined by its merge ``ranks``, which are also the token ids, and a ``pattern`` that matches words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(
        cls,
        filename: str = DEFAULT_RANKS_FILE,
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Self:
        """Load a ``.tiktoken`` rank file from ``directory``, which defaults to TOKENIZER_DIR."""
        return cls(read_ranks(resolve_tokenizer_path(filename, directory)), pattern)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by merging adjacent parts until no pair forms a token.

    The lowest rank merges first, leftmost on ties. Candidates are kept in a heap, so n bytes take O(n log n) time.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 3))
    prev_pos = list(range(-1, size))
    merges = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapify(merges)
    while merges:
        _, start, stop = heappop(merges)
        middle = next_pos[start]
        if next_pos[middle] == stop:
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, size + 1, start
            if start and (rank := get_rank(word[prev_pos[start] : stop])) is not None:
                heappush(merges, (rank, prev_pos[start], stop))
            if (
                stop < size
                and (rank := get_rank(word[start : next_pos[stop]])) is not None
            ):
                heappush(merges, (rank, start, next_pos[stop]))
    return [
        ranks[word[start:stop]] for start, stop in enumerate(next_pos) if stop <= size
    ]
