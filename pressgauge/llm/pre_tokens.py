"""Split texts into *pre-tokens*, the units within which byte-pair encoding (BPE) merges are applied."""

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from pressgauge.llm.batches import iter_text_slices
from pressgauge.llm.packing import lengths_to_offsets

# The standard byte-level BPE split pattern, and the contraction suffixes it splits off after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# An end-of-text marker, followed by the character classes the pattern distinguishes.
END, BLANK, LETTER, NUMBER, OTHER = range(5)

# Invalid UTF-8 bytes are matched as individual characters and round-trip unchanged.
DECODE_ERROR_HANDLER = "surrogateescape"

# Bytes of text per slice, small enough for the working arrays to fit in the CPU cache.
CACHED_BYTES = 2**16


class PreTokenizer:
    """Splits texts into the matches of ``pattern``.

    The default pattern splits wherever the character class changes, except around whitespace and contractions. It has
    a vectorized implementation that is several times faster than regex matching. Any other pattern falls back to the
    ``regex`` package and uses that package's Unicode version.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._kinds = _build_char_class_table()
        self._widths = np.digitize(
            np.arange(len(self._kinds)), [0, 0x80, 0x800, 0x10000]
        ).astype(np.int8)
        self._widths[0xDC80:0xDD00] = 1

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text. Both texts and pre-tokens are binary."""
        return pa.concat_arrays(
            [
                self._split_slice(texts[row_slice])
                for row_slice in iter_text_slices(texts, CACHED_BYTES)
            ]
        )

    def _split_slice(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = texts.to_pylist()
        strings = [
            raw_text.decode(errors=DECODE_ERROR_HANDLER) for raw_text in raw_texts
        ]
        if self._pattern.pattern != SPLIT_PATTERN:
            matches_per_text = map(self._pattern.finditer, strings)
            words = [
                [match[0].encode(errors=DECODE_ERROR_HANDLER) for match in matches]
                for matches in matches_per_text
            ]
            return pa.array(words, pa.list_(pa.binary()))

        code_points = np.frombuffer(
            "\0".join(chain(strings, [""])).encode("utf-32-le", "surrogatepass"), "<i4"
        )
        char_classes = self._kinds.take(code_points)
        byte_widths = self._widths.take(code_points)
        text_offsets = lengths_to_offsets(
            np.array([len(string) + 1 for string in strings], int)
        )
        char_classes[text_offsets[1:] - 1], byte_widths[text_offsets[1:] - 1] = END, 0
        word_starts = _find_word_starts(code_points, char_classes)
        byte_offsets = lengths_to_offsets(byte_widths)[
            np.append(word_starts, len(code_points))
        ]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(b"".join(raw_texts))]
        words = pa.Array.from_buffers(pa.binary(), len(word_starts), buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_offsets), words
        )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class in tiktoken, since each Unicode version adds letters and numbers.

    An encoding with only single-byte tokens returns the bytes of whatever its pattern matches.
    """
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.int8)
    for char_class, pattern in {
        BLANK: r"\s",
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
    }.items():
        encoding = tiktoken.Encoding(
            "kinds",
            pat_str=pattern,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        char_classes[
            list(map(ord, bytes(encoding.encode_ordinary(all_chars)).decode()))
        ] = char_class
    return char_classes


def _find_word_starts(code_points: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    is_start = np.diff(char_classes, prepend=np.int8(END)) != 0

    # Split off the last whitespace character before a word. If it is a space, attach it to that word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == BLANK) & (char_classes[1:] > BLANK)
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = True, code_points[
        last_whitespace
    ] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_start[match_starts + 1], is_start[match_starts + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_start & (char_classes != END))
