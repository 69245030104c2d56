"""Varint encoding (7 bits per byte) for lists of small integers. Halves shuffle size compared with integer arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAYLOAD_BITS = 7
CONTINUATION_BIT = 1 << PAYLOAD_BITS
MAX_VARINT_BYTES = 5


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode consecutive lists of the given ``lengths`` as one byte string each. Values must be in [0, 2**31 - 1]."""
    widths = sum(
        (values >= CONTINUATION_BIT**i for i in range(1, MAX_VARINT_BYTES)),
        np.ones(len(values), np.int8),
    )
    starts = lengths_to_offsets(widths)
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values >= CONTINUATION_BIT
        encoded[positions] = values.astype(np.uint8) | has_more * np.uint8(
            CONTINUATION_BIT
        )
        values, positions = (
            values.compress(has_more) >> PAYLOAD_BITS,
            positions.compress(has_more) + 1,
        )
    buffers = [
        None,
        pa.py_buffer(starts[lengths_to_offsets(lengths)]),
        pa.py_buffer(encoded),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def decode_varints(strings: pa.Array) -> pa.ListArray:
    """Decode byte strings produced by :func:`encode_varints` into lists of integers."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary())), b""
    )[0]
    encoded = np.frombuffer(joined.as_buffer(), np.uint8)
    starts = np.append(0, np.flatnonzero(encoded < CONTINUATION_BIT) + 1)
    widths = np.diff(starts)
    values = np.zeros(len(starts) - 1, np.int32)
    for i in range(MAX_VARINT_BYTES):
        indices = np.flatnonzero(widths > i)
        values[indices] |= (encoded[starts[indices] + i] % CONTINUATION_BIT).astype(
            np.int32
        ) << PAYLOAD_BITS * i
    list_offsets = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(strings).to_numpy())
    )
    return pa.ListArray.from_arrays(list_offsets, values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
