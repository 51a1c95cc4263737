"""NumPy helpers for processing Arrow batches within a task: chunking, token spans, hashing and grouping."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

# Odd 64-bit multipliers with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Byte spans of tokens. The tokens of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    totals = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    totals, totals[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def tokenize(data: bytes, offsets: np.ndarray, byte_class_table: bytes) -> Tokens:
    """Split each text into maximal runs of bytes of the same class. Bytes of class 0 are delimiters."""
    byte_classes = np.frombuffer(data.translate(byte_class_table), np.uint8)
    is_boundary = np.append(changes(byte_classes), True)
    is_boundary[offsets] = True
    in_token = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    return Tokens(
        starts,
        np.flatnonzero(is_boundary[1:] & in_token) + 1,
        np.searchsorted(starts, offsets),
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return integer prefix sums along the first axis, with a leading zero."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals


def cells(data: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    values = values * GOLDEN_RATIO_64
    for _ in range(2):
        values ^= values >> 32
        values *= _MIX_MULTIPLIER
    values ^= values >> 32
    return values


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows, lengths = cells(data), stops - starts
    hashes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of 64 bits into a hash. This is the inverse of `to_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given undirected edges `(left[i], right[i])`."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
        labels_differ = left != right
        left = left[labels_differ]
        right = right[labels_differ]
    return labels


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same integer key are in one batch. The input must be sorted by `key`."""
    buffer: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if keys[-1] != buffered_key:
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if buffer or last_group_start:
                yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            buffered_key = keys[-1]
            batch = batch[last_group_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
