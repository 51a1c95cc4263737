"""Aggregates over window frames bounded by both row count and age.

A Spark window frame supports only one of these bounds. Collecting the preceding rows into an array and
filtering it with higher-order functions supports both, but is interpreted and several times slower than
aggregating Arrow batches with NumPy. Spark still handles partitioning and sorting; this module only receives
sorted batches, and carries `depth` rows over from one batch to the next.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Row flags, in order: included in the history of later rows; included in the output; first row of its group.
REMEMBERED = "_remembered"
ANSWERED = "_answered"
OPENS_GROUP = "_opens_group"
# Packs several history entries into one row: a struct with one array, oldest first, for each column that varies.
ENTRIES = "_entries"

# Number of rows aggregated at a time, small enough for their frames to fit in the CPU cache.
_TILE_ROWS = 1024


class WindowFrame(NamedTuple):
    """An aggregate of `column` over the history entries that are `min_age` to `max_age` seconds old.

    Both bounds are inclusive. Sums accumulate in arrival order. An empty frame yields 0, or infinity for 'min'.
    """

    aggregate: Literal["count", "sum", "sum_of_squares", "min", "distinct"]
    column: str = "ts"
    max_age: float = math.inf
    min_age: float = 0.0


def reduce_frames(
    batches: Iterable[pa.RecordBatch], depth: int, frames: Mapping[str, WindowFrame]
) -> Iterator[pa.RecordBatch]:
    """Yield the `ANSWERED` rows of sorted batches, appending one double column per frame."""
    columns = {"ts"} | {frame.column for frame in frames.values()}
    history: dict[str, np.ndarray] = {}
    n_buffered = 0
    for batch in filter(len, batches):
        is_history, is_output, is_group_start = (
            batch[flag].to_numpy(zero_copy_only=False)
            for flag in (REMEMBERED, ANSWERED, OPENS_GROUP)
        )
        counts, entries = _extract_history_entries(batch, is_history, columns)
        for name, values in entries.items():
            buffered = (
                history[name][-depth:]
                if name in history
                else np.zeros(depth, values.dtype)
            )
            history[name] = np.concatenate([buffered, values])

        # A row's entries are the last `sizes` of the `depth` slots starting at its offset in `history`.
        offsets = np.cumsum(counts) - counts
        sizes = np.minimum(
            offsets
            - np.maximum.accumulate(np.where(is_group_start, offsets, -n_buffered)),
            depth,
        )
        n_buffered = sizes[-1] + counts[-1]

        if is_output.any():
            rows = batch.select(
                [name for name in batch.schema.names if name != ENTRIES]
            ).filter(is_output)
            results = _reduce_batch(
                history,
                rows["ts"].to_numpy(),
                offsets[is_output],
                sizes[is_output],
                depth,
                frames,
            )
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *results], [*rows.schema.names, *frames]
            )


def _extract_history_entries(
    batch: pa.RecordBatch, remembered: np.ndarray, columns: Iterable[str]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the number of history entries each row adds, and the flattened `columns` of those entries."""
    counts = remembered.astype(np.intp)
    packed_arrays = {}
    if ENTRIES in batch.schema.names:
        packed_arrays = dict(
            zip((field.name for field in batch[ENTRIES].type), batch[ENTRIES].flatten())
        )
        is_packed_row = batch[ENTRIES].is_valid().to_numpy(zero_copy_only=False)
        counts[is_packed_row] = (
            packed_arrays["ts"].value_lengths().drop_null().to_numpy()
        )
        is_packed_entry = is_packed_row.repeat(counts)
    entries = {
        name: batch[name].to_numpy(zero_copy_only=False).repeat(counts)
        for name in columns
    }
    for name, values in packed_arrays.items():
        entries[name][is_packed_entry] = values.flatten().to_numpy(zero_copy_only=False)
    return counts, entries


def _reduce_batch(
    history: Mapping[str, np.ndarray],
    timestamps: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    frames: Mapping[str, WindowFrame],
) -> np.ndarray:
    """Return one row of results per frame. Working matrices have shape (history slots, output rows), oldest first."""
    results = np.empty((len(frames), len(timestamps)))
    slots = np.arange(depth, dtype=np.int32)[:, None]
    age_ranges = {(frame.min_age, frame.max_age) for frame in frames.values()}
    for start in range(0, len(timestamps), _TILE_ROWS):
        tile = slice(start, start + _TILE_ROWS)
        entries = _build_history_matrices(history, offsets[tile], depth)
        is_filled = slots >= (depth - sizes[tile]).astype(np.int32)
        with np.errstate(over="ignore"):
            age = timestamps[tile] - entries["ts"]
            min_age_masks = {
                low: is_filled & (age >= low) for low in {low for low, _ in age_ranges}
            }
            frame_masks = {
                (low, high): _frame_mask(min_age_masks[low], age, high)
                for low, high in age_ranges
            }
            for result, frame in zip(results, frames.values()):
                mask = frame_masks[frame.min_age, frame.max_age]
                result[tile] = _aggregate(
                    frame.aggregate, entries[frame.column][-len(mask) :], mask
                )
    return results


def _build_history_matrices(
    history: Mapping[str, np.ndarray], offsets: np.ndarray, depth: int
) -> dict[str, np.ndarray]:
    """Return the `depth` entries starting at each offset. Zero-copy for consecutive offsets, as in a table build."""
    if (np.diff(offsets) == 1).all():
        span = slice(offsets[0], offsets[-1] + depth)
        return {
            name: sliding_window_view(values[span], len(offsets))
            for name, values in history.items()
        }
    indices = np.arange(depth)[:, None] + offsets
    return {name: values.take(indices, mode="clip") for name, values in history.items()}


def _frame_mask(
    min_age_mask: np.ndarray, age: np.ndarray, max_age: float
) -> np.ndarray:
    """Return the mask of entries in a frame, trimming the leading (oldest) slots that no output row uses."""
    mask = min_age_mask if max_age == math.inf else min_age_mask & (age <= max_age)
    return mask[np.append(mask[:-1].any(axis=1), True).argmax() :]


def _aggregate(aggregate: str, values: np.ndarray, inside: np.ndarray) -> np.ndarray:
    if aggregate == "count":
        return _count_flags(inside)
    if aggregate == "sum":
        return reduce(np.add, values * inside, 0.0)
    if aggregate == "sum_of_squares":
        return reduce(np.add, np.square(values * inside), 0.0)
    if aggregate == "min":
        return values.min(axis=0, where=inside, initial=np.inf)
    # Fill slots outside the frame with a value from inside it, so they don't affect the distinct count.
    fill_values = np.take_along_axis(values, inside.argmax(axis=0)[None], axis=0)
    sorted_values = np.sort(np.where(inside, values, fill_values), axis=0)
    return _count_flags(sorted_values[1:] != sorted_values[:-1], inside.any(axis=0))


def _count_flags(flags: np.ndarray, extra: np.ndarray | bool = False) -> np.ndarray:
    """Count the true flags per column, plus one `extra` flag. Uses the narrowest dtype that fits, for speed."""
    return (
        flags.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(flags) + 1))
        + extra
    )
