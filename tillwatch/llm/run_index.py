"""Run-length BWT index (r-index; Gagie, Navarro and Prezza, 2020) for a few hundred kilobytes of short strings."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import cells, changes, prefix_sums
from tillwatch.llm.suffixes import suffix_array


class Matches(NamedTuple):
    """Parallel arrays where the suffixes at `positions[i]` and `sources[i]` share a prefix of `lengths[i]` bytes."""

    positions: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """Run-length encoded Burrows-Wheeler transform (BWT) of the strings, with suffix array samples at run ends.

    Neither the text nor its full suffix array is stored. Positions are offsets into the concatenated strings,
    including one terminator per string; `starts` holds the offset of each string.
    """

    def __init__(self, strings: Sequence[bytes]):
        self._lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = prefix_sums(self._lengths + 1)[:-1]
        terminators = self.starts + self._lengths
        data = b"\0".join([*strings, b""])
        text = np.frombuffer(data, np.uint8) + np.uint16(1)
        text[terminators] = 0

        suffix_order = suffix_array(text)
        bwt = text.take(suffix_order - 1)
        is_head = changes(bwt)
        self._heads = np.flatnonzero(is_head)
        self._head_bits = np.packbits(
            np.pad(is_head, (0, -len(text) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = prefix_sums(np.bitwise_count(self._head_bits)) - 1
        self._terminator_rows = np.argsort(suffix_order[: len(strings)])
        self._terminators_above = suffix_order[self._terminator_rows - 1]

        # Sorted by symbol, the runs form the first column of the BWT matrix. This gives the last-to-first (LF)
        # mapping and places each run's head directly after the end of the previous run of the same symbol.
        run_lengths = np.diff(self._heads, append=len(text))
        symbol_order = np.argsort(bwt.take(self._heads), kind="stable")
        heads = self._heads.take(symbol_order)
        run_lengths = run_lengths.take(symbol_order)
        head_samples = suffix_order.take(heads) - 1
        end_samples = np.roll(suffix_order.take(heads + run_lengths - 1) - 1, 1)
        remaining_bytes = np.repeat(terminators, self._lengths + 1) - np.arange(
            len(text)
        )
        self._shifts, self._samples, self._sample_lengths = np.empty(
            (3, len(heads)), np.int32
        )
        self._shifts[symbol_order] = prefix_sums(run_lengths)[:-1] - heads
        self._samples[symbol_order] = end_samples
        self._sample_lengths[symbol_order] = _common_prefix_lengths(
            data, head_samples, end_samples, remaining_bytes
        )

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        shift = (~rows & 63).view(np.uint64)
        return self._runs_before.take(word_idx) + np.bitwise_count(
            self._head_bits.take(word_idx) << shift
        )

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield each position's longest match with a lexicographically smaller suffix.

        All strings are traversed backwards in lockstep using the LF mapping. Within a run, the previous row has
        the same symbol, so the match extends by one byte. At a run head, the match restarts from the sample at
        the end of that symbol's previous run. Matches never extend past the end of a string.
        """
        longest_first = np.argsort(-self._lengths)
        rows = self._terminator_rows[longest_first]
        positions = (self.starts + self._lengths)[longest_first]
        sources = self._terminators_above[longest_first]
        lengths = np.zeros_like(positions)
        for n_active in len(rows) - np.cumsum(np.bincount(self._lengths))[:-1]:
            rows = rows[:n_active]
            run_ids = self._runs_of(rows)
            is_head = rows == self._heads.take(run_ids)
            positions = positions[:n_active] - 1
            sources = np.where(
                is_head, self._samples.take(run_ids), sources[:n_active] - 1
            )
            lengths = np.where(
                is_head, self._sample_lengths.take(run_ids), lengths[:n_active] + 1
            )
            rows = rows + self._shifts.take(run_ids)
            yield Matches(positions, sources, lengths)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, remaining_bytes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of positions, comparing eight bytes at a time.

    Each length is capped by `remaining_bytes` at both positions.
    """
    words = cells(data).copy()
    max_lengths = np.minimum(remaining_bytes.take(left), remaining_bytes.take(right))
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        diff_bits = words.take(left + offset) ^ words.take(right + offset)
        lengths[pending] = (
            np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        ) + np.int64(offset)
        offset += 8
        matching = np.flatnonzero(diff_bits == 0)
        matching = matching[max_lengths.take(pending.take(matching)) > offset]
        pending = pending.take(matching)
        left = left.take(matching)
        right = right.take(matching)
    return np.minimum(lengths, max_lengths)
