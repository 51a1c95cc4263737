"""Find all binary codes within a Hamming radius using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import changes, chunk_by_size, concat_ranges, find_runs

_BLOCK_BITS = 16
_PROBE_BATCH_SIZE = 1 << 18


class HammingIndex:
    """Index of binary codes, bucketed by group and 16-bit block. Each code is a 64-bit word or a row of such words.

    Two codes of `m` blocks within `radius` bits differ by at most `radius // m` bits in at least one block. Probing all
    values within that distance of each query block therefore finds every code within the radius. One of the bit flips
    is applied at index time instead, which eliminates most probes.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray, radius: int):
        self._blocks = _split_into_blocks(codes)
        self._groups = groups
        self._radius = radius
        n_flips = radius // self._blocks.shape[1]
        popcounts = np.bitwise_count(np.arange(1 << _BLOCK_BITS))
        self._filed_flips = np.flatnonzero(popcounts <= min(n_flips, 1))
        self._probed_flips = np.flatnonzero(popcounts <= max(n_flips - 1, 0))

    @cached_property
    def _files(self) -> tuple[np.ndarray, ...]:
        """The inverted index: distinct bucket keys, bucket offsets, bucket sizes and code indices in bucket order."""
        keys = _build_bucket_keys(self._blocks, self._groups, self._filed_flips)
        order = np.argsort(keys, axis=None)
        starts, counts = find_runs(keys.take(order))
        return keys.take(order[starts]), starts, counts, order // keys.shape[1]

    def candidates(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, code indices) for the distinct same-group pairs that are close in at least one block."""
        blocks = _split_into_blocks(queries)
        n_codes = len(self._blocks)
        for chunk in chunk_by_size(
            np.full(len(blocks), blocks.shape[1] * len(self._probed_flips)),
            _PROBE_BATCH_SIZE,
        ):
            (keys, starts, counts, postings), probes = self._files, _build_bucket_keys(
                blocks[chunk], groups[chunk], self._probed_flips
            )
            bucket_idx = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
            n_matches = counts[bucket_idx] * (keys[bucket_idx] == probes)
            for rows in chunk_by_size(n_matches.sum(1), _PROBE_BATCH_SIZE):
                query_idx = np.repeat(
                    np.arange(chunk.start, chunk.stop)[rows], n_matches[rows].sum(1)
                )
                hits = bucket_idx[rows][n_matches[rows] > 0]
                pairs = np.sort(
                    query_idx * n_codes
                    + postings[concat_ranges(starts[hits], counts[hits])]
                )
                yield np.divmod(pairs[changes(pairs)], n_codes)

    def within_radius(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `candidates` whose full Hamming distance is within the radius."""
        for query_idx, code_idx in self.candidates(queries, groups):
            is_match = (
                np.bitwise_count(
                    _split_into_blocks(queries[query_idx]) ^ self._blocks[code_idx]
                ).sum(1)
                <= self._radius
            )
            yield query_idx[is_match], code_idx[is_match]


def _split_into_blocks(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.column_stack([codes])).view(np.uint16)


def _build_bucket_keys(
    blocks: np.ndarray, groups: np.ndarray, flip_masks: np.ndarray
) -> np.ndarray:
    """Return a row of keys per code, packing (group, block index, block value) for every block and flip mask."""
    exact_keys = (
        groups[:, None] * blocks.shape[1] + np.arange(blocks.shape[1])
    ) << _BLOCK_BITS | blocks
    return (exact_keys[:, :, None] ^ flip_masks).reshape(len(blocks), -1)
