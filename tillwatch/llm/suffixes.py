"""Suffix array construction for the bounded chunk of text held by a single task."""

import numpy as np

from tillwatch.llm.arrays import changes


def suffix_array(symbols: np.ndarray, enough: int | None = None) -> np.ndarray:
    """Build the suffix array of non-negative `symbols` by prefix doubling.

    Each pass sorts only the suffixes that are still tied. If `enough` is set, suffixes that share a prefix of
    that length may be left in any order.
    """
    n = len(symbols)
    index_bits = n.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, (64 - index_bits) // symbol_bits)
    padded = np.zeros(n + prefix_len, np.uint64)
    padded[:n] = symbols
    padded[:n] += 1
    keys = padded[:n].copy()
    for offset in range(1, prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    order = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.uint32)
    positions = suffixes = np.arange(n)
    while len(positions):
        keys, suffixes = _sort_suffixes_by_key(keys, suffixes, index_bits)
        order[positions] = suffixes
        if enough is not None and prefix_len >= enough:
            break
        is_group_start = changes(keys)
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(suffixes).astype(np.uint64) << index_bits | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return order


def _sort_suffixes_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by key. Packing both into one integer, when they fit, is several times faster than argsort."""
    if int(keys.max()).bit_length() + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << index_bits | suffixes.view(np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & ((1 << index_bits) - 1)).view(np.int64)
