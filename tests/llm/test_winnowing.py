"""Tests for winnowing against a rolling hash reference, and for its match guarantee."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
    uses_python,
)
from tillwatch.llm.winnowing import (
    POSITION_BITS,
    ROTATION,
    WORD_PATTERN,
    fingerprints,
    jaccard_similarity,
    format_marks,
    winnow,
)


def rotate_left(value, bits):
    bits %= 64
    return (value << bits | value >> 64 - bits) % 2**64


def brute_force_fingerprints(text, k, window):
    hashes = [
        xxhash.xxh64(word.encode(), seed=42).intdigest()
        for word in re.findall(WORD_PATTERN, (text or "").lower())
    ]
    hashes += [0] * (k - len(hashes)) if hashes else []
    rolling_hash, kgrams = 0, []
    for i, word_hash in enumerate(hashes):
        rolling_hash = (
            rotate_left(rolling_hash, ROTATION)
            ^ word_hash
            ^ (rotate_left(hashes[i - k], ROTATION * k) if i >= k else 0)
        )
        kgrams += [rolling_hash >> POSITION_BITS] * (i >= k - 1)
    sign_bit = 1 << 63 - POSITION_BITS
    windows = [
        range(i, min(i + window, len(kgrams)))
        for i in range(max(bool(kgrams), len(kgrams) - window + 1))
    ]
    return {
        (i, kgrams[i])
        for positions in windows
        for i in [min(positions, key=lambda i: (kgrams[i] ^ sign_bit, -i))]
    }


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (3, 7)])
def test_fingerprints_match_rolling_hash_with_rightmost_tie_breaking(spark, k, window):
    rows = [(n, prose(n, n)) for n in range(16)] + [
        (20, "Same, same. " * 20),
        *make_edge_case_documents(100, 10_000),
    ]
    fingerprints_df = fingerprints(table(spark, rows), k, window)
    assert not uses_python(fingerprints_df)
    assert collect_sorted_tuples(fingerprints_df) == in_order(
        (i, *fp) for i, text in rows for fp in brute_force_fingerprints(text, k, window)
    )


def test_twelve_shared_words_guarantee_shared_fingerprint_at_same_offset(spark):
    rows = [
        (n, f"{prose(n, n % 9)} {prose(1000 + n // 2, 12)} {prose(500 + n, 9)}")
        for n in range(80)
    ]
    doc_fingerprints = [set() for _ in rows]
    for doc_id, position, value in fingerprints(table(spark, rows)).collect():
        doc_fingerprints[doc_id].add((position - doc_id % 9, value))
    assert all(doc_fingerprints[n] & doc_fingerprints[n + 1] for n in range(0, 80, 2))


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    text = prose(1, 2000)
    unrelated_text = prose(2, 2000)
    pairs = [
        (text, text.upper()),
        (text, f"{prose(1, 1000)} {prose(2, 1000)}"),
        (text, unrelated_text),
        (None, "?"),
        ("a", ""),
    ]
    left = winnow(F.col("a"))
    right = winnow(F.col("b"))
    result_df = table(spark, pairs, "a string, b string").select(
        jaccard_similarity(left, right), format_marks(left)
    )
    scores, formatted = zip(*result_df.collect())
    assert scores == (1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0)
    assert formatted[3:] == ("", f"{brute_force_fingerprints('a', 5, 8).pop()[1]:X}@0")


def test_empty_table(spark):
    assert fingerprints(table(spark, [])).count() == 0
