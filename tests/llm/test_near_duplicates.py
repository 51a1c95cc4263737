"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute force."""

import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_roots,
    near_duplicate_groups,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def brute_force_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_groups(fingerprints, max_distance):
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            unvisited = set(fingerprints) - set(roots)
            frontier = [
                b
                for b in unvisited
                if any(((a ^ b) % 2**64).bit_count() <= max_distance for a in frontier)
            ]
    return roots


def make_duplicate_and_edge_case_rows():
    original = prose(30, 900).split()
    edited = [
        (20 - n, " ".join([*original[: 50 * n], "changed", *original[50 * n + 1 :]]))
        for n in range(12)
    ]
    return [
        *edited,
        (30, "Two\u00a0Words É"),
        (31, "two\u00a0words\x0bÉ"),
        *make_edge_case_documents(100, 3000),
    ]


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    rows = [
        (doc_id, text, brute_force_simhash(text))
        for doc_id, text in make_duplicate_and_edge_case_rows()
    ]
    roots = brute_force_groups([fingerprint for _, _, fingerprint in rows], 3)
    assert len(set(roots.values())) < len(roots)
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, _, f in rows
                    if roots[f] == roots[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, _, fingerprint in rows
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(table(spark, make_duplicate_and_edge_case_rows()))
    ) == in_order(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (2, "A B  c d"),
        (2, "A B  c d"),
        (None, "a b c d"),
        (None, "e f"),
        (7, None),
        (8, ""),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == in_order(
        [(2, "A B  c d"), (None, "e f"), (7, None)]
    )


@pytest.mark.parametrize("max_distance, max_shard_size", [(3, 2048), (3, 3), (6, 2048)])
def test_fingerprint_roots_match_brute_force_regardless_of_shard_size(
    spark, max_distance, max_shard_size
):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        to_signed_int64(
            center
            ^ sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), n_flips)
            )
        )
        for center in centers + centers[:1] * 40
        for n_flips in (0, max_distance, max_distance + 1)
    }
    expected = [
        pair
        for pair in brute_force_groups(fingerprints, max_distance).items()
        if pair[0] != pair[1]
    ]
    df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "f long"
    ).selectExpr("f as fingerprint")
    assert collect_sorted_tuples(
        find_fingerprint_roots(df, max_distance, max_shard_size)
    ) == in_order(expected)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]
    assert collect_sorted_tuples(
        find_component_roots(table(spark, edges, "left long, right long"))
    ) == in_order(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
