"""Tests for ranked search against a pure-Python integer implementation and the reference SQL."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_matches_sql
from tillwatch.llm import queries, queries_sql, search
from tillwatch.llm.search import MAX_BLOCK_BYTES, RankingConfig, rank_documents

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_search(docs, items, top=20):
    doc_stats = [
        (doc_id, tf, tf.total()) for doc_id, text in docs if (tf := terms(text))
    ]
    n_docs = len(doc_stats)
    n_terms = sum(doc_length for *_, doc_length in doc_stats)
    doc_freqs = Counter(term for _, tf, _ in doc_stats for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    ranked = []
    for item_id, text in set(items):
        query_tf, hits = terms(text), []
        for doc_id, tf, doc_length in doc_stats:
            length_norm = 12 * (75 + 25 * doc_length * n_docs // n_terms)
            impacts = {
                term: 10**9 * tf[term] // (1000 * tf[term] + length_norm)
                for term in query_tf
                if tf[term]
            }
            term_scores = (
                query_tf[term] * idf[term] * impact for term, impact in impacts.items()
            )
            hits.append((-sum(term_scores), doc_id is None, doc_id))
        top_hits = [
            (doc_id, -neg_score)
            for neg_score, _, doc_id in sorted(hits)[:top]
            if neg_score
        ]
        ranked += [(item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return in_order(ranked)


@pytest.mark.parametrize("max_block_bytes", [MAX_BLOCK_BYTES, 30_000])
def test_ranking_handles_ties_and_edge_cases_across_block_sizes(
    spark, max_block_bytes, monkeypatch
):
    monkeypatch.setattr(search, "_TERMS_PER_PART", 10_000)
    duplicates = [((i * 37) % 250 + 1000, prose(7, 30).upper()) for i in range(250)]
    docs = [
        *((i, prose(i, 5 + i % 40)) for i in range(200)),
        *duplicates,
        *make_edge_case_documents(500),
    ]
    items = [(i, prose(i, 8)) for i in range(70)] + [
        (90, prose(7, 30)),
        *make_edge_case_documents(100, 3000),
    ]
    ranked = rank_documents(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        max_block_bytes=max_block_bytes,
    )
    assert collect_sorted_tuples(ranked) == brute_force_search(docs, items)


def test_scores_stay_exact_beyond_float64_integer_precision(spark):
    docs = [(1, "a a a b"), (2, "a c"), *((i, "filler") for i in range(3, 200))]
    items = [(1, "a " * 5_000_001 + "b c c")]
    expected = brute_force_search(docs, items, top=1)
    assert expected[0][-1] > 2**53
    assert (
        collect_sorted_tuples(
            rank_documents(
                table(spark, docs),
                table(spark, items, ITEM_SCHEMA),
                RankingConfig(top=1),
            )
        )
        == expected
    )


def test_tile_sums_stay_within_float64_integer_precision():
    weights = np.random.default_rng(0).integers(1, 2**40, 5000)
    tiles = list(
        search._build_item_tiles(np.zeros(5000, np.int64), np.arange(5000), weights)
    )
    assert all(int(tile.digits.sum()) * 10**6 < 2**53 for tile in tiles)
    assert sum(int(tile.digits.sum()) << tile.shift for tile in tiles) == weights.sum()


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a"), (2, "b")], [(1, "c")])],
)
def test_empty_input_or_no_matches_returns_no_rows(spark, docs, items):
    assert (
        rank_documents(table(spark, docs), table(spark, items, ITEM_SCHEMA)).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        queries.ranked_documents(spark, data_dir),
        queries_sql.RANKED_DOCUMENTS,
        data_dir,
    )
