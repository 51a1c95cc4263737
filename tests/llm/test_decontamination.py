"""Test benchmark matching against a brute-force sliding-window scan, and the Hamming index's recall guarantee."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tillwatch.llm import corpus, decontamination
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.llm.hamming import HammingIndex

ITEM_SCHEMA = "item_id long, text string"


def weighted(words, width):
    counts = Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    return Counter(
        {
            shingle: count * len("".join(shingle).encode())
            for shingle, count in counts.items()
        }
    )


def brute_force_matches(text, items, shingle_words=2, min_similarity=0.7):
    words = re.findall(r"\w+", (text or "").lower())
    matches = []
    for item_id, item in sorted(set(items)):
        item_words = re.findall(r"\w+", (item or "").lower())
        width, window_size = min(shingle_words, len(item_words)), len(item_words)
        item_shingles = weighted(item_words, width)
        starts = range(max(1, len(words) - window_size + 1)) if item_words else []
        windows = [
            weighted(words[start : start + window_size], width) for start in starts
        ]
        scores = [
            (window & item_shingles).total() / (window | item_shingles).total()
            for window in windows
        ]
        if max(scores, default=0) >= min_similarity:
            matches.append(
                (
                    item_id,
                    max(scores),
                    scores.index(max(scores)),
                    min(window_size, len(words)),
                )
            )
    return matches


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_hamming_index_finds_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    codes = rng.integers(2**64, size=300, dtype=np.uint64)
    groups = rng.integers(3, size=300)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 2, replace=False))
        for n in range(300)
    ]
    query_codes = codes ^ np.array(flip_masks, np.uint64)
    actual = [
        pair
        for batch in HammingIndex(codes, groups, radius).within_radius(
            query_codes, groups
        )
        for pair in zip(*batch)
    ]
    in_radius = (np.bitwise_count(query_codes[:, None] ^ codes) <= radius) & (
        groups[:, None] == groups
    )
    assert actual == list(zip(*np.nonzero(in_radius))) and len(actual) >= 150


def test_blocking_prunes_most_unrelated_fingerprints_without_false_negatives():
    rng = np.random.default_rng(1)
    groups = np.zeros(300, int)
    codes = rng.integers(2**64, size=(300, 4), dtype=np.uint64)
    # Spread the bit flips evenly so that only one block stays within the per-block radius.
    flip_masks = np.array([[15] * 15 + [7]] * 300, np.uint16).view(np.uint64)
    index = HammingIndex(codes, groups, decontamination.RADIUS)
    assert (
        sum(
            len(query_indices)
            for query_indices, _ in index.candidates(codes ^ flip_masks, groups)
        )
        < 0.2 * 300**2
    )
    assert np.array_equal(
        np.concatenate(list(index.within_radius(codes ^ flip_masks, groups)), axis=1),
        [range(300)] * 2,
    )


def find_matches(
    texts, items, shingle_words=2, min_similarity=0.7, radius=decontamination.RADIUS
):
    items_table = pa.table({"item_id": range(len(items)), "text": items})
    result = decontamination._find_matches(
        decontamination._indexes(items_table, shingle_words, radius),
        min_similarity,
        texts,
    )
    return [
        sorted(tuple(match.values()) for match in matches)
        for matches in result.to_pylist()
    ]


REPETITIVE_TEXTS = st.lists(st.sampled_from(["a", "bb", "cccc"]), max_size=14).map(
    " ".join
)


@given(
    st.lists(REPETITIVE_TEXTS, min_size=1, max_size=3),
    st.lists(REPETITIVE_TEXTS, min_size=1, max_size=2),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=40)
def test_sliding_window_similarity_counts_repeated_shingles_exactly(
    texts, items, shingle_words
):
    expected = [
        brute_force_matches(text, list(enumerate(items)), shingle_words)
        for text in texts
    ]
    assert find_matches(pa.array(texts), items, shingle_words, radius=127) == expected


@pytest.mark.parametrize(
    "n_taken, put",
    [(1, ["other"]), (0, ["other"]), (1, [])],
    ids=["replaced", "added", "gone"],
)
def test_finds_sample_items_with_one_word_edited(sample_data, n_taken, put):
    items = pq.read_table(sample_data / "sf0.1" / "benchmark.parquet")[
        "text"
    ].to_pylist()
    texts = []
    for words in map(str.split, items):
        words[len(words) // 2 : len(words) // 2 + n_taken] = put
        texts.append(" ".join([prose(1, 30), *words, prose(2, 30)]))
    actual = find_matches(pa.array(texts), items)
    assert (
        np.mean(
            [
                [match[0] for match in matches] == [item_id]
                for item_id, matches in enumerate(actual)
            ]
        )
        >= 0.95
    )


def test_repeated_near_matches_compute_exact_similarity_once(monkeypatch):
    calls = []
    original_similarity = decontamination.ItemIndex._similarity
    monkeypatch.setattr(
        decontamination.ItemIndex,
        "_similarity",
        lambda *args: calls.append(args) or original_similarity(*args),
    )
    ((match,),) = find_matches(
        pa.array(["tick tock " * 10_000]), ["tick tock " * 20 + "boom"]
    )
    assert 0.9 < match[1] < 1 and len(calls) == 1


@pytest.mark.parametrize("bar", [(2, 0.7), (5, 0.8)])
@pytest.mark.parametrize("max_index_bytes", [1 << 20, 700])
def test_find_contamination_matches_brute_force(spark, max_index_bytes, bar):
    long_item = prose(40, 90)
    short_item = prose(41, 16)
    items = [
        (1, long_item),
        (2, short_item),
        (2, short_item),
        (3, "Quux, zork!"),
        (4, ""),
        (5, None),
        (6, "ha " * 8),
    ]
    words = long_item.split()
    texts = [
        long_item,
        f"{prose(42, 20)} “{short_item.upper().replace(' ', ', ')}” {long_item}",
        " ".join([*words[:40], "other", *words[41:]]),
        " ".join([prose(43, 9), *words[:40], "inserted", *words[40:], prose(44, 9)]),
        " ".join("other" if i % 10 == 0 else word for i, word in enumerate(words)),
        " ".join(words[:45]),
        " ".join(words[45:]),
        "a quux zork b",
        "zork quux",
        "ha " * 50,
        " ".join(words[3:85]),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(100, 300)]
    result_df = find_contamination(
        table(spark, rows),
        table(spark, items, ITEM_SCHEMA),
        *bar,
        max_index_bytes=max_index_bytes,
    )
    actual = in_order(
        (row.doc_id, [tuple(match) for match in matches])
        for row, matches in result_df.collect()
    )
    assert actual == in_order(
        (doc_id, brute_force_matches(text, items, *bar)) for doc_id, text in rows
    )
    assert sorted(doc_id for doc_id, matches in actual if matches) == [
        0,
        1,
        2,
        3,
        7,
        9,
        10,
    ]


@pytest.mark.parametrize("max_broadcast", [1 << 20, 0])
def test_large_benchmark_is_indexed_only_on_executors(
    spark, monkeypatch, max_broadcast
):
    items = [
        (item_id, f"{prose(50, 12)} {prose(2000 + item_id, 20)}")
        for item_id in range(40)
    ]
    items += [(0, prose(51, 9)), (40, items[1][1])]
    rows = [
        (1, " ".join(text for _, text in items)),
        (2, items[1][1]),
        (3, items[1][1]),
        (4, prose(50, 12)),
    ]
    driver_calls = []
    build_indexes = decontamination._indexes
    monkeypatch.setattr(
        decontamination,
        "_indexes",
        lambda *args: driver_calls.append(args) or build_indexes(*args),
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast)
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), max_index_bytes=2000
    )
    actual = in_order(
        (row.doc_id, [tuple(match) for match in matches])
        for row, matches in result_df.collect()
    )
    assert actual == in_order(
        (doc_id, sorted(brute_force_matches(text, items))) for doc_id, text in rows
    )
    assert not driver_calls


def test_no_false_negatives_at_similarity_threshold(spark):
    items = [(item_id, prose(1000 + item_id, 54)) for item_id in range(1500)]
    edited = [
        (item_id, " ".join([*item.split()[:25], "other", *item.split()[26:]]))
        for item_id, item in items
    ]
    clean_ids = [
        (doc_id,)
        for (doc_id, text), item in zip(edited, items)
        if not brute_force_matches(text, [item], 5, 0.8)
    ]
    assert 100 < len(clean_ids) < 500
    for max_bytes in (decontamination.MAX_INDEX_BYTES, 100_000):
        result_df = find_contamination(
            table(spark, edited),
            table(spark, items, ITEM_SCHEMA),
            5,
            0.8,
            max_index_bytes=max_bytes,
        )
        assert collect_sorted_tuples(
            result_df.filter("size(matches) = 0").select("row.doc_id")
        ) == in_order(clean_ids)
    assert (
        drop_contaminated(
            table(spark, edited), table(spark, items, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_excerpts_cover_entire_item(spark):
    items = [(1, "a b, c d é"), (2, "a b"), (3, None)]
    actual = collect_sorted_tuples(
        decontamination.with_excerpts(
            table(spark, items, ITEM_SCHEMA), n_words=2
        ).distinct()
    )
    assert actual == in_order([*items, (1, "a b"), (1, "c d"), (1, "d é")])


def test_drops_long_document_ending_with_benchmark_item(spark):
    item = prose(45, 30)
    long_text = prose(46, 150_000)
    docs = table(spark, [(1, f"{long_text} {item}"), (2, long_text)])
    clean_df = drop_contaminated(docs, table(spark, [(None, item)], ITEM_SCHEMA))
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df.select("doc_id")
    ) == [(2,)]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        table(spark, [(1, "a b")]),
        table(spark, [(1, "?!")], ITEM_SCHEMA),
        max_index_bytes=1,
    )
    assert collect_sorted_tuples(result_df.select("matches")) == [([],)]
