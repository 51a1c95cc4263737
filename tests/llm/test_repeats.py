"""Tests for repeated substring removal, the run-length index and suffix sorting against brute force."""

import hashlib
import os
import random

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
from tillwatch.llm import queries, repeats
from tillwatch.llm.repeats import remove_repeats, find_repeated_spans
from tillwatch.llm.run_index import RunLengthIndex
from tillwatch.llm.suffixes import suffix_array


def brute_force_spans(rows, min_bytes):
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_bytes,
                    )
                )
            seen.add(window)
        spans_by_doc[doc_id, text] = spans
    return spans_by_doc


def assert_spans_are_exact(spark, rows, min_bytes, **options):
    expected = brute_force_spans(rows, min_bytes)
    result = find_repeated_spans(table(spark, rows), min_bytes, **options).collect()
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in spans]) for row, spans in result
    ]
    assert in_order(actual) == in_order((*row, expected[row]) for row in rows)


@given(st.lists(st.sampled_from([0, 1, 2, 2**31]), max_size=120))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=30).map(bytes),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None)
def test_matching_statistics_return_longest_common_prefix_with_preceding_suffix(
    strings,
):
    strings = strings + [strings[0] * 2, strings[0]]
    text = [
        symbol for string in strings for symbol in (*(byte + 1 for byte in string), 0)
    ]
    suffix_order = sorted(range(len(text)), key=lambda i: text[i:])
    expected = {
        position: (
            previous,
            len(
                os.path.commonprefix(
                    [text[position : text.index(0, position)], text[previous:]]
                )
            ),
        )
        for previous, position in zip(suffix_order, suffix_order[1:])
        if text[position]
    }
    steps = RunLengthIndex(strings).matching_statistics()
    assert {
        position: (source, length)
        for step in steps
        for position, source, length in zip(*step)
    } == expected


def test_spans_match_brute_force_on_duplicates_overlaps_and_edge_cases(spark):
    passage = prose(10, 80)
    rows = [
        (7, passage),
        (3, prose(11, 30) + "|" + passage + "|" + prose(12, 30)),
        (8, "<" + passage[:99] + ">"),
        (9, "(" + passage[:100] + ")"),
        (10, "a" * 100),
        (11, "b" * 101),
        (12, "abc" * 400),
        (13, passage[:60]),
        (14, passage[60:130]),
        (-5, prose(13, 20) * 3),
        *make_edge_case_documents(100),
        (200, f"shifted {prose(1, 30_000)}"),
        (None, passage),
    ]
    assert_spans_are_exact(spark, rows, 100)


@pytest.mark.parametrize("min_bytes, max_fragments", [(12, 8192), (30, 2)])
def test_spans_do_not_depend_on_skewed_anchor_splitting(
    spark, min_bytes, max_fragments
):
    rng = random.Random(min_bytes)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 25))) for _ in range(12)]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randint(0, 12))))
        for doc_id in range(300)
    ]
    assert_spans_are_exact(spark, rows, min_bytes, max_fragments=max_fragments)


def test_many_duplicates_do_not_skew_shuffle_keys():
    texts = pa.repeat(prose(30, 80).encode(), 5000)
    zeros = np.zeros(5000, np.int64)
    anchors = pa.array([repeats._split_into_fragments(texts[:1], 100).anchors] * 5000)
    columns = {
        "id": np.arange(5000),
        "variant": zeros,
        "start": zeros,
        "fragment": texts,
        "anchors": anchors,
    }
    duplicates = pa.record_batch(
        columns | {"crowded": pa.array([[]] * 5000, anchors.type)}
    )
    keys = np.concatenate(
        [batch["anchor"] for batch in repeats._route_fragments(100, [duplicates])]
    )
    assert len(keys) >= 5000 and np.unique(keys, return_counts=True)[1].max() <= 2


def test_removal_preserves_columns_and_utf8_character_boundaries(spark):
    passage = prose(20, 40)
    # In UTF-8, é and è share their first byte; ä and Ĥ share their last byte.
    rows = [
        (1, f"ä{passage}é"),
        (2, f"one Ĥ{passage}è two"),
        (3, passage),
        (4, ""),
        (5, None),
    ]
    docs = table(spark, rows)
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "one  two"),
        (4, ""),
        (5, None),
    ]


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_sample_document_digests_match_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = []
    for (doc_id, text), spans in brute_force_spans(rows, 100).items():
        remaining = bytearray(text.encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert collect_sorted_tuples(
        queries.repeat_removal(spark, str(data_dir))
    ) == in_order(expected)
