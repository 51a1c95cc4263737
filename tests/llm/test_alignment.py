"""Test token alignment against a brute-force reference that encodes full texts and compares all byte ranges."""

import hashlib
import json
from bisect import bisect
from collections import Counter
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tillwatch.llm import alignment, queries
from tillwatch.llm.encoders import (
    BYTE_LEVEL_FILE,
    PIECE_FILE,
    ByteLevelEncoder,
    PieceEncoder,
    split_space_prefixed_words,
    tokenizer_file,
)

EDGE_CASE_TEXTS = [
    "<|endoftext|> and <s> or </s><unk> <0x41>",
    "a block ▁ among words",
    "  two before,   three within and one after ",
    "it's 12345 o'clock  　 \n\n  \tend  ",
    " ",
    "😀😀 ẞ" * 40,
]
CHARACTERS = st.sampled_from("  \n\t\u00a0\u2003\u0085\u2581's.a1é") | st.characters(
    codec="utf-8"
)


class BruteForceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_FILE))
        self.a.encode_special_tokens = True
        vocab = json.loads(Path(tokenizer_file(BYTE_LEVEL_FILE)).read_text())["model"][
            "vocab"
        ]
        self.a_sizes = {token_id: len(token) for token, token_id in vocab.items()}
        self.b = SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokens(self, text):
        """Return a list of (token ID, start byte, stop byte) tuples for each tokenizer."""
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self.b_bytes, b_ids)) != f" {text}".encode():
            return [], []
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        sides = (a_ids, map(self.a_sizes.get, a_ids)), (
            b_ids,
            (len(self.b_bytes(token_id)) for token_id in b_ids),
        )
        return [
            [(i, *span) for i, span in zip(ids, pairwise(accumulate(sizes, initial=0)))]
            for ids, sizes in sides
        ]

    def report(self, rows):
        tokens = [self.tokens(text) for _, text in rows]
        tokens_by_byte = [
            [[token for token in side for _ in range(*token[1:])] for side in sides]
            for sides in tokens
        ]
        links = [
            [(x[0], y[0]) for x, y in set(zip(*doc_tokens, strict=True))]
            for doc_tokens in tokens_by_byte
        ]
        counts = Counter(pair for doc_links in links for pair in doc_links)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        report = []
        for (doc_id, _), sides, doc_links in zip(rows, tokens, links):
            boundaries = sorted(
                {0} | {stop for *_, stop in sides[0]} & {stop for *_, stop in sides[1]}
            )
            grouped_tokens = [
                groupby(side, lambda token: bisect(boundaries, token[1]))
                for side in sides
            ]
            serialized = [
                [",".join(str(token[0]) for token in group) for _, group in side]
                for side in grouped_tokens
            ]
            groups = list(map("|".join, zip(*serialized, strict=True)))
            digest = (
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
            )
            support = sum(
                counts[pair] == max_counts[pair[1]] for pair in doc_links
            ), sum(map(counts.get, doc_links))
            report.append(
                (
                    doc_id,
                    *map(len, sides),
                    len(groups),
                    len(doc_links),
                    *support,
                    digest,
                )
            )
        return in_order(report)


@pytest.fixture(scope="module")
def brute_force():
    return BruteForceAligner()


@pytest.fixture(scope="module")
def encoders():
    return ByteLevelEncoder(), PieceEncoder()


def collect_alignment_report(aligned_df, counts_df, **options):
    summary_df = alignment.with_sizes(aligned_df).withColumn(
        "digest", alignment.groups_digest()
    )
    report_df = alignment.with_link_support(summary_df, counts_df, **options)
    return collect_sorted_tuples(
        report_df.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "digest",
        )
    )


def test_edge_cases_match_brute_force_with_and_without_broadcast(
    spark, brute_force, encoders
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *make_edge_case_documents(100, 300),
        *((200 + i, prose(i % 7, 12)) for i in range(120)),
    ]
    aligned_df = alignment.align_tokens(table(spark, rows), *encoders)
    counts_df = alignment.link_counts(aligned_df)
    expected = brute_force.report(rows)
    assert (1, 0, 0, 0, 0, 0, 0, "") in expected and any(
        row[5] < row[4] for row in expected
    )
    assert collect_alignment_report(aligned_df, counts_df) == expected
    assert (
        collect_alignment_report(aligned_df, counts_df, max_broadcast_pairs=0)
        == expected
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(brute_force, encoders, texts):
    words = split_space_prefixed_words(pa.array(texts))
    word_tokens = [
        encoder.encode(words.distinct).take(words.numbers).to_pylist()
        for encoder in encoders
    ]
    for text, (start, stop) in zip(texts, pairwise(words.bounds)):
        is_encodable = text and all(all(side[start:stop]) for side in word_tokens)
        actual = [
            sum(side[start:stop], []) if is_encodable else [] for side in word_tokens
        ]
        assert actual == [
            [token_id for token_id, *_ in side] for side in brute_force.tokens(text)
        ]


def test_aligns_text_spanning_multiple_chunks(spark, brute_force, encoders):
    text = prose(9, 200_000)
    (row,) = alignment.with_sizes(
        alignment.align_tokens(table(spark, [(1, text)]), *encoders)
    ).collect()
    a_tokens, b_tokens = brute_force.tokens(text)
    assert (row.a_ids, row.b_ids) == (
        [token[0] for token in a_tokens],
        [token[0] for token in b_tokens],
    )
    assert row.n_groups == len(
        {token[2] for token in a_tokens} & {token[2] for token in b_tokens}
    )


def test_pairs_missing_from_link_counts_have_zero_support(spark, encoders):
    empty_df = alignment.align_tokens(table(spark, []), *encoders)
    counts_df = alignment.link_counts(empty_df)
    assert collect_alignment_report(empty_df, counts_df) == []
    (row,) = collect_alignment_report(
        alignment.align_tokens(table(spark, [(1, "one two")]), *encoders), counts_df
    )
    assert row[:7] == (1, 2, 2, 2, 2, 0, 0)


def test_query_matches_brute_force_on_sample_documents(spark, brute_force, sample_data):
    docs = pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist()
    expected = brute_force.report([(doc["doc_id"], doc["text"]) for doc in docs])
    assert (
        collect_sorted_tuples(
            queries.token_alignments(spark, str(sample_data / "sf0.001"))
        )
        == expected
    )


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        PieceEncoder()
