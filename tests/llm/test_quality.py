"""Tests for quality classifier calibration, held-out accuracy and edge cases. Low-quality texts are synthetic."""

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
)
from tillwatch import SEED
from tillwatch.llm import quality, queries
from tillwatch.llm.network import fit_temperature, fit_network
from tillwatch.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    quality_score,
    fit_word_vectors,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1500], labels[:1500], hidden_units=16, seed=0)
    assert np.mean((network.probabilities(points[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_word_vectors_do_not_depend_on_order_or_partitions(spark):
    rows = [(n, prose(n, 20)) for n in range(200)]
    assert np.array_equal(
        fit_word_vectors(table(spark, rows)),
        fit_word_vectors(table(spark, rows[::-1]).coalesce(1)),
    )


def test_vectors_pooling_and_scores_match_reference_implementation(spark):
    texts = [prose(1, 30), "Ka ka KA 12,\nka ka", "", "lone", prose(2, 17_000)]
    docs = table(spark, list(enumerate(texts)))
    model = fit_quality_model(
        docs, table(spark, [(0, 1), (1, 0), (3, 0), (4, 1)], LABEL_SCHEMA)
    )
    tokenized_docs = [re.findall(r"[A-Za-z]+|\d+|\n+|[^\w\s]+", text) for text in texts]
    words = sorted({token for tokens in tokenized_docs for token in tokens})
    word_to_index = dict(
        zip(words, quality._embedding_indices(pa.array(words))[0], strict=True)
    )
    positive, negative = (
        np.eye(quality.DIMENSIONS)[indices] for indices in quality._index_vectors(SEED)
    )
    index_vectors = positive - negative
    contexts = np.zeros_like(positive)
    for left, right in (
        map(word_to_index.get, pair)
        for tokens in tokenized_docs
        for pair in pairwise(tokens)
    ):
        contexts[right] += index_vectors[left]
        contexts[left] += index_vectors[right][::-1]
    vectors = contexts / np.maximum(np.linalg.norm(contexts, axis=1), 1)[
        :, None
    ] + index_vectors / math.sqrt(2)
    assert np.allclose(model.vectors, vectors, atol=1e-6)

    scores = dict(docs.select("doc_id", quality_score(model)).collect())
    network = model.network
    for doc_id, (tokens, features) in enumerate(
        zip(tokenized_docs, quality.pool_word_vectors(model.vectors, pa.array(texts)))
    ):
        embeddings = np.array(
            [vectors[word_to_index[token]] for token in tokens]
            or [np.zeros(quality.DIMENSIONS)]
        )
        adjacent_similarity = sum(
            first @ second for first, second in pairwise(embeddings)
        ) / len(embeddings)
        mean, std = embeddings.mean(0), embeddings.std(0)
        expected = [
            *mean,
            *std,
            math.hypot(*mean),
            math.hypot(*std),
            adjacent_similarity,
            math.log(1 + len(tokens)),
        ]
        assert features == pytest.approx(expected, abs=1e-3)

        inputs = [
            min(max((x - center) / scale, -8), 8)
            for x, center, scale in zip(features, *network[:2])
        ]
        hidden_units = zip(
            network.hidden_weights.T, network.hidden_bias, network.output_weights
        )
        logit = sum(
            max(math.sumprod(inputs, weights) + bias, 0) * out_weight
            for weights, bias, out_weight in hidden_units
        )
        odds = math.exp((logit + network.output_bias[0]) / network.temperature)
        assert scores[doc_id] == pytest.approx(odds / (1 + odds))


def test_held_out_accuracy_without_label_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(data_dir)).collect()
    }
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_model_fit_on_capped_sample_filters_low_quality_and_scores_edge_cases(spark):
    def make_low_quality_text(seed, n_words):
        return prose(seed, n_words).replace(" ", " $$$ ")

    rows = [
        (n, (prose if n % 3 else make_low_quality_text)(n, 10 + n)) for n in range(240)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(180)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 0),
    ]
    edge_cases = make_edge_case_documents(1000)
    model = fit_quality_model(
        table(spark, rows + edge_cases),
        table(spark, labels, LABEL_SCHEMA),
        max_fit_rows=120,
    )

    held_out_df = table(
        spark, [*rows[180:], (500, prose(1, 300) + make_low_quality_text(2, 40_000))]
    )
    filtered_df = filter_by_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (n,) for n in range(180, 240) if n % 3
    ]
    scores = table(spark, edge_cases).select("doc_id", quality_score(model)).collect()
    assert len(scores) == len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1000] == pytest.approx(dict(scores)[1001])


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert table(spark, [(1, "words")]).select(quality_score(model)).first()[
        0
    ] == pytest.approx(0.5)
