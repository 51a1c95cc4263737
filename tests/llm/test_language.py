"""Tests for the lattice against brute-force segmentation, and for accuracy on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_edge_case_documents, prose, table
from tillwatch.llm import language, queries
from tillwatch.llm.language import (
    LanguageModel,
    Lattice,
    Vocabulary,
    fit_language_model,
    identify_language,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b" aba", b"abab"]
PROBABILITIES = np.arange(1, 9) / 36
WORDS = [b"a", b"bb", b"ababab", b"abaabba"]


def enumerate_segmentations(text):
    if not text:
        return [[]]
    matches = [
        (piece_id, text[len(piece) :])
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, suffix in matches
        for tail in enumerate_segmentations(suffix)
    ]


def test_lattice_sums_over_all_segmentations():
    lattice = Lattice(Vocabulary(PIECES), pa.array(WORDS))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in WORDS:
        segmentations = [
            (ids, math.prod(PROBABILITIES[ids]))
            for ids in enumerate_segmentations(b" " + word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for ids, probability in segmentations:
            np.add.at(expected_counts, ids, probability / likelihoods[-1])
    counts = np.zeros(len(PIECES), np.int64)
    lattice.add_expected_counts(counts, PROBABILITIES, np.full(len(WORDS), 1e9))
    assert lattice.forward(PROBABILITIES)[lattice.last] == pytest.approx(likelihoods)
    assert counts / 1e9 == pytest.approx(expected_counts)


def test_fitted_model_and_posterior_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language, "read_pieces", lambda path: PIECES)
    rows = [
        ("abab aba, ABAB", "x"),
        ("abab", "x"),
        ("abab", "x"),
        ("bb ba bab", "y"),
        ("a", "y"),
        ("bbb", None),
    ]
    model = fit_language_model(table(spark, rows, "text string, lang string"))

    def score_segmentations(word, probabilities):
        return [
            (ids, math.prod(probabilities[ids]))
            for ids in enumerate_segmentations(f" {word}".encode())
        ]

    joint = {}
    for lang_index, lang in enumerate("xy"):
        lang_texts, probabilities = [
            text for text, label in rows if label == lang
        ], np.full(8, 1 / 8)
        for _ in range(2):
            counts = np.zeros(8)
            for word in " ".join(lang_texts).lower().replace(",", "").split():
                segmentations = score_segmentations(word, probabilities)
                for ids, weight in segmentations:
                    np.add.at(
                        counts, ids, weight / sum(weight for _, weight in segmentations)
                    )
            probabilities = 0.999 * counts / counts.sum() + 0.001 / 8
        assert model.probabilities[:, lang_index] == pytest.approx(
            probabilities, abs=2e-4
        )
        likelihoods = [
            sum(weight for _, weight in score_segmentations(word, probabilities))
            for word in ("ab", "a")
        ]
        joint[lang] = len(lang_texts) * math.prod(likelihoods)
    ((prediction,),) = (
        table(spark, [(1, "Ab, a")]).select(identify_language(model)).collect()
    )
    assert prediction.lang == max(joint, key=joint.get)
    assert prediction.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), abs=1e-3
    )


def test_missing_vocabulary_error_mentions_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        language.read_pieces()


def test_long_word_is_not_truncated_in_scoring_or_training():
    word = "b" * 29 + "ababab" + "b" * 27 + "abab"
    segmentations = [
        (ids, math.prod(PROBABILITIES[ids]))
        for ids in enumerate_segmentations(f" {word}".encode())
    ]
    likelihood = sum(probability for _, probability in segmentations)
    expected_counts = np.zeros(len(PIECES))
    for ids, probability in segmentations:
        np.add.at(expected_counts, ids, probability / likelihood)
    model = LanguageModel(
        Vocabulary(PIECES), ["ab"], PROBABILITIES[:, None], np.zeros(1)
    )
    assert language.log_likelihoods(model, pa.array([word]))[0, 0] == pytest.approx(
        math.log(likelihood)
    )
    words = language._tokenize_words(pa.array([word]))[0]
    counts = np.zeros(len(PIECES), np.int64)
    Lattice(model.vocabulary, words).add_expected_counts(
        counts, PROBABILITIES, np.full(len(words), 1e9)
    )
    assert counts / 1e9 == pytest.approx(expected_counts)


@pytest.mark.parametrize("sweep_cells", [1 << 24, 1])
def test_script_without_spaces_does_not_underflow(monkeypatch, sweep_cells):
    monkeypatch.setattr(language, "_SWEEP_CELLS", sweep_cells)
    pieces = [b" ", "語".encode(), *(bytes([byte]) for byte in "語".encode())]
    probabilities = np.array([[0.1, 0.6, 0.1, 0.1, 0.1], [0.3, 0.1, 0.2, 0.2, 0.2]]).T
    model = LanguageModel(
        Vocabulary(pieces), ["whole", "bytes"], probabilities, np.zeros(2)
    )
    space_log_prob = np.log(probabilities[0])
    char_log_prob = np.log(probabilities[1] + probabilities[2:].prod(0))
    expected = np.array(
        [space_log_prob + 5000 * char_log_prob, 2 * space_log_prob + 42 * char_log_prob]
    )
    assert language.log_likelihoods(
        model, pa.array(["語" * 5000, "語" * 40 + " 語語"])
    ) == pytest.approx(expected)


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    predictions = queries.languages(spark, data_dir).join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    is_correct = F.when(
        F.col("held_out"), (F.col("lang") == F.col("lang_pred")).cast("int")
    )
    accuracy, min_score, max_score = predictions.agg(
        F.avg(is_correct), F.min("score"), F.max("score")
    ).first()
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def test_handles_edge_cases_and_scores_long_text_in_full(spark):
    harsh_syllables = ["krz", "szt", "wyr", "ść"]
    examples = [
        (prose(1, 300), "soft"),
        (prose(2, 300, harsh_syllables), "harsh"),
        (None, "soft"),
        (prose(3, 900, harsh_syllables), None),
    ]
    model = fit_language_model(table(spark, examples * 2, "text string, lang string"))
    rows = [
        (1, f"{prose(4, 20_000)} {prose(5, 60_000, harsh_syllables)}"),
        (2, "12 + 3 € 😀"),
    ]
    rows += [(3, "SZTKRZ" * 9000), (4, "kalomi")]
    docs = table(spark, rows + make_edge_case_documents(100))
    predictions = docs.select("doc_id", identify_language(model)).collect()
    assert len(predictions) == docs.count() and all(
        0 <= prediction.score <= 1 for _, prediction in predictions
    )
    by_id = dict(predictions)
    assert [by_id[doc_id].lang for doc_id in (1, 3, 4)] == ["harsh", "harsh", "soft"]
    assert {tuple(by_id[doc_id]) for doc_id in (2, 100, 101, 102)} == {("und", 0.0)}
    assert by_id[104].lang in model.languages


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], "text string, lang string"))
    assert (
        table(spark, [(1, "words")]).select(identify_language(model)).first()[0].lang
        == "und"
    )
