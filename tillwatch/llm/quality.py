"""Document quality classifier: a small neural network over pooled random-indexing word vectors.

Every word has a sparse random index vector, and its context vector is the sum of the index vectors of its
neighbours across the corpus. Words are hashed into a fixed-size embedding table, so the model stays at a few
megabytes for any corpus. Only words of the same shape (lowercase, capitalized, uppercase, digits, symbols,
line breaks) can share a row, which keeps rare words informative.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    CHUNK_BYTES,
    byte_lengths,
    concat_text_bytes,
    chunk_by_size,
    hash_spans,
    tokenize,
)
from tillwatch.llm.corpus import aggregate_array_sum, map_texts
from tillwatch.llm.network import Network, fit_network
from tillwatch.schema import SEED

MIN_SCORE = 0.3
MAX_FIT_ROWS = 20_000
DIMENSIONS = 32

_HIDDEN_UNITS = 32
_N_FEATURES = 2 * DIMENSIONS + 4
_POOL_TOKENS = 1 << 14

_SPACE, _LOWER, _CAPITALIZED, _CAPITALS, _DIGITS, _SYMBOLS, _LINE_BREAK = range(7)
_SHAPE_BITS = 13
_TABLE_SHAPE = (_LINE_BREAK << _SHAPE_BITS, DIMENSIONS)


def _classify_byte(byte: int) -> int:
    if byte >= 128 or chr(byte).isalpha():
        return _LOWER
    if chr(byte).isspace():
        return _LINE_BREAK if chr(byte) == "\n" else _SPACE
    return _DIGITS if chr(byte).isdigit() else _SYMBOLS


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class QualityModel(NamedTuple):
    """The word embedding table and the classifier network trained on its pooled features."""

    vectors: np.ndarray
    network: Network


def _embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row of each token and the token offsets of each text."""
    data, offsets = concat_text_bytes(texts)
    starts, stops, token_offsets = tokenize(data, offsets, _BYTE_CLASSES)
    byte_values = np.frombuffer(data, np.uint8)
    first = byte_values[starts]
    last = byte_values[stops - 1]
    starts_upper = first - np.uint8(ord("A")) < 26
    word_shape = (
        np.frombuffer(_BYTE_CLASSES, np.uint8)[first]
        + starts_upper
        + (starts_upper & (last - np.uint8(ord("A")) < 26))
    )
    hash_bucket = (hash_spans(data, starts, stops) >> (64 - _SHAPE_BITS)).view(np.int64)
    return (
        (word_shape.astype(np.int64) - 1) << _SHAPE_BITS
    ) + hash_bucket, token_offsets


def _index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the +1 and -1 entries in each row's sparse index vector."""
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(DIMENSIONS, size=_TABLE_SHAPE[0], dtype=np.uint8)
    return (
        positive_dims,
        (
            positive_dims
            + rng.integers(1, DIMENSIONS, size=len(positive_dims), dtype=np.uint8)
        )
        % DIMENSIONS,
    )


def _accumulate_contexts(
    index: tuple[np.ndarray, np.ndarray], contexts: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Add both neighbours' index vectors to each token's context row, reversing the right one to encode word order."""
    texts = batch["text"]
    flat_contexts = contexts.reshape(-1)
    for chunk in chunk_by_size(byte_lengths(texts), CHUNK_BYTES):
        rows, token_offsets = _embedding_indices(texts[chunk])
        has_previous = np.ones(len(rows) + 1, bool)
        has_previous[token_offsets] = False
        left = rows[has_previous[1:]]
        right = rows[has_previous[:-1]]
        for dims, ufunc in zip(index, (np.add, np.subtract), strict=True):
            ufunc.at(flat_contexts, right * DIMENSIONS + dims[left], 1)
            ufunc.at(
                flat_contexts, left * DIMENSIONS + (DIMENSIONS - 1 - dims[right]), 1
            )


def fit_word_vectors(docs: DataFrame, seed: int = SEED) -> np.ndarray:
    """Fit the embedding table on all texts. Each row is its L2-normalized context vector plus its own index vector."""
    positive_dims, negative_dims = _index_vectors(seed)
    contexts = aggregate_array_sum(
        docs.select("text"),
        partial(_accumulate_contexts, (positive_dims, negative_dims)),
        _TABLE_SHAPE,
    )
    vectors = contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    vectors[np.arange(len(vectors)), positive_dims] += np.sqrt(0.5)
    vectors[np.arange(len(vectors)), negative_dims] -= np.sqrt(0.5)
    return vectors.astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool all word vectors of each text into one feature row.

    The features are the mean and standard deviation, the L2 norm of each, the mean dot product of consecutive
    vectors (high when adjacent words repeat), and log1p of the token count.
    """
    rows, token_offsets = _embedding_indices(texts)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    dot_products = np.zeros((len(texts), 1))
    ones = np.ones(_POOL_TOKENS, np.float32)
    for text_idx, (start, stop) in enumerate(pairwise(token_offsets.tolist())):
        for chunk_start in range(start, stop, _POOL_TOKENS):
            with_lookahead = vectors.take(
                rows[chunk_start : min(stop, chunk_start + _POOL_TOKENS + 1)], axis=0
            )
            dot_products[text_idx] += np.vdot(with_lookahead[:-1], with_lookahead[1:])
            word_vectors = with_lookahead[:_POOL_TOKENS]
            sums[text_idx] += ones[: len(word_vectors)] @ word_vectors
            sum_squares[text_idx] += ones[: len(word_vectors)] @ np.square(
                word_vectors, out=word_vectors
            )
    token_counts = np.diff(token_offsets)[:, None]
    divisors = np.maximum(token_counts, 1)
    means = sums / divisors
    stddevs = np.sqrt(np.maximum(sum_squares / divisors - means**2, 0))
    norms = [
        np.linalg.norm(vector, axis=1, keepdims=True) for vector in (means, stddevs)
    ]
    return np.hstack(
        [means, stddevs, *norms, dot_products / divisors, np.log1p(token_counts)]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    seed: int = SEED,
) -> QualityModel:
    """Fit word vectors on all `docs` (doc_id, text) and train the network on `labels` (doc_id, quality).

    Training uses at most `max_fit_rows` labelled documents, sampled by a hash of their id. Labels other than
    0 and 1, and labels with no matching document, are ignored. Ids are deduplicated, keeping the lowest label. If
    either class is missing, as with empty tables, every text scores the smoothed fraction of positive labels.
    """
    vectors = fit_word_vectors(docs, seed)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_fit_rows)
    )

    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_word_vectors(vectors, texts)], pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_texts(encode_features, "binary", "text").alias("features"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist())).reshape(
        -1, _N_FEATURES
    )
    return QualityModel(
        vectors,
        fit_network(features, examples["quality"].to_numpy(), _HIDDEN_UNITS, seed),
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as an empty string."""
    return map_texts(
        lambda texts: pa.array(
            model.network.probabilities(pool_word_vectors(model.vectors, texts))
        ),
        "double",
        text,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with all columns unchanged.

    The filter depends only on the text, so null ids have no effect and duplicate rows are kept or dropped together.
    Empty input returns an empty DataFrame.
    """
    return docs.filter(quality_score(model) >= min_score)
