"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is the sum over all of its
segmentations, which the forward algorithm computes without enumerating them. A text's likelihood is the product over
its words. Training runs expectation-maximization on the word counts of all labelled documents.
"""

import base64
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    byte_lengths,
    concat_text_bytes,
    chunk_by_size,
    concat_ranges,
    prefix_sums,
    tokenize,
)
from tillwatch.llm.corpus import aggregate_array_sum, map_texts, stored
from tillwatch.llm.vocabularies import tokenizer_file

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 400

# Words are runs of ASCII letters and non-ASCII bytes.
_KINDS = bytes(byte >= 128 or chr(byte).isalpha() for byte in range(256))
_NOT_IN_WORDS = bytes(byte for byte in range(256) if not _KINDS[byte])
# Probability mass that each language spreads uniformly over all pieces. This floor keeps the likelihood of a word of
# up to `_SHORT_BYTES` from underflowing a double; longer words are computed in log space.
_SMOOTHING = 1e-3
_SHORT_BYTES = 32
# Fixed-point scale for accumulating expected counts.
_COUNT_UNIT = 4096
_CHUNK_BYTES = 8 << 20
_LATTICE_CELLS = 1 << 19
# A single word that needs more cells than this is scored a few languages at a time.
_SWEEP_CELLS = 1 << 24


class Vocabulary:
    """A byte trie of subword pieces, each identified by its index in the input list.

    `columns` maps each byte in use to a 1-based index. `pieces` holds the id of the piece ending at each node, or -1.
    """

    def __init__(self, pieces: list[bytes]):
        alphabet = bytes(sorted(set(b"".join(pieces))))
        self.size = len(pieces)
        self.width = len(alphabet) + 1
        self.columns = bytes(alphabet.find(byte) + 1 for byte in range(256))
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = np.array(
            [node_ids[p[:-1]] * self.width + self.columns[p[-1]] for p in prefixes[1:]],
            np.int32,
        )
        self.pieces = np.full(len(prefixes), -1, np.int32)
        self.pieces[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    @cached_property
    def children(self) -> np.ndarray:
        """Child node at `node * width + column`, or 0. The table is large and sparse, so each task builds its own."""
        children = np.zeros(len(self.pieces) * self.width, np.int32)
        children[self._edges] = np.arange(1, len(self.pieces))
        return children


class LanguageModel(NamedTuple):
    """Piece probabilities (one column per language) and log priors (the log of each language's document count)."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray
    log_priors: np.ndarray


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, by default `VOCABULARY_FILE` in the TOKENIZER_DIR directory.

    Pieces that cannot occur in a lower-cased, space-prefixed word are dropped. Single bytes are added so that
    every word can be segmented.
    """
    with open(path or tokenizer_file(VOCABULARY_FILE), "rb") as rank_file:
        pieces = {base64.b64decode(line.split()[0]) for line in rank_file} | {
            bytes([byte]) for byte in range(256)
        }
    return sorted(
        p
        for p in pieces
        if p and p == p.lower() and all(p.removeprefix(b" ").translate(_KINDS))
    )


class Lattice:
    """A segmentation lattice holding every occurrence of every piece in a batch of space-prefixed words.

    States are byte boundaries, numbered consecutively across all words. Arcs run from `starts` to `ends` and are
    labelled with `pieces`. They are sorted by offset within the word, so a single pass processes all words at once.
    Arcs that start at the same offset never share an end state.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        space, terminator, separator = (
            pa.scalar(value, words.type) for value in (b" ", b"\0", b"")
        )
        data, offsets = concat_text_bytes(
            pc.binary_join_element_wise(space, words, terminator, separator)
        )
        columns = np.frombuffer(data.translate(vocabulary.columns), np.uint8)
        self.n_states = len(data)
        self.first = offsets[:-1]
        self.last = offsets[1:] - 1
        children = vocabulary.children
        width = vocabulary.width
        states = np.flatnonzero(columns).astype(np.uint32)
        arcs = [np.empty((3, 0), np.uint32)]
        nodes = np.zeros(len(states), np.int64)
        length = 0
        while len(states):
            nodes = children.take(nodes * width + columns.take(states + length))
            active = np.flatnonzero(nodes)
            states = states.take(active)
            nodes = nodes.take(active).astype(np.int64)
            length = length + 1
            pieces = vocabulary.pieces.take(nodes)
            arcs.append(
                np.stack([states, states + length, pieces.view(np.uint32)]).compress(
                    pieces >= 0, axis=1
                )
            )
        arcs = np.concatenate(arcs, axis=1)
        sizes = np.diff(offsets)
        offsets_in_word = (
            concat_ranges(0, sizes)
            .astype(np.min_scalar_type(sizes.max(initial=0)))
            .take(arcs[0])
        )
        self.starts, self.ends, self.pieces = arcs.take(
            np.argsort(offsets_in_word, kind="stable"), axis=1
        )
        self._steps = prefix_sums(np.bincount(offsets_in_word))

    def _sweep(
        self, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start states, end states and piece ids of the arcs at each offset."""
        for bounds in pairwise(self._steps[::-1] if backwards else self._steps):
            step = slice(*sorted(bounds))
            yield self.starts[step], self.ends[step], self.pieces[step]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the total probability of all paths to each state, for each column of `probabilities`."""
        alpha = np.zeros((self.n_states, *probabilities.shape[1:]))
        alpha[self.first] = 1
        for starts, ends, pieces in self._sweep():
            path_probs = alpha.take(starts, axis=0) * probabilities.take(pieces, axis=0)
            alpha[ends] = alpha.take(ends, axis=0) + path_probs
        return alpha

    def log_forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log of `forward`, avoiding underflow for words of any length."""
        if (self.last - self.first - 1).max(initial=0) <= _SHORT_BYTES:
            return np.log(self.forward(probabilities))
        log_alpha = np.full((self.n_states, *probabilities.shape[1:]), -np.inf)
        log_alpha[self.first] = 0
        for starts, ends, pieces in self._sweep():
            path_log_probs = log_alpha.take(starts, axis=0) + np.log(
                probabilities.take(pieces, axis=0)
            )
            log_alpha[ends] = np.logaddexp(log_alpha.take(ends, axis=0), path_log_probs)
        return log_alpha

    def add_expected_counts(
        self, counts: np.ndarray, probabilities: np.ndarray, weights: np.ndarray
    ) -> None:
        """Run forward-backward and add each piece's weighted, rounded expected count to `counts` in place."""
        log_alpha = self.log_forward(probabilities)
        log_probs = np.log(probabilities)
        log_beta = np.full(self.n_states, -np.inf)
        log_beta[self.last] = np.log(weights) - log_alpha[self.last]
        for starts, ends, pieces in self._sweep(backwards=True):
            arc_log_beta = log_probs.take(pieces) + log_beta.take(ends)
            np.logaddexp.at(log_beta, starts, arc_log_beta)
            np.add.at(
                counts,
                pieces,
                np.rint(np.exp(log_alpha.take(starts) + arc_log_beta)).astype(np.int64),
            )


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array, n_columns: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) for chunks of similar-length words. Short and long words never share a lattice."""
    lengths = byte_lengths(words)
    for indices in np.split(
        np.argsort(lengths), [np.count_nonzero(lengths <= _SHORT_BYTES)]
    ):
        for chunk in chunk_by_size((lengths[indices] + 2) * n_columns, _LATTICE_CELLS):
            yield indices[chunk], Lattice(vocabulary, words.take(indices[chunk]))


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lower-cased words of all texts and the offset at which each text's words begin."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    starts, stops, bounds = tokenize(data, offsets, _KINDS)
    buffers = [
        None,
        pa.py_buffer(prefix_sums(stops - starts)),
        pa.py_buffer(data.translate(None, _NOT_IN_WORDS)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), bounds


def _group_by_language(batch: pa.RecordBatch) -> list[tuple[str, pa.RecordBatch]]:
    return [
        (lang, batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique().to_pylist()
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for chunk in chunk_by_size(byte_lengths(rows["text"]), _CHUNK_BYTES):
                words, counts = (
                    _tokenize_words(rows["text"][chunk])[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(words)),
                        "word": words.cast("binary"),
                        "n": counts,
                    }
                )


def _add_expected_counts(
    model: LanguageModel, counts: np.ndarray, batch: pa.RecordBatch
) -> None:
    for lang, rows in _group_by_language(batch):
        lang_index = model.languages.index(lang)
        weights = rows["n"].to_numpy() * float(_COUNT_UNIT)
        for indices, lattice in _iter_lattices(model.vocabulary, rows["word"], 1):
            lattice.add_expected_counts(
                counts[lang_index],
                model.probabilities[:, lang_index].copy(),
                weights[indices],
            )


def fit_language_model(
    docs: DataFrame, vocabulary_path: str | None = None, iterations: int = 2
) -> LanguageModel:
    """Fit a model on the rows of `docs` (text, lang) with a non-null language. Duplicate rows each count.

    The model is sent to every task, so more than `MAX_LANGUAGES` languages raises a ValueError.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    vocabulary = Vocabulary(read_pieces(vocabulary_path))
    uniform = np.full((vocabulary.size, len(doc_counts)), 1 / vocabulary.size)
    model = LanguageModel(
        vocabulary,
        [lang for lang, _ in doc_counts],
        uniform,
        np.log([n for _, n in doc_counts]),
    )

    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word binary, n long"
    )
    word_counts = stored(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts"
    )
    for _ in range(iterations):
        counts = aggregate_array_sum(
            word_counts, partial(_add_expected_counts, model), uniform.T.shape
        ).T
        probs = counts / np.maximum(counts.sum(0, dtype=float), 1)
        model = model._replace(
            probabilities=np.ascontiguousarray(
                (1 - _SMOOTHING) * probs + _SMOOTHING * uniform
            )
        )
    return model


def log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the log-likelihood of each text in each language. Each distinct word is scored only once."""
    words, bounds = _tokenize_words(texts)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    non_empty = np.flatnonzero(np.diff(bounds))
    word_scores = np.empty((len(model.languages), len(distinct_words)))
    for indices, lattice in _iter_lattices(
        model.vocabulary, distinct_words, len(model.languages)
    ):
        for lang_chunk in chunk_by_size(
            np.full(len(model.languages), lattice.n_states), _SWEEP_CELLS
        ):
            probabilities = np.ascontiguousarray(model.probabilities[:, lang_chunk])
            word_scores[lang_chunk, indices] = lattice.log_forward(probabilities)[
                lattice.last
            ].T
    text_scores = np.zeros((len(texts), len(model.languages)))
    for lang_index, scores in enumerate(word_scores):
        text_scores[non_empty, lang_index] = np.add.reduceat(
            scores[word_ids], bounds[non_empty], dtype=float
        )
    return text_scores


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a (lang, score) struct with the text's most likely language and its posterior probability.

    Ties resolve to the first language in code point order. A text that is null or has no letters gets `und` with
    score 0, as does every text if the model has no languages. The result depends only on the text, which is scored
    in full regardless of length.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    def predict_language(texts: pa.Array) -> pa.Array:
        log_joint = log_likelihoods(model, texts) + model.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        best_langs = pa.array(model.languages).take(log_joint.argmax(1))
        return pa.StructArray.from_arrays(
            [best_langs, pa.array(posterior)], ["lang", "score"]
        )

    chunk_bytes = _CHUNK_BYTES // (1 + len(model.languages) // 32)
    prediction = map_texts(
        predict_language,
        "lang string, score double",
        F.make_valid_utf8(text),
        chunk_bytes,
    )
    return F.when(F.regexp_like(text, F.lit(r"\p{L}")), prediction).otherwise(
        undetermined
    )
