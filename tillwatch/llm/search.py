"""Ranked lexical search: exact integer BM25 scores of all documents for a set of query items, using dense matrix products.

An item tile holds the term weights of a few dozen items, restricted to the terms in those items. A document tile
holds the impacts of the same terms in about a thousand documents. BLAS multiplies the two in float64, which is exact
while every sum is below 2^53: an impact has 20 bits and a tile 2^10 terms, so weights are split into 23-bit digits.

Each task keeps only a running top-k per item. A small item set is broadcast, which avoids shuffling the documents. A
large one is split into blocks that are cogrouped with corpus partitions, so it is never collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    byte_lengths,
    changes,
    concat_text_bytes,
    chunk_by_size,
    concat_ranges,
    prefix_sums,
    find_runs,
    tokenize,
)
from tillwatch.llm.corpus import scratch, stored

MAX_BLOCK_BYTES = 4 << 20

_IN_TERM = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_SEPARATORS = bytes(byte for byte in range(256) if not _IN_TERM[byte])

_IMPACT_BITS = 20
_TERM_BITS = 10
_DIGIT_BITS = 53 - _IMPACT_BITS - _TERM_BITS
_TILE_ITEMS = 64
_TILE_DOCUMENTS = 1024
_TILE_BYTES = 2 << 20

_ITEM = ["item_id", "variant"]
_HITS = "item_id long, variant long, doc_id long, score long"
_BYTES_PER_WEIGHT = 32
_TERMS_PER_PART = 4_000_000
_HELD_TERMS = 1 << 20
_RANKING_SALTS = 256


@dataclass(frozen=True)
class RankingConfig:
    """The number of documents to return per item, and the BM25 parameters k1 (in tenths) and b (in hundredths)."""

    top: int = 20
    k1_tenths: int = 12
    b_hundredths: int = 25

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("top must be positive, k1 not negative, and b from 0 to 1")


DEFAULT_RANKING = RankingConfig()


class _CorpusStats(NamedTuple):
    n_documents: int
    n_terms: int


class _Postings(NamedTuple):
    """Per-document frequencies of the vocabulary terms, sorted by term, and each document's total term count."""

    terms: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray


class _ItemTile(NamedTuple):
    """A dense matrix holding one digit of each weight, for a range of items and a subset of their terms."""

    items: slice
    terms: np.ndarray
    shift: int
    digits: np.ndarray


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = concat_text_bytes(texts)
    starts, stops, list_offsets = tokenize(data, offsets, _IN_TERM)
    buffers = [
        prefix_sums(stops - starts).astype(np.int32),
        data.translate(None, _SEPARATORS).lower(),
    ]
    terms = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.ListArray.from_arrays(list_offsets, terms)


def _iter_text_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.maximum(byte_lengths(batch["text"]), _TILE_BYTES // _TILE_DOCUMENTS)
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, _TILE_BYTES))


def _build_postings(terms: pa.ListArray, vocabulary: pa.Array) -> _Postings:
    term_ids = (
        pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    )
    term_doc_keys = term_ids * len(terms) + pc.list_parent_indices(terms).to_numpy()
    term_doc_keys, frequencies = np.unique(
        term_doc_keys[term_ids >= 0], return_counts=True
    )
    return _Postings(
        *np.divmod(term_doc_keys, len(terms)), frequencies, np.diff(terms.offsets)
    )


def _count_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in _iter_text_tiles(batches):
        terms = extract_terms(items["text"])
        vocabulary = pc.unique(terms.values)
        postings = _build_postings(terms, vocabulary)
        item_keys = items.select(_ITEM).take(postings.documents)
        yield item_keys.append_column(
            "term", vocabulary.take(postings.terms)
        ).append_column("count", postings.frequencies)


def _count_document_frequencies(
    vocabulary: pa.Array | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies. The null term holds the non-empty document count and total term count."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(partial_counts).group_by("term", use_threads=False)
        return (
            groups.aggregate([("df", "sum"), ("size", "sum")])
            .rename_columns(["term", "df", "size"])
            .to_batches()
        )

    buffer = []
    for tile in _iter_text_tiles(batches):
        terms = extract_terms(tile["text"])
        tile_vocabulary = pc.unique(terms.values) if vocabulary is None else vocabulary
        postings = _build_postings(terms, tile_vocabulary)
        term_ids, doc_freqs = np.unique(postings.terms, return_counts=True)
        totals = {
            "df": [np.count_nonzero(postings.lengths)],
            "size": [len(terms.values)],
        }
        buffer.append(
            pa.table(
                {
                    "term": tile_vocabulary.take(term_ids),
                    "df": doc_freqs,
                    "size": np.zeros_like(doc_freqs),
                }
            )
        )
        buffer.append(pa.table({"term": pa.nulls(1, pa.binary())} | totals))
        if sum(map(len, buffer)) > _HELD_TERMS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_item_tiles(
    items: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[_ItemTile]:
    """Decompose the weights into dense tiles that sum to them. The input must be sorted by item."""
    for start, size in zip(*find_runs(items // _TILE_ITEMS)):
        entries = slice(start, start + size)
        rows = slice(items[start], items[entries][-1] + 1)
        unique_terms, columns = np.unique(terms[entries], return_inverse=True)
        dense = np.zeros((rows.stop - rows.start, len(unique_terms)), np.int64)
        dense[items[entries] - rows.start, columns] = weights[entries]
        for chunk in np.array_split(
            np.arange(len(unique_terms)),
            math.ceil(len(unique_terms) / (1 << _TERM_BITS)),
        ):
            for shift in range(0, int(dense[:, chunk].max()).bit_length(), _DIGIT_BITS):
                digits = dense[:, chunk] >> shift & (1 << _DIGIT_BITS) - 1
                yield _ItemTile(rows, unique_terms[chunk], shift, digits.astype(float))


def _compute_impacts(
    found: _Postings, corpus: _CorpusStats, ranking: RankingConfig
) -> np.ndarray:
    # Use Python integers: the product can overflow 64 bits on a large corpus, although the quotient does not.
    length_norm = (
        ranking.b_hundredths
        * found.lengths.astype(object)
        * corpus.n_documents
        // corpus.n_terms
    )
    damping = ranking.k1_tenths * (
        100 - ranking.b_hundredths + length_norm.astype(np.int64)
    )
    return (
        1_000_000_000
        * found.frequencies
        // (1000 * found.frequencies + damping[found.documents])
    )


def _compute_scores(
    tiles: list[_ItemTile], n_items: int, found: _Postings, impacts: np.ndarray
) -> np.ndarray:
    scores = np.zeros((n_items, len(found.lengths)), np.int64)
    for tile in tiles:
        starts = np.searchsorted(found.terms, tile.terms)
        sizes = np.searchsorted(found.terms, tile.terms, "right") - starts
        posting_indices = concat_ranges(starts, sizes)
        dense = np.zeros((len(tile.terms), len(found.lengths)))
        dense[
            np.repeat(np.arange(len(tile.terms)), sizes),
            found.documents[posting_indices],
        ] = impacts[posting_indices]
        scores[tile.items] += (tile.digits @ dense).astype(np.int64) << tile.shift
    return scores


def _top_k_hits(
    corpus: _CorpusStats,
    ranking: RankingConfig,
    weights: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k documents in `batches` for each item in `weights` (item_id, variant, term, weight)."""
    if not len(weights):
        return
    weights = weights.sort_by([(name, "ascending") for name in _ITEM])
    ids = weights["item_id"]
    is_first = changes(
        ids.fill_null(0).to_numpy(),
        ids.is_null().to_numpy(),
        weights["variant"].to_numpy(),
    )
    items = weights.select(_ITEM).filter(is_first)
    vocabulary = weights["term"].combine_chunks().dictionary_encode()
    tiles = list(
        _build_item_tiles(
            np.cumsum(is_first) - 1,
            vocabulary.indices.to_numpy(),
            weights["weight"].to_numpy(),
        )
    )

    top_hits = pa.table(
        dict.fromkeys(("item", "doc_id", "score"), np.empty(0, np.int64))
    )
    min_scores = np.ones(len(items), np.int64)
    for docs in _iter_text_tiles(batches):
        postings = _build_postings(extract_terms(docs["text"]), vocabulary.dictionary)
        scores = _compute_scores(
            tiles, len(items), postings, _compute_impacts(postings, corpus, ranking)
        )
        # Keep all documents tied with the k-th score; the sort below breaks ties by doc_id.
        if len(docs) > ranking.top:
            min_scores = np.maximum(
                min_scores, np.partition(scores, -ranking.top)[:, -ranking.top]
            )
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        hits = pa.table(
            {
                "item": rows,
                "doc_id": docs["doc_id"].take(columns),
                "score": scores[rows, columns],
            }
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        top_hits = pa.concat_tables([top_hits, hits]).sort_by(sort_keys)
        ranks = concat_ranges(1, find_runs(top_hits["item"].to_numpy())[1])
        kth_hits = top_hits.filter(ranks == ranking.top)
        min_scores[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
        top_hits = top_hits.filter(ranks <= ranking.top)
    result = (
        items.take(top_hits["item"])
        .append_column("doc_id", top_hits["doc_id"])
        .append_column("score", top_hits["score"])
    )
    yield from result.to_batches()


def _top_k_hits_by_block(
    docs: DataFrame,
    weights: DataFrame,
    n_blocks: int,
    corpus: _CorpusStats,
    ranking: RankingConfig,
) -> DataFrame:
    """Run `_top_k_hits` on every pair of item block and corpus partition."""
    n_parts = max(1, math.ceil(corpus.n_terms / _TERMS_PER_PART))

    def bucket_and_replicate(
        df: DataFrame,
        keys: list[str],
        bucket_dim: tuple[str, int],
        replica_dim: tuple[str, int],
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_dim[0], F.pmod(F.hash(*keys), F.lit(bucket_dim[1]))
        )
        return bucketed_df.withColumn(
            replica_dim[0], F.explode(F.sequence(F.lit(0), F.lit(replica_dim[1] - 1)))
        )

    def score_cogroup(block: pa.Table, part: pa.Table) -> pa.Table:
        schema = pa.schema(dict.fromkeys((*_ITEM, "doc_id", "score"), pa.int64()))
        hits = _top_k_hits(corpus, ranking, block, part.to_batches())
        return pa.Table.from_batches([batch.cast(schema) for batch in hits], schema)

    blocks = bucket_and_replicate(
        weights, _ITEM, ("block", n_blocks), ("part", n_parts)
    )
    parts = bucket_and_replicate(
        docs.filter(F.length("text") > 0),
        docs.columns,
        ("part", n_parts),
        ("block", n_blocks),
    )
    return (
        blocks.groupBy("block", "part")
        .cogroup(parts.groupBy("block", "part"))
        .applyInArrow(score_cogroup, _HITS)
    )


def _rank_hits(hits: DataFrame, top: int) -> DataFrame:
    """Rank each item's top hits in two stages, salting the first so that no task receives all of an item's hits."""
    for partition_keys in (
        [*_ITEM, F.pmod(F.hash("doc_id"), F.lit(_RANKING_SALTS))],
        _ITEM,
    ):
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top
        )
    return hits.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    ranking: RankingConfig = DEFAULT_RANKING,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return the top `docs` (doc_id, text) for each of `items` (item_id, text) as (item_id, rank, doc_id, score).

    The score is the sum, over the item's terms including repeats, of inverse document frequency (in thousandths) times
    saturated term frequency (in millionths), both rounded down. Only positive scores are returned, and ties are broken
    by ascending doc_id, nulls last. Texts are never truncated; a text that is null or has no terms matches nothing and
    is not counted as a document. Duplicate documents are counted and ranked individually. Items are deduplicated, but
    different texts with the same item_id are ranked separately. Other columns are ignored, and empty input returns no
    rows. `max_block_bytes` limits the size of the item block held by each task and does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    distinct_items = (
        items.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .withColumn("variant", F.xxhash64("text"))
    )
    item_term_counts = distinct_items.mapInArrow(
        _count_item_terms, "item_id long, variant long, term binary, count long"
    )
    with scratch(item_term_counts, "item-terms") as item_terms:
        n_bytes = (
            item_terms.agg(F.sum(F.length("term") + _BYTES_PER_WEIGHT)).first()[0] or 1
        )
        n_blocks = math.ceil(n_bytes / max_block_bytes)
        vocabulary = (
            pc.unique(item_terms.select("term").toArrow()["term"])
            if n_blocks == 1
            else None
        )
        partial_counts = docs.select("text").mapInArrow(
            partial(_count_document_frequencies, vocabulary),
            "term binary, df long, size long",
        )
        with scratch(
            partial_counts.groupBy("term").sum().toDF(*partial_counts.columns),
            "term-counts",
        ) as doc_freqs:
            corpus = _CorpusStats(
                *doc_freqs.filter(F.isnull("term")).select("df", "size").first()
                or (0, 0)
            )
            idf = F.floor(
                1000 * F.log(F.lit(2 * corpus.n_documents + 2) / (2 * F.col("df") + 1))
            )
            weights = item_terms.join(doc_freqs, "term").select(
                *_ITEM, "term", (F.col("count") * idf).alias("weight")
            )
            weights = weights.filter(F.col("weight") > 0)
            if n_blocks == 1:
                hits = texts.mapInArrow(
                    partial(_top_k_hits, corpus, ranking, weights.toArrow()), _HITS
                )
            else:
                hits = _top_k_hits_by_block(
                    texts, stored(weights, "item-weights"), n_blocks, corpus, ranking
                )
    return _rank_hits(hits, ranking.top)
