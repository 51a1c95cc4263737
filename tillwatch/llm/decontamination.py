"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Sliding windows with the same word count as an item are fingerprinted with a 256-bit SimHash. A multi-index retrieves
all items of that size within a Hamming radius, and candidates are verified by the exact weighted Jaccard similarity of
their shingles. A shingle's weight is the byte length of its words, which downweights short function words. Shingles
default to word bigrams, because items are short and each edited word changes n shingles of width n.

A window can only reach the similarity threshold if at least that fraction of its weight comes from shingles found in
items of its size. Prefix sums check this at every position, so failing windows skip fingerprinting with no loss of
recall. For a small benchmark, the index is sent to every task and the corpus is not shuffled.

A large benchmark stays distributed. A text can only match an item if it contains the threshold fraction of the item's
weight, so a join on the items' rarest shingles (anchors) yields every possible match. Each task then indexes only its
candidate items.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    to_bits,
    byte_lengths,
    changes,
    from_bits,
    concat_text_bytes,
    chunk_by_size,
    concat_ranges,
    prefix_sums,
    find_runs,
    mix64,
    hash_spans,
    tokenize,
)
from tillwatch.llm.corpus import (
    broadcast_if_small,
    map_texts,
    stored,
    materialize_with_cleanup,
)
from tillwatch.llm.hamming import HammingIndex
from tillwatch.operators.joins import semi_join

SHINGLE_WORDS = 2
MIN_SIMILARITY = 0.7
# The mean Hamming distance is 128 bits for unrelated texts and 49 (standard deviation 6.3) at similarity 0.7. This
# radius misses about 1 in 75 pairs at similarity 0.7, 1 in 900 at 0.75 and 1 in 36,000 at 0.8.
RADIUS = 63
EXCERPT_WORDS = 13
MAX_INDEX_BYTES = 4 << 20

# Words are runs of letters, digits and non-ASCII characters, excluding typographic spaces, quotes and dashes.
_KINDS = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_TYPOGRAPHY = (re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(rb"\xe2\x80[\x80-\xbf]"))
_CODE_WORDS = 4
_SIEVE_BITS = 20
_ANCHOR_CELL_BITS = 21
_SHINGLES_AT_ONCE = 1 << 14

_MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH_LAYOUT = "struct<item_id:long, similarity:double, first_word:long, n_words:long>"
_MATCHES = f"array<{_MATCH_LAYOUT}>"


class Words:
    """Lowercased words of a batch of texts, indexed across the batch. Text `i` starts at word `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = concat_text_bytes(pc.utf8_lower(texts))
        for n_bytes, pattern in enumerate(_TYPOGRAPHY, 2):
            self._data = pattern.sub(b" " * n_bytes, self._data)
        self._starts, self._stops, self.bounds = tokenize(self._data, offsets, _KINDS)
        self._hashes = hash_spans(self._data, self._starts, self._stops)

    def shingles(self, width: int) -> "Shingles":
        """Return the shingle starting at each word. Shingles that cross a text boundary are never used in a window."""
        n_shingles = max(0, len(self._hashes) - width + 1)
        hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * GOLDEN_RATIO_64 + self._hashes[offset : offset + n_shingles]
            )
        cum_bytes = prefix_sums(self._stops - self._starts)
        return Shingles(mix64(hashes), cum_bytes[width:] - cum_bytes[:n_shingles])

    def weighted(self, first: int, n_words: int, width: int) -> Counter:
        """Return the total weight of each shingle in a span of words, keyed by shingle text."""
        spans = zip(
            self._starts[first : first + n_words].tolist(),
            self._stops[first : first + n_words].tolist(),
        )
        words = [self._data[start:stop] for start, stop in spans]
        counts = Counter(
            map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        )
        return Counter(
            {
                shingle: count * (len(shingle) - width + 1)
                for shingle, count in counts.items()
            }
        )


class Shingles(NamedTuple):
    """Hashes and weights of consecutive shingles."""

    hashes: np.ndarray
    weights: np.ndarray

    def simhashes(self, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each window as a row of 64-bit integers.

        Each shingle votes with the square root of its weight, so the cosine of two windows measures shared weight.
        """
        codes = np.empty((len(firsts), _CODE_WORDS), np.uint64)
        salts = np.arange(_CODE_WORDS, dtype=np.uint64)
        for chunk in chunk_by_size(sizes, _SHINGLES_AT_ONCE):
            positions = np.unique(concat_ranges(firsts[chunk], sizes[chunk]))
            bits = (
                to_bits(mix64(self.hashes[positions, None] + salts))
                .reshape(len(positions), -1)
                .view(np.int8)
            )
            cum_votes = prefix_sums(
                (2 * bits - 1)
                * np.sqrt(256 * self.weights[positions, None]).astype(np.int32)
            )
            starts = np.searchsorted(positions, firsts[chunk])
            codes[chunk] = from_bits(
                cum_votes[starts + sizes[chunk]] > cum_votes[starts]
            ).reshape(-1, _CODE_WORDS)
        return codes


class ItemIndex:
    """Index of the items with one shingle width: fingerprints by item size, and a shingle-to-item-size lookup."""

    def __init__(
        self,
        words: Words,
        items: np.ndarray,
        ids: list[int | None],
        width: int,
        radius: int,
    ):
        self.words = words
        self.width = width
        self.ids = [ids[item] for item in items]
        self.firsts = words.bounds[items]
        self.sizes = np.diff(words.bounds)[items] - width + 1
        shingles = words.shingles(width)
        self.fingerprints = HammingIndex(
            shingles.simhashes(self.firsts, self.sizes), self.sizes, radius
        )
        hashes = shingles.hashes[concat_ranges(self.firsts, self.sizes)]
        sizes = np.repeat(self.sizes, self.sizes)
        item_idx = np.repeat(np.arange(len(items), dtype=np.uint64), self.sizes)
        self._owned, self._owned_counts = np.unique(
            hashes + item_idx, return_counts=True
        )
        self._totals = np.diff(
            prefix_sums(shingles.weights)[[self.firsts, self.firsts + self.sizes]],
            axis=0,
        )[0]
        hash_size_pairs = np.unique(
            np.column_stack([hashes, sizes.view(np.uint64)]), axis=0
        )
        self._known = hash_size_pairs[:, 0].copy()
        self._known_sizes = hash_size_pairs[:, 1].astype(np.int64)
        self._sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self._sieve[hashes >> 64 - _SIEVE_BITS] = True

    def _dense_hits(
        self, shingles: Shingles, bounds: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return positions of prefilter hits in regions dense enough for a window of any size to reach `similarity`."""
        is_hit = self._sieve.take((shingles.hashes >> 64 - _SIEVE_BITS).view(np.int64))
        cum_excess = prefix_sums(
            shingles.weights * (1024 * is_hit - int(1024 * similarity))
        )
        suffix_max = np.maximum.accumulate(cum_excess[::-1])[::-1]
        min_size = min(self.sizes.min(), len(cum_excess))
        starts = np.flatnonzero(
            suffix_max[min_size:] >= cum_excess[: len(cum_excess) - min_size]
        )
        is_short = (np.diff(bounds) >= self.width) & (
            np.diff(bounds) < min_size + self.width
        )
        stops = np.minimum(
            np.union1d(starts, bounds[:-1][is_short]) + self.sizes.max(), len(is_hit)
        )
        range_lengths = np.minimum(np.diff(stops, prepend=0), self.sizes.max())
        positions = concat_ranges(stops - range_lengths, range_lengths)
        return positions[is_hit[positions]]

    def windows(
        self, shingles: Shingles, bounds: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return the start position, length and item size of each candidate window, measured in shingles.

        A window has the item's length, or covers the whole text if that is shorter. It is a candidate if at least a
        `similarity` fraction of its weight comes from shingles found in items of that size.
        """
        positions = self._dense_hits(shingles, bounds, similarity)
        low, high = (
            np.searchsorted(self._known, shingles.hashes[positions], side)
            for side in ("left", "right")
        )
        hits = np.repeat(positions, high - low)
        hit_sizes = self._known_sizes[concat_ranges(low, high - low)]
        cum_weights = prefix_sums(shingles.weights)
        candidates = [np.empty((3, 0), np.int64)]
        for size in np.unique(hit_sizes):
            size_hits = hits[hit_sizes == size]
            range_lengths = np.minimum(np.diff(size_hits, prepend=-1), size)
            starts = concat_ranges(size_hits - range_lengths + 1, range_lengths)
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            stops = np.minimum(starts + size, bounds[text_idx + 1] - self.width + 1)
            is_valid = (stops == starts + size) | (starts == bounds[text_idx]) & (
                stops > starts
            )
            starts, stops = starts[is_valid], stops[is_valid]
            cum_overlap = prefix_sums(shingles.weights[size_hits])
            overlap = (
                cum_overlap[np.searchsorted(size_hits, stops)]
                - cum_overlap[np.searchsorted(size_hits, starts)]
            )
            can_match = (
                overlap / (cum_weights[stops] - cum_weights[starts]) >= similarity
            )
            candidates.append(
                np.stack([starts, stops - starts, np.full(len(starts), size)])[
                    :, can_match
                ]
            )
        return np.concatenate(candidates, axis=1)

    def best_windows(
        self, words: Words, min_similarity: float
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Map each matching (text, item) to its best window's (similarity, first_word, n_words), earliest on ties."""
        shingles = words.shingles(self.width)
        starts, lengths, sizes = self.windows(shingles, words.bounds, min_similarity)
        windows, items = self._neighbours(shingles.simhashes(starts, lengths), sizes)
        order = np.lexsort((starts[windows], items))
        starts = starts[windows[order]]
        lengths = lengths[windows[order]]
        items = items[order]
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1

        ranked = np.lexsort(
            (
                -self._sliding_similarities(shingles, starts, lengths, items),
                text_idx,
                items,
            )
        )
        best = ranked[changes(items[ranked], text_idx[ranked])]
        candidates = np.column_stack(
            [text_idx, items, starts, lengths + self.width - 1]
        )[best].tolist()
        return {
            (text, item): (similarity, start - words.bounds[text], n_words)
            for text, item, start, n_words in candidates
            if (similarity := self._similarity(words, start, n_words, item))
            >= min_similarity
        }

    def _neighbours(
        self, codes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (window, item) pairs within the Hamming radius.

        Queries are deduplicated, since repetitive text has few distinct windows.
        """
        order = np.lexsort((*codes.T, sizes))
        starts, counts = find_runs(sizes[order], *codes[order].T)
        neighbours = self.fingerprints.within_radius(
            codes[order[starts]], sizes[order[starts]]
        )
        query_idx, items = np.concatenate(
            [np.empty((2, 0), np.int64), *neighbours], axis=1
        )
        return order[concat_ranges(starts[query_idx], counts[query_idx])], np.repeat(
            items, counts[query_idx]
        )

    def _sliding_similarities(
        self,
        shingles: Shingles,
        firsts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's weighted Jaccard similarity to its item, in one pass per run of consecutive windows.

        Windows must be sorted by item. If an item contains a shingle `n` times, an occurrence counts only in windows
        that include it but not the `n`-th previous occurrence. Those windows are consecutive, so its weight is added
        to and subtracted from a running total once.
        """
        starts, n_windows = find_runs(items, lengths, firsts - np.arange(len(firsts)))
        n_shingles = n_windows + lengths[starts] - 1
        run_idx = np.repeat(np.arange(len(starts)), n_shingles)
        offsets = concat_ranges(0, n_shingles)
        keys = shingles.hashes[firsts[starts][run_idx] + offsets] + items[starts][
            run_idx
        ].view(np.uint64)
        order = np.lexsort((keys, run_idx))
        offsets, keys = offsets[order], keys[order]

        key_idx = np.minimum(np.searchsorted(self._owned, keys), len(self._owned) - 1)
        max_counts = self._owned_counts[key_idx] * (self._owned[key_idx] == keys)
        exceeds_count = concat_ranges(0, find_runs(run_idx, keys)[1]) >= max_counts
        nth_previous = np.where(
            exceeds_count,
            offsets.take(np.arange(len(keys)) - max_counts, mode="clip"),
            -1,
        )
        first_window = np.maximum(offsets - lengths[starts][run_idx], nth_previous) + 1
        deltas = np.zeros(len(firsts) + 1, np.int64)
        weights = shingles.weights[firsts[starts][run_idx] + offsets]
        for window, sign in ((first_window, 1), (offsets + 1, -1)):
            np.add.at(
                deltas,
                starts[run_idx] + np.minimum(window, n_windows[run_idx]),
                sign * weights,
            )

        overlap = np.cumsum(deltas[:-1])
        cum_weights = prefix_sums(shingles.weights)
        return overlap / (
            cum_weights[firsts + lengths]
            - cum_weights[firsts]
            + self._totals[items]
            - overlap
        )

    def _similarity(self, words: Words, first: int, n_words: int, item: int) -> float:
        """Compute weighted Jaccard similarity on the shingle text, so hash collisions cannot cause a false match."""
        window_weights = words.weighted(first, n_words, self.width)
        item_weights = self.words.weighted(
            self.firsts[item], self.sizes[item] + self.width - 1, self.width
        )
        overlap = (window_weights & item_weights).total()
        return overlap / (window_weights.total() + item_weights.total() - overlap)


def _indexes(items: pa.Table, shingle_words: int, radius: int) -> list[ItemIndex]:
    words = Words(items["text"].combine_chunks())
    widths = np.minimum(np.diff(words.bounds), shingle_words)
    ids = items["item_id"].to_pylist()
    return [
        ItemIndex(words, np.flatnonzero(widths == width), ids, width, radius)
        for width in set(widths.tolist()) - {0}
    ]


def _find_matches(
    indexes: list[ItemIndex], min_similarity: float, texts: pa.Array
) -> pa.Array:
    words = Words(texts)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for index in indexes:
        for (text, item), window in index.best_windows(words, min_similarity).items():
            matches[text].append((index.ids[item], *window))
    return pa.array(matches, pa.list_(_MATCH))


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), CHUNK_BYTES):
            yield batch[chunk], Words(batch["text"][chunk])


def _iter_item_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, words in _iter_tokenized_chunks(batches):
        n_words = np.diff(words.bounds)
        widths = np.minimum(n_words, shingle_words)
        for width in set(widths.tolist()) - {0}:
            sizes = np.where(widths == width, n_words - width + 1, 0)
            hashes, weights = (
                values[concat_ranges(words.bounds[:-1], sizes)]
                for values in words.shingles(width)
            )
            yield pa.record_batch(
                {
                    "item": np.repeat(items["item"].to_numpy(), sizes),
                    "width": np.repeat(widths, sizes),
                    "shingle": hashes.view(np.int64),
                    "weight": weights,
                }
            )


def _select_anchors(
    items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Select each item's rarest shingles as anchors, with its `total` weight and non-anchor weight (`rest`).

    The anchors cover more than twice the weight a match may be missing, so a single coincidental phrase does not
    produce a candidate.
    """
    schema = "item long, width long, shingle long, weight long"
    shingles = items.mapInArrow(partial(_iter_item_shingles, shingle_words), schema)
    frequencies = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    by_item = Window.partitionBy("item")
    weight = F.sum("weight")
    by_frequency = by_item.orderBy(F.asc_nulls_first("count"), "shingle").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumns(
            {
                "total": weight.over(by_item),
                "before": weight.over(by_frequency) - F.col("weight"),
            }
        )
        .filter(
            (F.col("total") - F.col("before")) / F.col("total")
            >= 2 * min_similarity - 1
        )
        .select(
            "item",
            "width",
            "shingle",
            "weight",
            "total",
            (F.col("total") - weight.over(by_item)).alias("rest"),
        )
    )


def _build_anchor_bitmap(anchors: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of anchor hashes, used to filter out most other shingles before the join."""
    bucket = F.shiftrightunsigned("shingle", 64 - _ANCHOR_CELL_BITS).alias("cell")
    masks = (
        anchors.groupBy(bucket)
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _ANCHOR_CELL_BITS, np.uint64)
    bitmap[masks["cell"].to_numpy()] = masks["bits"].to_numpy().view(np.uint64)
    return bitmap


def _prefilter_shingles(
    sieve: np.ndarray, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, words in _iter_tokenized_chunks(batches):
        for width in widths:
            hashes = words.shingles(width).hashes
            hits = np.flatnonzero(
                sieve[hashes >> 64 - _ANCHOR_CELL_BITS] >> (hashes & 63) & 1
            )
            digests = texts["digest"].take(
                np.searchsorted(words.bounds, hits, "right") - 1
            )
            yield pa.record_batch(
                {"digest": digests, "shingle": hashes[hits].view(np.int64)}
            )


def _find_candidates(
    texts: DataFrame, anchors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (digest, item) pairs whose text contains enough of the item's anchors to reach `min_similarity`."""
    widths = [width for (width,) in anchors.select("width").distinct().collect()]
    return (
        texts.mapInArrow(
            partial(_prefilter_shingles, _build_anchor_bitmap(anchors), widths),
            "digest binary, shingle long",
        )
        .distinct()
        .join(
            broadcast_if_small(anchors, anchors.count() * len(anchors.columns)),
            "shingle",
        )
        .groupBy("digest", "item", "total", "rest")
        .agg(F.sum("weight").alias("held"))
        .filter((F.col("held") + F.col("rest")) / F.col("total") >= min_similarity)
        .select("digest", "item")
    )


def _verify_candidates(
    shingle_words: int,
    min_similarity: float,
    radius: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"digest": pa.binary(), "item": pa.int64(), "match": _MATCH})
    for batch in batches:
        for chunk in chunk_by_size(
            byte_lengths(batch["text"]) + batch["item_bytes"].to_numpy(), CHUNK_BYTES
        ):
            rows = batch[chunk]
            items = pa.Table.from_struct_array(rows["items"].flatten())
            items = items.group_by(items.column_names).aggregate([])
            ids = dict(zip(items["item"].to_pylist(), items["item_id"].to_pylist()))
            indexes = _indexes(
                pa.table({"item_id": items["item"], "text": items["text"]}),
                shingle_words,
                radius,
            )
            matches = _find_matches(indexes, min_similarity, rows["text"]).to_pylist()
            records = [
                {
                    "digest": digest,
                    "item": match["item_id"],
                    "match": match | {"item_id": ids[match["item_id"]]},
                }
                for digest, text_matches in zip(rows["digest"].to_pylist(), matches)
                for match in text_matches
            ]
            yield pa.RecordBatch.from_pylist(records, schema)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).substr(1, 16)


def _find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    shingle_words: int,
    min_similarity: float,
    radius: int,
    max_bytes: int,
) -> DataFrame:
    """Return (digest, matches) for each matching text, verifying its candidates in chunks of about `max_bytes`."""
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    anchors = stored(_select_anchors(items, shingle_words, min_similarity), "anchors")
    candidates = stored(_find_candidates(texts, anchors, min_similarity), "candidates")
    item_bytes = F.sum(F.octet_length("text"))
    verify_batches = partial(_verify_candidates, shingle_words, min_similarity, radius)
    return (
        candidates.join(items, "item")
        .withColumn(
            "part",
            F.floor(
                item_bytes.over(Window.partitionBy("digest").orderBy("item"))
                / max_bytes
            ),
        )
        .groupBy("digest", "part")
        .agg(
            F.collect_list(F.struct("item", "item_id", "text")).alias("items"),
            item_bytes.alias("item_bytes"),
        )
        .join(
            semi_join(texts, candidates.select("digest"), candidates.count())
            .distinct()
            .hint("merge"),
            "digest",
        )
        .mapInArrow(verify_batches, f"digest binary, item long, match {_MATCH_LAYOUT}")
        .distinct()
        .groupBy("digest")
        .agg(F.collect_list("match").alias("matches"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = RADIUS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row of `docs` (text) as a `row` struct, with its `matches` against `benchmark` (item_id, text).

    `matches` is a sorted array of (item_id, similarity, first_word, n_words), giving each item's most similar window,
    or the earliest on ties. Case and punctuation are ignored. Items shorter than a shingle must match word for word.
    Null items and items with no words never match, and a text shorter than an item is treated as a single window.
    Benchmark items are deduplicated; duplicate document rows are preserved. Texts are never truncated, and runtime
    scales with text length even if an item repeats many times. Null ids stay null, and empty input gives empty output.

    A benchmark of up to `max_index_bytes` is sent to every task. A larger one uses a join that gives the same result
    and scans `docs` three times regardless of benchmark size, so materialize `docs` if it is expensive to compute.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    text = F.make_valid_utf8("row.text")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= max_index_bytes:
        kernel = partial(
            _find_matches,
            _indexes(items.toArrow(), shingle_words, radius),
            min_similarity,
        )
        annotated = rows.withColumn("matches", map_texts(kernel, _MATCHES, text))
    else:
        rows = rows.withColumn("digest", _digest(text))
        texts = rows.select("digest", text.alias("text"))
        run_join = partial(
            _find_matches_by_join,
            texts,
            items,
            shingle_words,
            min_similarity,
            radius,
            max_index_bytes,
        )
        matches = materialize_with_cleanup(run_join, "contamination")
        n_matches = matches.agg(F.sum(F.size("matches"))).first()[0] or 0
        annotated = rows.join(
            broadcast_if_small(matches, n_matches * len(_MATCH)), "digest", "left"
        )
    return annotated.select(
        "row",
        F.sort_array(F.coalesce("matches", F.array().cast(_MATCHES))).alias("matches"),
    )


def with_excerpts(benchmark: DataFrame, n_words: int = EXCERPT_WORDS) -> DataFrame:
    """Return the items (item_id, text) plus excerpts of `n_words` words that fully cover each item and share its id."""
    items = benchmark.select("item_id", "text")
    words = items.select(
        "item_id",
        F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words"),
    )
    last_start = F.size("words") - n_words + 1
    starts = F.explode(
        F.array_append(F.sequence(F.lit(1), last_start, F.lit(n_words)), last_start)
    )
    excerpts = words.filter(last_start > 1).withColumn("start", starts)
    return items.union(
        excerpts.select(
            "item_id", F.array_join(F.slice("words", F.col("start"), n_words), " ")
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no `find_contamination` matches, unchanged."""
    return (
        find_contamination(docs, benchmark)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
