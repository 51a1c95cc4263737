"""Exact substring deduplication using run-length indexes over content-defined shards of the corpus.

A *window* is a substring of `min_bytes` bytes within a document; every byte of a window that also occurs earlier
is removed. The corpus is too large to index on one machine, so windows are partitioned by their *anchor*, the
minimum hash of their byte n-grams (a minimizer). Identical windows have the same anchor and therefore reach the
same index. Consecutive windows with the same anchor are grouped into a *fragment*.

1. Shuffle only the anchors to find those that occur more than once. Other anchors' fragments cannot contain repeats.
2. Shuffle the remaining fragments by anchor. Byte-identical fragments are deduplicated before and after the
   shuffle, keeping the earliest, so each is indexed once regardless of how many duplicates it has.
3. Index each shard and stream its matching statistics. Keep the earliest position in each connected component
   of matches of at least `min_bytes`.

Hashes are used only for partitioning; removal is always decided by comparing bytes. A hot anchor, one with too many
fragments for a single index, is split into individual windows, which are partitioned by their own hash.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lengths,
    cells,
    changes,
    concat_text_bytes,
    chunk_by_size,
    concat_ranges,
    find_runs,
    mix64,
    connected_components,
    rebatch_by_key,
)
from tillwatch.llm.corpus import (
    KEY,
    broadcast_if_small,
    key_columns,
    wrap_with_key,
    let,
    stored,
    materialize_with_cleanup,
)
from tillwatch.llm.run_index import RunLengthIndex
from tillwatch.operators.joins import skew_safe_left_join

MIN_BYTES = 100
MAX_FRAGMENTS_PER_ANCHOR = 8192

_SEGMENT_BYTES = 1 << 16
_HASH_BYTES = 1 << 16
_DEDUP_BYTES = 4 << 20
_BUCKET_BYTES = 16 << 20
_INDEX_BYTES = 1 << 18
_SPLIT_WINDOWS = 1 << 16

# A null fragment marks a known duplicate: the row carries only the byte range to remove.
_FRAGMENT_SCHEMA = (
    "anchor long, id long, variant long, start long, stop long, fragment binary"
)
_SPAN_SCHEMA = "id long, variant long, start long, stop long"


class Fragments(NamedTuple):
    """Parallel arrays holding each fragment's anchor, source text row and byte range within that text."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    repeats_anchor: np.ndarray


def _split_into_fragments(texts: pa.Array, min_bytes: int) -> Fragments:
    """Split texts of at least `min_bytes` into fragments, with every window in exactly one fragment."""
    parts = [
        _fragment_chunk(texts[chunk], chunk.start, min_bytes)
        for chunk in chunk_by_size(byte_lengths(texts), _HASH_BYTES)
    ]
    return Fragments(*map(np.concatenate, zip(*parts, strict=True)))


def _fragment_chunk(texts: pa.Array, row_offset: int, min_bytes: int) -> Fragments:
    data, offsets = concat_text_bytes(texts)
    gram_size = 8 * max(1, min_bytes // 24)
    grams_per_window = min_bytes - gram_size + 1
    n_grams = len(data) - gram_size + 1
    block_hashes = cells(data) * GOLDEN_RATIO_64
    block_hashes ^= block_hashes >> 32
    hashes = np.zeros(n_grams, np.uint64)
    for block_offset in range(0, gram_size, 8):
        hashes += block_hashes[block_offset : block_offset + n_grams]
        hashes *= GOLDEN_RATIO_64
    minimizers, width = hashes, 1
    while step := min(width, grams_per_window - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    last_windows = offsets[1:] - min_bytes
    is_run_start = changes(minimizers)
    is_run_start[offsets[:-1]] = is_run_start[last_windows[:-1] + 1] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(minimizers))
    repeats_anchor = np.logical_or.reduceat(
        (hashes[grams_per_window - 1 :] == minimizers) & ~is_run_start, run_starts
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    # Skip runs that cross into the next text. Runs in periodic text are unbounded, so they get multiple fragments.
    fragments_per_run = -(-run_lengths // grams_per_window) * (
        run_starts <= last_windows[rows]
    )
    run_ids = np.repeat(np.arange(len(run_starts)), fragments_per_run)
    starts = run_starts[run_ids] + grams_per_window * concat_ranges(
        0, fragments_per_run
    )
    stops = (
        np.minimum(starts + grams_per_window, (run_starts + run_lengths)[run_ids])
        + min_bytes
        - 1
    )
    base_offsets = offsets[rows[run_ids]]
    anchors = mix64(minimizers[starts]).view(np.int64)
    return Fragments(
        anchors,
        rows[run_ids] + row_offset,
        starts - base_offsets,
        stops - base_offsets,
        repeats_anchor[run_ids],
    )


def _emit_anchor_occurrences(
    min_bytes: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed (anchor, owner) pairs grouped by bucket.

    Each batch emits an anchor to its bucket once. Anchors that recur within the batch need no global check, so
    their occurrences go to negative buckets keyed by owner. This prevents task skew from hot anchors.
    """
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["fragment"]), _BUCKET_BYTES):
            fragments = _split_into_fragments(batch["fragment"][chunk], min_bytes)
            order = np.argsort(fragments.anchors)
            run_starts, counts = find_runs(fragments.anchors[order])
            recurring = fragments.repeats_anchor
            recurring[order] |= np.repeat(counts > 1, counts)
            pairs = np.column_stack(
                [fragments.anchors, batch["owner"][chunk].to_numpy()[fragments.rows]]
            )
            distinct, recurring = pairs[np.sort(order[run_starts])], pairs[recurring]
            buckets = np.concatenate(
                [distinct[:, 0] % n_buckets, -1 - recurring[:, 1] % n_buckets]
            )
            order = np.argsort(buckets, kind="stable")
            starts, _ = find_runs(buckets[order])
            packed = [
                block.tobytes()
                for block in np.split(
                    np.concatenate([distinct, recurring])[order], starts[1:]
                )
            ]
            yield pa.record_batch(
                {
                    "bucket": buckets[order[starts]],
                    "pairs": pa.array(packed, pa.binary()),
                }
            )


def _filter_recurring_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        for start, length in zip(*find_runs(batch["bucket"].to_numpy()), strict=True):
            anchors, owners = (
                np.frombuffer(
                    concat_text_bytes(batch["pairs"].slice(start, length))[0], "i8"
                )
                .reshape(-1, 2)
                .T
            )
            if batch["bucket"][start].as_py() >= 0:
                order = np.argsort(anchors)
                _, counts = find_runs(anchors[order])
                recurring = order[np.repeat(counts > 1, counts)]
                anchors = anchors[recurring]
                owners = owners[recurring]
            yield pa.record_batch({"anchor": anchors, "owner": owners})


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. The input must be in corpus order with no nested spans."""
    ids, variants, starts, stops = (
        spans[name].to_numpy() for name in (*KEY, "start", "stop")
    )
    is_start = changes(ids, variants)
    is_start[1:] |= starts[1:] > stops[:-1]
    is_end = np.roll(is_start, -1)
    return pa.record_batch(
        [ids[is_start], variants[is_start], starts[is_start], stops[is_end]],
        [*KEY, "start", "stop"],
    )


def _sort_in_corpus_order(fragments: pa.RecordBatch) -> pa.RecordBatch:
    return fragments.take(
        np.lexsort([fragments[name].to_numpy() for name in ("start", "variant", "id")])
    )


def _deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest occurrence of each distinct fragment and the spans of its duplicates.

    Rows with the same document key and offset count as a single occurrence.
    """
    fragments = _sort_in_corpus_order(fragments)
    is_first = changes(
        np.maximum.accumulate(
            fragments["fragment"].dictionary_encode().indices.to_numpy()
        )
    )
    is_new_position = changes(*(fragments[name].to_numpy() for name in (*KEY, "start")))
    return fragments.filter(is_first), _merge_spans(
        fragments.drop_columns("fragment").filter(is_new_position & ~is_first)
    )


def _subfragment_columns(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Build all fragment columns except `anchor` for the given byte ranges of the `source` fragments."""
    strings = source["fragment"].to_pylist()
    base_offsets = source["start"].to_numpy()[rows]
    substrings = [
        strings[row][start:stop]
        for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist())
    ]
    doc_keys = {"id": source["id"].take(rows), "variant": source["variant"].take(rows)}
    return doc_keys | {
        "start": base_offsets + starts,
        "stop": base_offsets + stops,
        "fragment": pa.array(substrings, pa.binary()),
    }


def _route_known_duplicates(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Key known duplicates by position to spread them across partitions, since they need no indexing."""
    ids, variants, starts = (
        spans[name].to_numpy().view(np.uint64) for name in (*KEY, "start")
    )
    routed = spans.add_column(
        0, "anchor", (mix64(ids) + variants + starts).view(np.int64)
    )
    return routed.append_column("fragment", pa.nulls(len(spans), pa.binary()))


def _route_fragments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield deduplicated fragments of recurring anchors, splitting those of hot anchors into individual windows."""
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["fragment"]), _DEDUP_BYTES):
            texts = batch[chunk]
            fragments = _split_into_fragments(texts["fragment"], min_bytes)
            is_recurring = pc.is_in(
                fragments.anchors, texts["anchors"].flatten()
            ).to_numpy(zero_copy_only=False)
            columns = _subfragment_columns(
                texts,
                fragments.rows[is_recurring],
                fragments.starts[is_recurring],
                fragments.stops[is_recurring],
            )
            distinct, duplicates = _deduplicate_fragments(
                pa.record_batch({"anchor": fragments.anchors[is_recurring]} | columns)
            )
            is_hot_anchor = pc.is_in(distinct["anchor"], texts["crowded"].flatten())
            yield from (
                distinct.filter(pc.invert(is_hot_anchor)),
                _route_known_duplicates(duplicates),
            )
            yield from _split_into_windows(distinct.filter(is_hot_anchor), min_bytes)


def _split_into_windows(
    fragments: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    counts = byte_lengths(fragments["fragment"]) - min_bytes + 1
    for chunk in chunk_by_size(counts, _SPLIT_WINDOWS):
        rows = np.repeat(np.arange(len(counts[chunk])), counts[chunk])
        starts = concat_ranges(0, counts[chunk])
        columns = _subfragment_columns(
            fragments[chunk], rows, starts, starts + min_bytes
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, columns["fragment"].to_numpy(False)), np.uint64
        )
        distinct, duplicates = _deduplicate_fragments(
            pa.record_batch({"anchor": hashes.view(np.int64)} | columns)
        )
        yield from (distinct, _route_known_duplicates(duplicates))


def _find_repeated_windows(fragments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the spans of all windows that duplicate an earlier window in these fragments."""
    fragments = _sort_in_corpus_order(fragments)
    index = RunLengthIndex(fragments["fragment"].to_numpy(zero_copy_only=False))
    edges = [
        (matches.positions[is_long], matches.sources[is_long])
        for matches in index.matching_statistics()
        for is_long in [matches.lengths >= min_bytes]
    ]
    positions, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    duplicate_positions = positions[
        connected_components(len(positions), *endpoints.reshape(2, -1))
        != np.arange(len(positions))
    ]
    rows = np.searchsorted(index.starts, duplicate_positions, "right") - 1
    starts = (
        fragments["start"].to_numpy()[rows] + duplicate_positions - index.starts[rows]
    )
    doc_keys = {name: fragments[name].take(rows) for name in KEY}
    return _merge_spans(
        pa.record_batch(doc_keys | {"start": starts, "stop": starts + min_bytes})
    )


def _mark_duplicate_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        distinct, duplicates = _deduplicate_fragments(
            batch.filter(batch["fragment"].is_valid())
        )
        yield from (
            batch.filter(batch["fragment"].is_null()).select(duplicates.schema.names),
            duplicates,
        )
        distinct = distinct.take(np.argsort(distinct["anchor"].to_numpy()))
        _, counts = find_runs(distinct["anchor"].to_numpy())
        # Skip anchors with only one window, since they cannot produce a match.
        distinct = distinct.filter(
            np.repeat(counts > 1, counts)
            | (byte_lengths(distinct["fragment"]) > min_bytes)
        )
        starts, counts = find_runs(distinct["anchor"].to_numpy())
        for shard in chunk_by_size(
            np.add.reduceat(byte_lengths(distinct["fragment"]), starts), _INDEX_BYTES
        ):
            yield _find_repeated_windows(
                distinct.slice(starts[shard.start], counts[shard].sum()), min_bytes
            )


def _split_into_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping segments to bound row size, with every window in exactly one segment.

    `owner` is the join key back to a segment. It compresses far better than the document key and need not be unique.
    """
    start, data = F.col("start"), F.col("data")
    return (
        docs.filter(F.octet_length("text") >= min_bytes)
        .select(
            *key_columns(),
            F.col("doc_id").cast("long"),
            F.col("text").cast("binary").alias("data"),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.octet_length(data) - min_bytes, F.lit(_SEGMENT_BYTES)
                )
            ),
        )
        .select(
            *KEY,
            F.coalesce("doc_id", "variant")
            .bitwiseXOR(F.shiftleft(start.cast("long"), 32))
            .alias("owner"),
            start.cast("long"),
            F.substring(data, start + 1, _SEGMENT_BYTES + min_bytes - 1).alias(
                "fragment"
            ),
        )
    )


def _find_recurring_anchors(
    texts: DataFrame, min_bytes: int, max_fragments: int
) -> DataFrame:
    """Return each owner's `anchors` that recur in the corpus, with the hot anchors among them in `crowded`."""
    n_bytes = texts.agg(F.sum(F.octet_length("fragment"))).first()[0] or 0
    n_buckets = max(
        8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // _BUCKET_BYTES,
    )
    recurring = stored(
        texts.select("owner", "fragment")
        .mapInArrow(
            partial(_emit_anchor_occurrences, min_bytes, n_buckets),
            "bucket long, pairs binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_filter_recurring_anchors, "anchor long, owner long"),
        "anchors",
    )
    hot_anchors = (
        recurring.groupBy("anchor").count().filter(F.col("count") > max_fragments)
    )
    return (
        skew_safe_left_join(recurring, hot_anchors, ["anchor"], "owner")
        .repartition("owner")
        .groupBy("owner")
        .agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(F.when(F.col("count").isNotNull(), F.col("anchor"))).alias(
                "crowded"
            ),
        )
    )


def _find_maximal_spans(
    texts: DataFrame, min_bytes: int, max_fragments: int
) -> DataFrame:
    """Return the maximal repeated `spans` per document, omitting documents with no repeats."""
    duplicate_spans = (
        texts.join(
            _find_recurring_anchors(texts, min_bytes, max_fragments).hint("merge"),
            "owner",
        )
        .drop("owner")
        .mapInArrow(partial(_route_fragments, min_bytes), _FRAGMENT_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_mark_duplicate_spans, min_bytes), _SPAN_SCHEMA)
    )
    window_spec = Window.partitionBy(KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_spans.withColumn(
            "begins", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn("span", F.sum("begins").over(window_spec))
        .groupBy(*KEY, "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "bytes"
            )
        )
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_list("bytes"))
            .cast("array<struct<start:int, stop:int>>")
            .alias("spans")
        )
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_fragments: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return each row of `docs` (doc_id, text) as a `row` struct, with its repeated (start, stop) byte `spans`.

    Texts are read as UTF-8, nulls are treated as empty, and matches never cross document boundaries. A byte is
    repeated if a substring of `min_bytes` covering it also starts earlier: in a document with a smaller id (nulls
    last) or earlier in the same document, including overlaps. Spans are maximal and sorted.

    Rows with the same id and text count as one document and get the same spans; different texts with the same id
    are ordered by a hash. Other columns are preserved in `row`, and empty input returns an empty DataFrame.
    `max_fragments` bounds the memory used by each index and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    spans = materialize_with_cleanup(
        partial(
            _find_maximal_spans,
            _split_into_segments(docs, min_bytes),
            min_bytes,
            max_fragments,
        ),
        "repeats",
    )
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    joined = wrap_with_key(docs).join(broadcast_if_small(spans, n_spans), KEY, "left")
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte `spans` from `text`. The result is binary because a span may split a multibyte character."""

    def concat_remaining(data: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.octet_length(data))
        substrings = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(data, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(substrings, "").cast("binary")

    return let(F.coalesce(text, F.lit("")).cast("binary"), concat_remaining)


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand byte spans outward to UTF-8 character boundaries."""

    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            is_continuation = F.substring(data, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation, position + step).otherwise(position)

        return F.aggregate(F.array_repeat(F.lit(0), 3), offset, skip_continuation_byte)

    def expand_span(data: Column, span: Column) -> Column:
        return F.struct(
            find_boundary(data, span["start"], -1).alias("start"),
            find_boundary(data, span["stop"], 1).alias("stop"),
        )

    return let(
        text.cast("binary"),
        lambda data: F.transform(spans, lambda span: expand_span(data, span)),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, dropping rows whose text becomes empty.

    A character partly covered by a span is removed entirely. Rows without repeats, including those with null or
    empty text, are unchanged.
    """
    text, spans = F.col("row.text"), F.col("spans")
    remaining_text = remove_spans(text, F.col("widened")).cast("string")
    return (
        find_repeated_spans(docs, min_bytes)
        .withColumn("widened", _expand_to_char_boundaries(text, spans))
        .filter(
            F.when(F.size(spans) > 0, F.octet_length(remaining_text) > 0).otherwise(
                True
            )
        )
        .select(
            F.col("row")
            .withField(
                "text", F.when(F.size(spans) > 0, remaining_text).otherwise(text)
            )
            .alias("row")
        )
        .select("row.*")
    )
