"""Align the tokens of two tokenizers, A and B, and count the token id pairs that cover the same text.

A link is a pair of tokens whose byte ranges overlap. Every offset at which a token on either side ends closes exactly
one link, so an alignment is encoded as one step per link: a one-byte bitmask of the sides whose token ends there.
Steps where both tokens end split the text into groups.

Tasks work on Arrow arrays throughout. Token lists are flattened with their parent indices, byte lengths are summed
within each document, and a hash join of the two sides on (document, end offset) yields the steps. Tasks pre-aggregate
link counts with `Table.group_by`, and Spark merges the partial counts, so a frequent pair costs one row per task.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    byte_lengths,
    concat_text_bytes,
    chunk_by_size,
    prefix_sums,
)
from tillwatch.llm.corpus import salted_left_join, stored
from tillwatch.llm.encoders import Encoder, split_space_prefixed_words

# Bit flags for an alignment step.
A_ENDS = 1
B_ENDS = 2
BOTH_END = A_ENDS | B_ENDS

MAX_BROADCAST_PAIRS = 4_000_000

_ALIGNED_SCHEMA = "doc_id long, a_ids array<int>, b_ids array<int>, steps binary"
_ENCODE_CHUNK_BYTES = 10 << 20
_ALIGN_CHUNK_BYTES = 1 << 18
_LINKS_PER_CHUNK = 1 << 18
_MAX_BUFFERED_COUNTS = 1 << 19
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def materialize_in_small_batches(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that reads or writes alignments, calling `stored` with reduced batch sizes.

    Aligned rows are several times larger than their texts, so default-sized batches take hundreds of megabytes.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _SMALL_BATCH_CONF}
    try:
        for name, value in _SMALL_BATCH_CONF.items():
            conf.set(name, value)
        return stored(df, purpose)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def _pack_pair_key(high: pa.Array, low: pa.Array) -> pa.Array:
    """Pack two integers below 2^31 into one 64-bit key that sorts by (high, low)."""
    return pc.bit_wise_or(
        pc.shift_left(high.cast(pa.int64()), 32), low.cast(pa.int64())
    )


def _pair_key_column() -> Column:
    """Pack `a_id` and `b_id` into a `pair` column, with the same encoding as `_pack_pair_key`."""
    return (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair")


def _token_end_keys(ids: pa.ListArray, token_sizes: pa.Array) -> pa.Array:
    """Return a packed (document index, end byte offset within the document) join key for each token."""
    doc_indices = pc.list_parent_indices(ids)
    end_offsets = pc.cumulative_sum(token_sizes.take(pc.list_flatten(ids)))
    doc_starts = pa.concat_arrays([pa.array([0], end_offsets.type), end_offsets]).take(
        ids.offsets
    )
    return _pack_pair_key(
        doc_indices, pc.subtract(end_offsets, doc_starts.take(doc_indices))
    )


def _steps(a_ends: pa.Array, b_ends: pa.Array, n_documents: int) -> pa.Array:
    a_table, b_table = (
        pa.table({"key": ends, name: np.full(len(ends), bit, np.uint8)})
        for ends, name, bit in ((a_ends, "a", A_ENDS), (b_ends, "b", B_ENDS))
    )
    joined = a_table.join(b_table, "key", join_type="full outer", use_threads=False)
    keys = joined["key"].to_numpy()
    steps = pc.bit_wise_or(
        joined["a"].fill_null(0), joined["b"].fill_null(0)
    ).to_numpy()
    order = np.argsort(keys, kind="stable")
    offsets = np.searchsorted(
        keys, np.arange(n_documents + 1) << 32, sorter=order
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        n_documents,
        [None, pa.py_buffer(offsets), pa.py_buffer(steps[order])],
    )


def _align_chunk(
    encoders: tuple[Encoder, Encoder], docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_space_prefixed_words(docs["text"])
    n_bytes = byte_lengths(docs["text"])
    a_ids_by_word, b_ids_by_word = (
        encoder.encode(words.distinct) for encoder in encoders
    )
    a_sizes, b_sizes = (pc.binary_length(encoder.token_bytes) for encoder in encoders)
    has_tokens = (np.diff(a_ids_by_word.offsets) > 0) & (
        np.diff(b_ids_by_word.offsets) > 0
    )
    is_encodable = np.logical_and.reduceat(
        has_tokens[words.numbers], words.bounds[:-1]
    ) & (n_bytes > 0)
    n_words = np.diff(words.bounds)

    def gather_token_ids(doc_slice: slice, ids_by_word: pa.ListArray) -> pa.ListArray:
        word_indices = words.numbers[
            words.bounds[doc_slice.start] : words.bounds[doc_slice.stop]
        ]
        word_tokens = ids_by_word.take(
            word_indices[np.repeat(is_encodable[doc_slice], n_words[doc_slice])]
        )
        word_offsets = prefix_sums(n_words[doc_slice] * is_encodable[doc_slice])
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )

    for doc_slice in chunk_by_size(n_bytes, _ALIGN_CHUNK_BYTES):
        a_ids = gather_token_ids(doc_slice, a_ids_by_word)
        b_ids = gather_token_ids(doc_slice, b_ids_by_word)
        steps = _steps(
            _token_end_keys(a_ids, a_sizes), _token_end_keys(b_ids, b_sizes), len(a_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"][doc_slice],
                "a_ids": a_ids,
                "b_ids": b_ids,
                "steps": steps,
            }
        )


def _align(
    encoders: tuple[Encoder, Encoder], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(byte_lengths(batch["text"]), _ENCODE_CHUNK_BYTES):
            yield from _align_chunk(encoders, batch[chunk])
            # Workers are reused across tasks, and Arrow would otherwise retain this memory until the worker exits.
            pa.default_memory_pool().release_unused()


def align_tokens(docs: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Align each row of `docs` (doc_id, text) and materialize the result as (doc_id, a_ids, b_ids, steps, row_no).

    Both encoders process the full text with a leading space and no truncation; special token strings are treated as
    plain text. A text that is null, empty or does not round-trip byte for byte through both encoders has no tokens or
    steps. Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_align, (a, b)), _ALIGNED_SCHEMA
    )
    return materialize_in_small_batches(
        aligned.withColumn("row_no", F.monotonically_increasing_id()), "aligned"
    )


def with_sizes(aligned: DataFrame) -> DataFrame:
    """Add per-row counts of tokens (`n_a`, `n_b`), groups (`n_groups`) and links (`n_links`)."""
    n_a, n_b, n_links = (
        size.cast("long")
        for size in (F.size("a_ids"), F.size("b_ids"), F.length("steps"))
    )
    return aligned.withColumns(
        {"n_a": n_a, "n_b": n_b, "n_groups": n_a + n_b - n_links, "n_links": n_links}
    )


def _iter_chunks(aligned: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        aligned[chunk]
        for chunk in chunk_by_size(byte_lengths(aligned["steps"]), _LINKS_PER_CHUNK)
    )


def _extract_links(aligned: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the packed id pairs of all links as a flat array, along with the document offsets."""
    data, offsets = concat_text_bytes(aligned["steps"])
    steps = np.frombuffer(data, np.uint8)

    def gather_linked_ids(ids: pa.ListArray, bit: int) -> pa.Array:
        is_token_end = steps & bit != 0
        return pc.list_flatten(ids).take(
            np.cumsum(is_token_end, dtype=np.int32) - is_token_end
        )

    return (
        _pack_pair_key(
            gather_linked_ids(aligned["a_ids"], A_ENDS),
            gather_linked_ids(aligned["b_ids"], B_ENDS),
        ),
        offsets,
    )


def _count_links(links: pa.Table) -> pa.Table:
    counts = links.group_by(links.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n"})


def _iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
        buffer.append(_count_links(pa.table({"pair": _extract_links(chunk)[0]})))
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def link_counts(aligned: DataFrame) -> DataFrame:
    """Count links per token id pair across all rows and materialize the result as (a_id, b_id, count, is_best).

    `is_best` marks the pairs with the highest count for their `b_id`, including ties.
    """
    partial_counts = aligned.select("a_ids", "b_ids", "steps").mapInArrow(
        _iter_partial_counts, "pair long, n long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("count"))
    pairs = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    # Each window partition is bounded by the size of A's vocabulary.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return materialize_in_small_batches(
        pairs.withColumn("is_best", is_best), "link-counts"
    )


def _map_alignments(
    kernel: Callable[[pa.RecordBatch], pa.Array], result_type: str
) -> Column:
    """Compute one value per aligned row by applying `kernel` to chunks with a bounded number of links."""

    def apply_in_chunks(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        batch = pa.record_batch({"a_ids": a_ids, "b_ids": b_ids, "steps": steps})
        return pa.concat_arrays([kernel(chunk) for chunk in _iter_chunks(batch)])

    return F.arrow_udf(apply_in_chunks, result_type)("a_ids", "b_ids", "steps")


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add `n_best`, the number of a row's links with an `is_best` pair, and `count_sum`, its links' total pair count.

    `counts` is the output of `link_counts` for any corpus; missing pairs count as 0. It is broadcast if it has at most
    `max_broadcast_pairs` rows, and otherwise joined to the per-row link counts. Both strategies give the same result.
    """
    support = counts.select(
        _pair_key_column(), F.col("is_best").cast("long").alias("best"), "count"
    )
    if counts.count() > max_broadcast_pairs:
        return _with_joined_support(aligned, support)

    table = support.toArrow().sort_by("pair")
    # Append a sentinel that sorts after every pair, so lookups of missing pairs stay in bounds.
    pairs = np.append(table["pair"].to_numpy(), np.iinfo(np.int64).max)
    values = np.stack(
        [np.append(table[name].to_numpy(), 0) for name in ("best", "count")]
    )
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast((pairs, values))

    def look_up_support(chunk: pa.RecordBatch) -> pa.Array:
        (lookup_keys, lookup_values), (links, offsets) = (
            broadcast_lookup.value,
            _extract_links(chunk),
        )
        encoded = links.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy()
        key_indices = encoded.indices.to_numpy()
        positions = np.searchsorted(lookup_keys, distinct_keys)
        matched_values = lookup_values[:, positions] * (
            lookup_keys[positions] == distinct_keys
        )
        sums = [
            np.diff(prefix_sums(column.take(key_indices))[offsets])
            for column in matched_values
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    with_support = aligned.withColumn(
        "_support", _map_alignments(look_up_support, "n_best long, count_sum long")
    )
    return with_support.select(*aligned.columns, "_support.*")


def _count_links_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in _iter_chunks(batch)):
        links, offsets = _extract_links(chunk)
        row_numbers = np.repeat(chunk["row_no"].to_numpy(), np.diff(offsets))
        yield from _count_links(
            pa.table({"row_no": row_numbers, "pair": links})
        ).to_batches()


def _with_joined_support(aligned: DataFrame, support: DataFrame) -> DataFrame:
    alignments = aligned.select("row_no", "a_ids", "b_ids", "steps")
    per_row_counts = alignments.mapInArrow(
        _count_links_per_row, "row_no long, pair long, n long"
    )
    sums = (
        salted_left_join(per_row_counts, support, "pair", F.col("row_no"))
        .groupBy("row_no")
        .agg(F.expr("sum(n * best) AS n_best"), F.expr("sum(n * count) AS count_sum"))
    )
    support_columns = ["n_best", "count_sum"]
    return (
        aligned.join(sums, "row_no", "left")
        .fillna(0, support_columns)
        .select(*aligned.columns, *support_columns)
    )


def groups_digest() -> Column:
    """Return the hex SHA-256 of a row's groups, serialized as `a1,a2|b1;a3|b2,b3`, or "" if it has no tokens."""
    return _map_alignments(_GroupSerializer().digests, "string")


class _GroupSerializer:
    """Serializes groups using a lookup table of every (delimiter, token id) combination."""

    _MARKS = ",;|"

    def __init__(self):
        self._table = pa.array([], pa.large_string())

    def digests(self, aligned: pa.RecordBatch) -> pa.Array:
        steps = np.frombuffer(concat_text_bytes(aligned["steps"])[0], np.uint8)
        a_ids, b_ids = (
            pc.list_flatten(aligned[side]).to_numpy() for side in ("a_ids", "b_ids")
        )
        a_sizes, b_sizes = (
            np.diff(np.flatnonzero(steps[steps & bit != 0] == BOTH_END), prepend=-1)
            for bit in (A_ENDS, B_ENDS)
        )
        group_starts = prefix_sums(a_sizes + b_sizes)[:-1]
        indices = np.zeros(len(a_ids) + len(b_ids), np.int32)
        indices[group_starts] = self._MARKS.index(";")
        indices[group_starts + a_sizes] = self._MARKS.index("|")
        is_a = np.logical_xor.accumulate(indices != 0)
        indices[np.flatnonzero(is_a)] += len(self._MARKS) * a_ids
        indices[np.flatnonzero(~is_a)] += len(self._MARKS) * b_ids

        serialized, offsets = concat_text_bytes(
            self._covering(indices.max(initial=0)).take(indices)
        )
        n_tokens = sum(
            pc.list_value_length(aligned[side]).to_numpy()
            for side in ("a_ids", "b_ids")
        )
        bounds = offsets[prefix_sums(n_tokens)].tolist()
        view = memoryview(serialized)
        texts = (view[start + 1 : stop] for start, stop in zip(bounds, bounds[1:]))
        return pa.array(
            [hashlib.sha256(text).hexdigest() if text else "" for text in texts],
            pa.string(),
        )

    def _covering(self, max_index: int) -> pa.Array:
        if max_index >= len(self._table):
            ids = range(1 << int(max_index // len(self._MARKS)).bit_length())
            self._table = pa.array(
                [f"{sep}{token_id}" for token_id in ids for sep in self._MARKS],
                pa.large_string(),
            )
        return self._table
