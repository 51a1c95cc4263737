"""Near-duplicate detection using SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. Pairs that share at least that
many (position, byte) posting lists become candidates, and their exact distance is then verified.

A single index of 2,048 posting lists would take quadratic time, so it is sharded by the first bytes on which a pair
matches. A fingerprint is assigned to one shard for each choice of those positions, and oversized shards are split on
the next matching byte. Every pair within the distance still shares at least one shard. Identical fingerprints are
deduplicated, and each shard emits a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    to_bits,
    changes,
    from_bits,
    chunk_by_size,
    concat_ranges,
    find_runs,
    connected_components,
    rebatch_by_key,
)
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.corpus import (
    KEY,
    key_columns,
    wrap_with_key,
    map_texts,
    salted_left_join,
)
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SHARD_SIZE = 2048
HASH_SEED = 42

_FIRST_SHARD_BYTES = 2
_BIT_COUNT_BATCH_SIZE = 1 << 20
_BYTE_COUNT_LIMIT = 255


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    """Compute a text's 64 SimHash bits by majority vote over its shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    # Sum eight one-byte counters at a time, in chunks small enough to avoid overflow.
    counters = np.add.reduceat(
        to_bits(hashes).view(np.uint64), np.arange(0, len(hashes), _BYTE_COUNT_LIMIT)
    )
    return counters.view(np.uint8).sum(0) > len(hashes) // 2


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a long: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z is lower-cased, words are split on ASCII whitespace, and repeated shingles each count. A text shorter than
    `shingle_words` forms a single shingle. A text that is null or has no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            from_bits(
                np.array(
                    [_compute_fingerprint(string, shingle_words) for string in strings]
                )
            ).view(np.int64)
        )

    return map_texts(compute_fingerprints, "long", text)


def _split_shards(members: DataFrame, n_matches: int, max_distance: int) -> DataFrame:
    """Replicate each member into a sub-shard for each position where a close pair's `n_matches`-th match can occur."""
    positions = F.sequence(F.col("position") + 1, F.lit(n_matches + max_distance - 1))
    byte = F.expr("shiftrightunsigned(fingerprint, 8 * position) & 255")
    return members.withColumn("position", F.explode(positions)).select(
        F.xxhash64("shard", "position", byte).alias("shard"), "position", "fingerprint"
    )


def _shards(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards, returning (shard, fingerprint, first, missing).

    `first` is the first byte position left to compare, and `missing` is the number of matches still required.
    """
    min_matches = 8 - max_distance
    members = fingerprints.select(
        F.lit(0).alias("shard"), F.lit(-1).alias("position"), "fingerprint"
    )
    final_shards = []
    for n_matches in range(1, min_matches + 1):
        members = _split_shards(members, n_matches, max_distance)
        if n_matches == min_matches:
            final_shards.append(
                members.withColumns({"first": F.col("position"), "missing": F.lit(1)})
            )
        elif n_matches >= _FIRST_SHARD_BYTES:
            match_columns = {
                "first": F.col("position") + 1,
                "missing": F.lit(min_matches - n_matches),
            }
            oversized_shards = materialize(
                members.groupBy("shard").count().filter(F.col("count") > max_shard_size)
            )
            if oversized_shards.count() == 0:
                final_shards.append(members.withColumns(match_columns))
                break
            with_counts = materialize(
                skew_safe_left_join(members, oversized_shards, ["shard"], "fingerprint")
            )
            final_shards.append(
                with_counts.filter(F.col("count").isNull())
                .drop("count")
                .withColumns(match_columns)
            )
            members = with_counts.filter(F.col("count").isNotNull())
    return reduce(DataFrame.unionByName, final_shards).drop("position")


def _find_close_pairs(
    members: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs within `max_distance`, in bounded chunks. `members` must hold complete shards."""
    n = len(members)
    fingerprints, first, missing = (
        members[name].to_numpy() for name in ("fingerprint", "first", "missing")
    )
    shards = np.cumsum(changes(members["shard"].to_numpy()))
    row_ids = np.repeat(np.arange(n), 8 - first)
    positions = concat_ranges(first, 8 - first)
    posting_keys = (
        shards[row_ids] << 11
        | positions << 8
        | fingerprints[row_ids] >> 8 * positions & 255
    )
    order = np.argsort(posting_keys, kind="stable")
    postings, (starts, sizes) = row_ids[order], find_runs(posting_keys[order])
    ranks, n_following = np.empty((2, len(order)), np.int64)
    ranks[order] = np.arange(len(order))
    n_following[order] = np.repeat(starts + sizes, sizes) - np.arange(len(order)) - 1

    row_offsets = np.searchsorted(row_ids, np.arange(n + 1))
    for chunk in chunk_by_size(
        np.add.reduceat(n_following, row_offsets[:-1]), _BIT_COUNT_BATCH_SIZE
    ):
        span = slice(row_offsets[chunk.start], row_offsets[chunk.stop])
        pair_keys = np.sort(
            np.repeat(row_ids[span], n_following[span]) * n
            + postings[concat_ranges(ranks[span] + 1, n_following[span])]
        )
        pair_starts, match_counts = find_runs(pair_keys)
        left, right = np.divmod(pair_keys[pair_starts], n)
        is_candidate = match_counts >= missing[left]
        left = left[is_candidate]
        right = right[is_candidate]
        is_close = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_key(batches, "shard"):
        fingerprints = members["fingerprint"].to_numpy()
        roots = np.arange(len(members))
        for left, right in _find_close_pairs(members, max_distance):
            roots = connected_components(len(roots), roots[left], roots[right])[roots]
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "left": fingerprints[is_non_root],
                "right": fingerprints[roots][is_non_root],
            }
        )


def find_fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return (fingerprint, root) for each non-root fingerprint, where `root` is the minimum of its connected component.

    `max_shard_size` bounds the work per shard and does not affect the result.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7")
    edges = (
        _shards(
            fingerprints.select("fingerprint").distinct(), max_distance, max_shard_size
        )
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance), "left long, right long"
        )
    )
    return find_component_roots(edges).withColumnRenamed("node", "fingerprint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and `root`, the smallest fingerprint in its group."""
    hashed = materialize(
        docs.select(
            *key_columns(),
            "doc_id",
            simhash("text", shingle_words).alias("fingerprint")
        )
    )
    with_roots = salted_left_join(
        hashed,
        find_fingerprint_roots(hashed, max_distance),
        "fingerprint",
        F.struct(*KEY),
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Fingerprints within `max_distance` bits are connected. `component_id` is the smallest id in the row's connected
    component, or null if all of its ids are null. Texts that are null or have no words have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved, and other columns are ignored. Texts are never truncated,
    and empty input produces empty output.
    """
    grouped = materialize(_assign_duplicate_groups(docs, shingle_words, max_distance))
    min_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_left_join(grouped, min_ids, "root", F.struct(*KEY)).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties on id are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    min_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(F.struct(*KEY)).alias("first"))
    )
    canonical_docs = wrap_with_key(docs).join(
        min_keys.select("first.*").hint("merge"), KEY, "left_semi"
    )
    return canonical_docs.groupBy(KEY).agg(F.first("row").alias("row")).select("row.*")
