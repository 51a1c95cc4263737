"""Group near-duplicate embeddings using a random-projection forest, exact cosine checks and connected components.

The upper levels of each tree partition the vectors into cells, and each distinct vector is shuffled once to each of its
cells. One task handles all leaves under a cell, so spill below that level adds no shuffle, and it compares the vectors
in each leaf by matrix multiplication. A pair is counted only in its first shared leaf, so links are aggregated locally
and pairs are never shuffled.

Skew is handled in three ways. Exact duplicates are collapsed into one weighted vector. Near-duplicates that would fill
whole leaves form a dense cluster (the `crowd` column): its members lie within half the threshold angle of a centroid,
so they are all linked by the triangle inequality and are only compared with non-members. A cell that is still too large
is split into blocks, and each pair of blocks is compared in a separate tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    chunk_by_size,
    concat_ranges,
    prefix_sums,
    find_runs,
    connected_components,
)
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.corpus import salted_left_join, stored, materialize_with_cleanup
from tillwatch.llm.projection_forest import (
    SPILL,
    Forest,
    required_depth,
    fit_forest,
    node_depth,
)
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.schema import SEED

_NO_CROWD = -1
_CROWD_SEEDS = 512
_MIN_SAMPLED_MEMBERS = 8
# Margin that stops rounding error from putting two members of a dense cluster below the threshold.
_CROWD_SLACK = 1e-9
_VALUES_AT_ONCE = 1 << 18
_MAX_CELL_VALUES = 1 << 23
# Cells are processed in multiple passes to limit how many copies of each vector are in shuffle files at once.
_VISITS_PER_WAVE = 3
_ROUTE = "vector binary, crowd long, leaves array<long>, cells array<struct<cell: long, stop: int>>"
_FINDINGS = "node long, n_links long, root long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    `recall` is the target recall for pairs at exactly `min_cosine`. The forest and dense clusters are fitted on a
    hash-based sample of about `max_sample_rows` vectors; all vectors are indexed. A task processes about `cell_size`
    vectors at a time, fewer for high-dimensional vectors but at least `leaf_size`. Cell size does not affect results.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    leaf_size: int = 1024
    cell_size: int = 16_384
    spill: float = SPILL
    max_sample_rows: int = 16_384
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine <= 1 and 0 < self.recall <= 1 and self.leaf_size >= 1
        ):
            raise ValueError(
                "min_cosine and recall must be in (0, 1], and leaf_size positive"
            )

    @property
    def crowd_cosine(self) -> float:
        """Minimum similarity to a centroid for cluster membership: the cosine of half the threshold angle."""
        return math.sqrt((1 + self.min_cosine) / 2) + _CROWD_SLACK

    def per_cell(self, width: int) -> int:
        """Return the target number of vectors per cell for vectors of dimension `width`."""
        return max(self.leaf_size, min(self.cell_size, _MAX_CELL_VALUES // width))


DEFAULT_SEARCH = SearchConfig()


class _TileChunk(NamedTuple):
    """A chunk of a tile's row indices with the same leaf, block and dense cluster."""

    leaf: int
    block: int
    crowd: int
    rows: np.ndarray


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector, or null if it is empty, all zeros, or has a null or non-finite component."""
    # NaN sorts above infinity, and `array_contains` returns null if there is no match and the array has a null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.when(
        (max_abs > 0) & (max_abs < math.inf) & ~F.array_contains(vector, math.inf),
        vector,
    )


def _digest(vector: str) -> Column:
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    ).alias("digest")


def _to_scaled_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so that squaring cannot overflow.

    Vectors shorter than `width` are zero-padded. Components of longer vectors wrap around and are summed.
    """
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    lengths = pc.list_value_length(vectors).to_numpy()
    max_abs = np.maximum.reduceat(np.abs(values), prefix_sums(lengths)[:-1])
    values = np.ldexp(values, np.repeat(-np.frexp(max_abs)[1], lengths))
    if (lengths != width).any():
        flat_idx = (
            np.repeat(np.arange(len(vectors)) * width, lengths)
            + concat_ranges(0, lengths) % width
        )
        values = np.bincount(flat_idx, values, len(vectors) * width)
    return values.reshape(len(vectors), width)


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _pack_vectors(vectors: pa.ListArray) -> pa.BinaryArray:
    """Pack each vector's floats or doubles into bytes, so Spark and Arrow copy them in bulk rather than per element."""
    values = pc.list_flatten(vectors).to_numpy()
    values = values if values.dtype == np.float32 else values.astype(float)
    offsets = (
        values.itemsize * prefix_sums(pc.list_value_length(vectors).to_numpy())
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(vectors), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack `_pack_vectors` output into a matrix. All vectors must have dimension `width`."""
    data = b"".join(vectors.to_numpy())
    return np.frombuffer(data, f"f{len(data) // len(vectors) // width}").reshape(
        -1, width
    )


def _scale_with_norms(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale rows as in `_to_scaled_matrix` and return them with a column vector of their L2 norms."""
    rows = np.ldexp(
        rows.astype(float), -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
    )
    return rows, np.linalg.norm(rows, axis=1, keepdims=True)


def _find_dense_clusters(
    sample: np.ndarray, min_members: float, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of clusters with at least `min_members` sampled vectors, and the unclustered vectors."""
    centroids = []
    unassigned = np.ones(len(sample), bool)
    for i in range(min(len(sample), _CROWD_SEEDS)):
        if (
            unassigned[i]
            and (
                is_near := unassigned & (sample @ sample[i] >= search.min_cosine)
            ).sum()
            >= min_members
        ):
            centroid = sample[is_near].mean(axis=0)
            centroid /= np.linalg.norm(centroid)
            is_member = unassigned & (sample @ centroid >= search.crowd_cosine)
            if is_member.sum() >= min_members:
                centroids.append(centroid)
                unassigned &= ~is_member
    return np.reshape(centroids, (len(centroids), sample.shape[1])), sample[unassigned]


def _fit_index(
    distinct: DataFrame, n_vectors: int, search: SearchConfig
) -> tuple[Forest, np.ndarray]:
    """Fit the forest and dense cluster centroids on sampled vectors of the most common dimension."""
    in_sample = F.pmod("digest.high", F.lit(max(n_vectors, 1))) < search.max_sample_rows
    vectors = (
        distinct.filter(in_sample)
        .select("digest.low", "vector")
        .toArrow()
        .sort_by("low")["vector"]
        .combine_chunks()
    )
    sample = np.ones((1, 1))
    if len(vectors):
        width = pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py()
        sample = _to_unit_vectors(
            vectors.filter(pc.equal(pc.list_value_length(vectors), width)), width
        )

    scale = max(n_vectors, 1) / len(sample)
    centroids, unclustered = _find_dense_clusters(
        sample, max(_MIN_SAMPLED_MEMBERS, search.leaf_size / 2 / scale), search
    )
    depth = required_depth(
        round(len(unclustered) * scale), search.leaf_size, search.spill
    )
    # Represent each dense cluster by its centroid: median splits inside it would spill all members at every level.
    training_set = np.concatenate([unclustered, centroids])
    return (
        fit_forest(
            training_set,
            depth,
            search.min_cosine,
            search.recall,
            search.seed,
            search.spill,
        ),
        centroids,
    )


def _route(
    forest: Forest, centroids: np.ndarray, n_vectors: int, search: SearchConfig
) -> Column:
    """Return a struct column with the packed `vector`, its cluster id (`crowd`), sorted `leaves` and `cells`.

    Each cell's `stop` is the exclusive end offset of its leaves in the ascending `leaves` array.
    """
    levels = max(
        0,
        forest.depth
        - required_depth(n_vectors, search.per_cell(centroids.shape[1]), search.spill),
    )

    def route_chunk(vectors: pa.ListArray) -> pa.Array:
        normalized = _to_unit_vectors(vectors, centroids.shape[1])
        rows, leaves = forest.leaves(normalized)
        matches_width = pc.list_value_length(vectors).to_numpy() == centroids.shape[1]
        is_member = (normalized @ centroids.T >= search.crowd_cosine) & matches_width[
            :, None
        ]
        clusters = np.where(is_member, np.arange(len(centroids)), _NO_CROWD).max(
            axis=1, initial=_NO_CROWD
        )
        bounds, (starts, sizes) = np.searchsorted(
            rows, np.arange(len(normalized) + 1)
        ), find_runs(rows, leaves >> levels)
        stops = (starts + sizes - bounds[rows[starts]]).astype(np.int32)
        cells = pa.StructArray.from_arrays(
            [leaves[starts] >> levels, stops], ["cell", "stop"]
        )
        lists = pa.ListArray.from_arrays(bounds, leaves), pa.ListArray.from_arrays(
            starts.searchsorted(bounds), cells
        )
        return pa.StructArray.from_arrays(
            [_pack_vectors(vectors), clusters, *lists],
            ["vector", "crowd", "leaves", "cells"],
        )

    def route_batch(vectors: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            np.full(len(vectors), centroids.shape[1]), _VALUES_AT_ONCE
        )
        return pa.concat_arrays([route_chunk(vectors[chunk]) for chunk in chunks])

    return F.arrow_udf(route_batch, _ROUTE)("vector")


def _explode_to_cells(routed: DataFrame, pass_idx: int, n_passes: int) -> DataFrame:
    """Explode to one row per vector and `cell` in this pass, truncating `leaves` after that cell's last leaf."""
    pass_cells = F.filter(
        "cells", lambda assignment: assignment["cell"] % n_passes == pass_idx
    )
    return routed.select("*", F.inline(pass_cells)).withColumn(
        "leaves", F.slice("leaves", 1, "stop")
    )


def _tiles(visits: DataFrame, block_size: int) -> DataFrame:
    """Assign each (vector, cell) row to a `block` and replicate it to that block's tiles (cell, width, low, high).

    A dense cluster that fills at least half a block in a cell gets dedicated blocks, which are never paired together.
    """
    cell_key = ["cell", "width"]
    n_blocks = F.col("n_blocks")
    block_group = F.when(2 * F.col("count") >= block_size, F.col("crowd")).otherwise(
        _NO_CROWD
    )
    # Only cells with multiple blocks or dedicated cluster blocks need a layout entry.
    layouts = (
        visits.groupBy(*cell_key, "crowd")
        .count()
        .groupBy(*cell_key, block_group.alias("part"))
        .agg(
            F.ceil(F.sum("count") / block_size).alias("n_blocks"),
            F.collect_list("crowd").alias("crowds"),
        )
        .withColumn(
            "first",
            F.sum(n_blocks).over(Window.partitionBy(cell_key).orderBy("part"))
            - n_blocks,
        )
        .withColumn(
            "skipped", F.when(F.col("part") != _NO_CROWD, n_blocks).otherwise(0)
        )
        .withColumn(
            "n_partners",
            (
                F.sum(n_blocks).over(Window.partitionBy(cell_key)) - F.col("skipped")
            ).cast("int"),
        )
        .filter("n_partners != 1 OR skipped > 0")
        .select(
            *cell_key,
            F.explode("crowds").alias("crowd"),
            "n_blocks",
            "first",
            "skipped",
            "n_partners",
        )
    )
    joined = skew_safe_left_join(visits, layouts, [*cell_key, "crowd"], "node").fillna(
        1, ["n_blocks", "n_partners"]
    )
    return (
        joined.fillna(0, ["first", "skipped"])
        .select(
            "*", F.posexplode(F.array_repeat(F.lit(0), "n_partners")).alias("nth", "_")
        )
        .withColumn("block", F.expr("first + pmod(digest.low, n_blocks)"))
        .withColumn("partner", F.expr("if(nth < first, nth, nth + skipped)"))
        .selectExpr(
            *(
                *cell_key,
                "least(block, partner) AS low",
                "greatest(block, partner) AS high",
                "block",
            ),
            *("node", "copies", "crowd", "vector", "leaves"),
        )
    )


def _iter_chunk_pairs(
    tile: pa.Table, chunk_size: int
) -> Iterator[tuple[_TileChunk, _TileChunk]]:
    """Yield pairs of same-leaf chunks from the tile's two blocks, skipping pairs within the same dense cluster."""
    leaves, rows = (
        pc.list_flatten(tile["leaves"]).to_numpy(),
        pc.list_parent_indices(tile["leaves"]).to_numpy(),
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    levels = node_depth(int(leaves[0])) - node_depth(cell)
    leaves, rows = np.stack([leaves, rows]).compress(leaves >> levels == cell, axis=1)
    keys = np.stack(
        [leaves, tile["block"].to_numpy()[rows], tile["crowd"].to_numpy()[rows]]
    )
    order = np.lexsort(keys[::-1])
    chunks = (
        _TileChunk(*keys[:, order[start]].tolist(), rows[indices])
        for start, size in zip(*find_runs(*keys[:, order]))
        for indices in np.array_split(
            order[start : start + size], math.ceil(size / chunk_size)
        )
    )
    for _, leaf_chunks in groupby(chunks, attrgetter("leaf")):
        for left, right in combinations_with_replacement(leaf_chunks, 2):
            if (left.block, right.block) == (low, high) and (
                left.crowd != right.crowd or left.crowd == _NO_CROWD
            ):
                yield left, right


def _share_earlier_leaf(
    left: pa.ListArray, right: pa.ListArray, leaf: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) pairs of leaf lists that share a leaf id less than `leaf`."""
    right_leaves, leaf_idx = np.unique(
        pc.list_flatten(right).to_numpy(), return_inverse=True
    )
    right_rows = pc.list_parent_indices(right).to_numpy()
    bitmaps = np.zeros((len(right_leaves), (len(right) + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bitmaps, (leaf_idx, right_rows >> 3), (128 >> (right_rows & 7)).astype(np.uint8)
    )

    left_leaves = pc.list_flatten(left).to_numpy()
    is_shared = (left_leaves < leaf) & np.isin(left_leaves, right_leaves)
    left_rows = pc.list_parent_indices(left).to_numpy()[is_shared]
    mask, (starts, _) = np.zeros((len(left), bitmaps.shape[1]), np.uint8), find_runs(
        left_rows
    )
    mask[left_rows[starts]] = np.bitwise_or.reduceat(
        bitmaps[np.searchsorted(right_leaves, left_leaves[is_shared])], starts
    )
    return np.unpackbits(mask, axis=1, count=len(right)).view(bool)


def _prefilter_candidates(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, ...]:
    """Return the rows on each side that may link to the other side, based on float32 cosine similarity.

    The threshold is lowered by more than the dot product's maximum rounding error, so there are no false negatives.
    """
    tolerance = (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    is_candidate = unit_vectors[left] @ unit_vectors[right].T >= min_cosine - tolerance
    if left is right:
        np.fill_diagonal(is_candidate, False)
    return left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]


def _find_links(
    tile: pa.Table, search: SearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield linked (left, right) row indices for each chunk pair in a tile, skipping pairs sharing an earlier leaf."""
    vectors = _unpack_vectors(tile["vector"], tile["width"][0].as_py())
    leaves = tile["leaves"].combine_chunks()
    unit_vectors = np.empty(vectors.shape, np.float32)
    for chunk in chunk_by_size(
        np.full(len(vectors), vectors.shape[1]), _VALUES_AT_ONCE
    ):
        unit_vectors[chunk] = np.divide(*_scale_with_norms(vectors[chunk]))

    for left_chunk, right_chunk in _iter_chunk_pairs(tile, 2 * search.leaf_size):
        left, right = _prefilter_candidates(
            unit_vectors, left_chunk.rows, right_chunk.rows, search.min_cosine
        )
        if len(left):
            (left_vecs, left_norms), (right_vecs, right_norms) = _scale_with_norms(
                vectors[left]
            ), _scale_with_norms(vectors[right])
            is_linked = (
                left_vecs @ right_vecs.T / np.outer(left_norms, right_norms)
                >= search.min_cosine
            )
            if left_chunk is right_chunk:
                is_linked &= left[:, None] < right
            left_idx, right_idx = np.nonzero(
                is_linked
                & ~_share_earlier_leaf(
                    leaves.take(left), leaves.take(right), left_chunk.leaf
                )
            )
            yield left[left_idx], right[right_idx]


def _compare_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Return the link count and tile-local component `root` of each vector with links found in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _find_links(tile.combine_chunks(), search):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        if (needs_merge := roots[left] != roots[right]).any():
            roots = connected_components(
                len(tile), roots[left[needs_merge]], roots[right[needs_merge]]
            )[roots]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _compute_partial_components(routed: DataFrame, search: SearchConfig) -> DataFrame:
    """Compute partial (node, n_links, root) results for every tile and dense cluster."""
    width, avg_cells = (
        routed.agg(F.mode("width"), F.avg(F.size("cells"))).fillna(1).first()
    )
    n_passes = math.ceil(avg_cells / _VISITS_PER_WAVE)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, search)

    def run_pass(pass_idx: int) -> DataFrame:
        tiles = _tiles(
            _explode_to_cells(routed, pass_idx, n_passes), 2 * search.per_cell(width)
        )
        pass_results = tiles.groupBy("cell", "width", "low", "high").applyInArrow(
            compare, _FINDINGS
        )
        return stored(pass_results, "findings")

    tile_results = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    members = routed.filter(F.col("crowd") != _NO_CROWD)
    # Safe to broadcast: there are at most `_CROWD_SEEDS` dense clusters.
    clusters = F.broadcast(
        members.groupBy("crowd").agg(
            F.sum("copies").alias("size"), F.min("node").alias("root")
        )
    )
    return tile_results.union(
        members.join(clusters, "crowd").selectExpr("node", "size - copies", "root")
    )


def _route_distinct_vectors(rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Deduplicate and pack the vectors, adding a `node` id, `width`, `copies` count and the `_route` fields."""
    deduplicated = (
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.count("*"), F.min("vec_id"))
    )
    nodes = deduplicated.toDF("vector", "copies", "least_id").withColumn(
        "node", F.monotonically_increasing_id()
    )
    distinct = stored(nodes.select("*", _digest("vector")), "vectors")
    n_vectors = distinct.count()
    routed = distinct.withColumn(
        "route", _route(*_fit_index(distinct, n_vectors, search), n_vectors, search)
    )
    return routed.select(
        "node",
        "digest",
        "copies",
        "least_id",
        F.size("vector").alias("width"),
        "route.*",
    )


def _find_duplicate_components(rows: DataFrame, search: SearchConfig) -> DataFrame:
    """Return (digest, n_links, component_id) for each distinct vector with at least one link."""
    routed = materialize_with_cleanup(
        partial(_route_distinct_vectors, rows, search), "routed"
    )
    partial_components = _compute_partial_components(routed, search)
    roots = find_component_roots(
        partial_components.selectExpr("node AS left", "root AS right")
    )
    nodes = (
        routed.join(
            partial_components.groupBy("node").agg(F.sum("n_links").alias("found")),
            "node",
            "left",
        )
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "coalesce(root, node) AS root",
            "coalesce(found, 0) + copies - 1 AS n_links",
        )
    )
    linked = stored(nodes.filter("n_links > 0"), "linked")
    component_ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return salted_left_join(linked, component_ids, "root", F.col("digest")).select(
        "digest", "n_links", "component_id"
    )


def group_duplicate_embeddings(
    vectors: DataFrame, search: SearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding).

    Candidate pairs are linked if their double-precision cosine similarity is at least `search.min_cosine`. The search
    may miss pairs but has no false positives. `component_id` is the minimum id in the connected component, and the row
    with that id is marked `kept`. Null, empty and zero vectors never link, nor do vectors with a null or non-finite
    component, or pairs of different dimensions. Duplicate rows link to each other. Rows with a null id are never kept,
    other columns are ignored, and empty input gives empty output. The result is deterministic.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        _valid_vector_or_null(F.col("embedding")).alias("vector"),
    )
    components = materialize_with_cleanup(
        partial(_find_duplicate_components, rows, search), "classes"
    )
    joined = salted_left_join(
        rows.select("vec_id", _digest("vector")), components, "digest", F.col("vec_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
