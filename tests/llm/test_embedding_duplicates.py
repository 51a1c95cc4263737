"""Test duplicate embedding groups against brute-force all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import in_order, table, collect_sorted_tuples
from tillwatch.llm import embedding_duplicates, queries
from tillwatch.llm.embedding_duplicates import SearchConfig, group_duplicate_embeddings
from tillwatch.llm.projection_forest import required_depth, fit_forest

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def create_embeddings_df(spark, vectors):
    return table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def brute_force_groups(vectors):
    normalized = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency, roots = normalized @ normalized.T >= 0.9, np.arange(len(vectors))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots
    return [
        (i, int(n) - 1, int(root), bool(i == root))
        for i, (n, root) in enumerate(zip(adjacency.sum(1), roots))
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.concatenate(
        [
            originals,
            3 * make_vectors_at_cosine(rng, originals, rng.uniform(0.88, 0.92, 2000)),
        ]
    )
    actual = np.array(
        sorted(
            collect_sorted_tuples(
                group_duplicate_embeddings(
                    create_embeddings_df(spark, vectors), SearchConfig(leaf_size=32)
                )
            )
        )
    )
    expected = np.array(brute_force_groups(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.97 * expected[:, 1].sum() > 1500
    assert (actual == expected)[actual[:, 1] == expected[:, 1]].all()


@pytest.mark.parametrize("width", [64, 3072])
@pytest.mark.parametrize("partners_block", [0, 1])
def test_compare_tile_distinguishes_cosines_beyond_float32_precision(
    width, partners_block
):
    rng = np.random.default_rng(4)
    above_threshold = np.arange(200) % 2 == 0
    originals = normalize_rows(rng.standard_normal((200, width)))
    vectors = np.concatenate(
        [
            originals,
            make_vectors_at_cosine(
                rng, originals, 0.9 + np.where(above_threshold, 1e-12, -1e-12)
            ),
        ]
    )
    constants = {
        "cell": 7,
        "leaves": [7],
        "width": width,
        "low": 0,
        "high": partners_block,
        "copies": 1,
        "crowd": -1,
    }
    tile = {name: [value] * 400 for name, value in constants.items()} | {
        "node": np.arange(400),
        "block": np.repeat([0, partners_block], 200),
        "vector": embedding_duplicates._pack_vectors(pa.array(list(vectors))),
    }
    actual = embedding_duplicates._compare_tile(
        pa.table(tile), SearchConfig()
    ).to_pydict()
    linked_nodes = np.flatnonzero(np.tile(above_threshold, 2)).tolist()
    assert actual == {
        "node": linked_nodes,
        "n_links": [1] * 200,
        "root": [node % 200 for node in linked_nodes],
    }


@pytest.mark.parametrize("offset", [0, 1])
def test_deep_forest_preserves_recall_and_bounds_leaf_size(offset):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((20_000, 64)) + offset)
    forest = fit_forest(
        vectors[:4000],
        required_depth(len(vectors), 64),
        cosine=0.9,
        recall=0.95,
        seed=3,
    )
    _, leaf_sizes = np.unique(forest.leaves(vectors)[1], return_counts=True)
    query_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(v)))
        for v in (vectors[-2000:], make_vectors_at_cosine(rng, vectors[-2000:], 0.9))
    )
    assert len({row for row, _ in query_leaves & neighbor_leaves}) >= 0.92 * 2000
    assert leaf_sizes.mean() <= 64 and leaf_sizes.max() < 10 * 64


def test_forest_reduces_depth_to_preserve_recall_at_low_cosine():
    rng = np.random.default_rng(6)
    vectors = normalize_rows(rng.standard_normal((300, 64)))
    forest = fit_forest(
        vectors[:100], depth=10, cosine=0.2, recall=0.95, seed=3, spill=0.05
    )
    query_leaves, neighbor_leaves = (
        set(zip(*forest.leaves(v)))
        for v in (vectors[100:], make_vectors_at_cosine(rng, vectors[100:], 0.2))
    )
    assert (
        0 < forest.depth < 10
        and len({row for row, _ in query_leaves & neighbor_leaves}) >= 0.9 * 200
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of every tile in the searches that a test runs."""
    build_tiles = embedding_duplicates._tiles
    sizes = []

    def record_tile_sizes(*args):
        tiles_df = build_tiles(*args)
        sizes.extend(
            row["count"]
            for row in tiles_df.groupBy("cell", "low", "high").count().collect()
        )
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "_tiles", record_tile_sizes)
    return sizes


@pytest.mark.parametrize(
    "cell_size, max_tile, max_visits", [(16, 120, 60), (1000, 1000, 20)]
)
def test_large_groups_are_counted_exactly_in_bounded_tiles(
    spark, tile_sizes, cell_size, max_tile, max_visits
):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((300, 32)))

    def make_neighbors(index, count, cosines):
        return make_vectors_at_cosine(
            rng, np.tile(originals[index], (count, 1)), cosines
        )

    vectors = np.concatenate(
        [
            originals,
            make_neighbors(0, 400, 1.0),
            make_neighbors(1, 600, 0.995),
            make_neighbors(1, 10, 0.97),
        ]
    )
    groups_df = group_duplicate_embeddings(
        create_embeddings_df(spark, vectors),
        SearchConfig(leaf_size=16, cell_size=cell_size, recall=1.0),
    )
    assert collect_sorted_tuples(groups_df) == in_order(brute_force_groups(vectors))
    assert max(tile_sizes) < max_tile and sum(tile_sizes) < max_visits * len(vectors)


def test_larger_cells_reduce_shuffle_without_changing_results(spark, tile_sizes):
    rng = np.random.default_rng(5)
    originals = normalize_rows(rng.standard_normal((1000, 32)))
    embeddings_df = create_embeddings_df(
        spark,
        np.concatenate(
            [
                originals,
                *(make_vectors_at_cosine(rng, originals, 0.94) for _ in range(2)),
            ]
        ),
    )
    by_leaf = collect_sorted_tuples(
        group_duplicate_embeddings(
            embeddings_df, SearchConfig(leaf_size=32, cell_size=32, recall=0.5)
        )
    )
    n_leaf_tiles = len(tile_sizes)
    by_cell = collect_sorted_tuples(
        group_duplicate_embeddings(
            embeddings_df, SearchConfig(leaf_size=32, cell_size=1024, recall=0.5)
        )
    )
    assert by_cell == by_leaf and {n_links for _, n_links, _, _ in by_cell} == {0, 1, 2}
    assert sum(tile_sizes[n_leaf_tiles:]) < 0.6 * sum(tile_sizes[:n_leaf_tiles])


@pytest.mark.parametrize("cell_size", [40, 400])
def test_loosely_clustered_group_is_tiled(spark, cell_size):
    angles = np.random.default_rng(3).uniform(0, 2, 300)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    config = SearchConfig(
        leaf_size=40, cell_size=cell_size, max_sample_rows=6, spill=0.5, recall=1.0
    )
    assert collect_sorted_tuples(
        group_duplicate_embeddings(create_embeddings_df(spark, vectors), config)
    ) == in_order(brute_force_groups(vectors))


def test_query_matches_brute_force_on_sample_embeddings(spark, sample_data):
    sample = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    ids = sample["vec_id"].to_pylist()
    expected = brute_force_groups(np.array(sample["embedding"].to_pylist()))
    groups_df = queries.embedding_groups(spark, str(sample_data / "sf0.1"))
    assert collect_sorted_tuples(groups_df) == in_order(
        (ids[i], n_links, ids[root], is_root) for i, n_links, root, is_root in expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ] * 2
    x_axis = [1e300, 0.0, 0.0, 0.0]
    at_threshold = [9.0, 3.0, 3.0, 1.0]
    rows = [
        (5, x_axis),
        (5, x_axis),
        (None, x_axis),
        (3, at_threshold),
        (7, [1.0, 0.0]),
        (8, [1e-300, 0.0]),
        (9, [0.0, 1.0]),
    ]
    expected = [(5, 3, 3, False)] * 2 + [(None, 3, 3, False), (3, 3, 3, True)]
    expected += [
        (7, 1, 7, True),
        (8, 1, 7, False),
        (9, 0, 9, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(20, 32)),
    ]
    df = table(
        spark,
        [*rows, *enumerate(invalid_vectors, 20)],
        "vec_id long, embedding array<double>",
    )
    assert collect_sorted_tuples(
        group_duplicate_embeddings(df.withColumn("vector", F.lit(1)))
    ) == in_order(expected)


def test_handles_empty_input(spark):
    assert group_duplicate_embeddings(table(spark, [], EMBEDDING_SCHEMA)).count() == 0
