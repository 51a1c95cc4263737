"""Tests for source targets, hypergeometric quota splitting and the materialized mixture."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_edge_case_documents,
    prose,
    table,
    collect_sorted_tuples,
    uses_python,
)
from tillwatch.llm.hypergeometric import (
    CATEGORIES_PER_TREE,
    multivariate_hypergeometric,
    split_quotas,
)
from tillwatch.llm.mixing import (
    MAX_BROADCAST_SOURCES,
    WORD_PATTERN,
    cycling_weights,
    materialize_mixture,
    plan_mixture,
    count_sampled_words,
)

DOC_SCHEMA = "doc_id long, text string, source string"


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_trials = (5, 0, 3, 2), 6000
    draw_col = multivariate_hypergeometric(
        *map(F.expr, ["array(5L, 0L, 3L, 2L)", "10L", "4L", "id"])
    )
    frequencies = Counter(
        tuple(row[0]) for row in spark.range(n_trials).select(draw_col).collect()
    )
    assert len(frequencies) == 11
    for outcome, observed in frequencies.items():
        expected = (
            n_trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert sum(outcome) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_split_quotas_produces_balanced_shards_with_disjoint_ranges(spark):
    quotas = [3_000_000_000, 0, 7, 1001]
    allocations = split_quotas(
        table(spark, list(enumerate(quotas)), "kind int, quota long"), depth=5, seed=1
    ).collect()
    sizes, offsets = Counter(), [0] * len(quotas)
    for shard, category, start, count in sorted(allocations):
        assert start == offsets[category]
        offsets[category] += count
        sizes[shard] += count
    assert (
        offsets == quotas
        and len(sizes) == 32
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_multiple_trees_fill_all_quotas_without_shard_skew(spark):
    n_trees = 200
    quotas = [
        int(category % 20 == 0) for category in range(n_trees * CATEGORIES_PER_TREE)
    ]
    allocations = split_quotas(
        table(spark, list(enumerate(quotas)), "kind int, quota long"), depth=3, seed=1
    ).collect()
    assert sorted(row[1:] for row in allocations) == [
        (category, 0, 1) for category, quota in enumerate(quotas) if quota
    ]
    sizes = Counter(row.shard for row in allocations)
    expected = sum(quotas) / 8
    assert len(sizes) == 8 and all(
        abs(size - expected) < 4 * math.sqrt(expected) for size in sizes.values()
    )


def compute_redistributed_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes) - 3 * sum(sizes[rank] for rank in capped)
        scale = remaining / sum(
            weight for rank, weight in enumerate(weights) if rank not in capped
        )
        targets = [
            3 * sizes[rank] if rank in capped else weight * scale
            for rank, weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                rank for rank, target in enumerate(targets) if target > 3 * sizes[rank]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_targets_are_met_when_sources_exceed_broadcast_limit(spark, many_partitions):
    names = [*sorted(f"site{i}" for i in range(MAX_BROADCAST_SOURCES + 50)), None]
    sizes = [rank % 7 * (rank % 5) for rank in range(len(names))]
    rows = [
        (rank, "word " * size, name)
        for rank, (name, size) in enumerate(zip(names, sizes))
    ]
    word_counts = sorted(
        count_sampled_words(
            plan_mixture(
                table(spark, rows[::-1], DOC_SCHEMA), cycling_weights([1, 2, 3])
            )
        ).collect()
    )
    targets = compute_redistributed_targets(
        sizes, [1 + rank % 3 for rank in range(len(names))]
    )
    assert [row.target for row in word_counts] == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 0.5 for row in word_counts)


@pytest.mark.parametrize(
    ("weights", "share", "taken"),
    [([1, 0], 1, [30, 0]), ([0], 1, [0, 0]), ([1], 9, [30, 270])],
)
def test_mixture_is_limited_to_source_capacity(spark, weights, share, taken):
    docs = table(spark, [(1, prose(1, 10), "a"), (2, prose(2, 90), "b")], DOC_SCHEMA)
    word_counts = count_sampled_words(
        plan_mixture(docs, cycling_weights(weights), share)
    )
    assert [row.taken for row in sorted(word_counts.collect())] == taken


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark):
    sizes = {"B": 700, "a": 10, "é": 100, None: 190}
    rows = [
        (doc_id, prose(doc_id, size), source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    word_counts = count_sampled_words(
        plan_mixture(table(spark, rows, DOC_SCHEMA), cycling_weights([1, 2, 3]))
    )
    assert not uses_python(word_counts)
    assert {row.source: (row.target, row.taken) for row in word_counts.collect()} == {
        "B": (335, 335),
        "a": (30, 30),
        "é": (300, 300),
        None: (335, 335),
    }


def test_mixture_meets_targets_and_preserves_document_text(spark):
    rows = [
        (doc_id, f"\n{prose(doc_id, doc_id % 23)}\t", "hhhhhabc"[doc_id % 8])
        for doc_id in range(120)
    ]
    rows += [
        (*row, None) for row in make_edge_case_documents(200, 400) if row[0] != 251
    ] + [(300, None, "wordless")]
    docs = table(spark, rows, DOC_SCHEMA)
    options = {
        "weight_of": cycling_weights([1, 2, 3]),
        "block_words": 16,
        "shard_blocks": 20,
    }
    mixture = plan_mixture(docs, **options)
    word_counts = count_sampled_words(mixture).collect()
    mixed_df = materialize_mixture(docs, mixture)
    assert len(word_counts) == len(set(rows)) and not uses_python(mixed_df)

    texts = {doc_id: text for doc_id, text, _ in rows if text}
    word_usage = defaultdict(Counter)
    positions = defaultdict(list)
    chunks = mixed_df.collect()
    for chunk in chunks:
        words = re.findall(WORD_PATTERN, texts[chunk.doc_id])
        assert (
            re.findall(WORD_PATTERN, chunk.text)
            == words[chunk.first_word : chunk.first_word + chunk.n_words]
        )
        assert chunk.n_words < len(words) or chunk.text == texts[chunk.doc_id]
        word_usage[chunk.doc_id].update(
            (chunk.epoch, chunk.first_word + i) for i in range(chunk.n_words)
        )
        positions[chunk.shard].append(chunk.position)
    assert len(positions) == 8 and all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )
    assert all(set(doc_usage.values()) == {1} for doc_usage in word_usage.values())
    assert all(
        row.taken == len(word_usage[row.doc_id]) <= 3 * row.size
        for row in word_counts
        if row.size
    )

    targets = {row.source: row.target for row in word_counts}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in word_counts))
    assert all(
        abs(sum(r.taken for r in word_counts if r.source == source) - targets[source])
        <= 0.5
        for source in targets
    )

    reordered = table(spark, rows[::-1], DOC_SCHEMA)
    assert collect_sorted_tuples(
        materialize_mixture(reordered, plan_mixture(reordered, **options))
    ) == sorted(map(tuple, chunks), key=repr)


def test_empty_table(spark):
    docs = table(spark, [], DOC_SCHEMA)
    mixture = plan_mixture(docs, cycling_weights([1]))
    assert (
        count_sampled_words(mixture).count()
        == materialize_mixture(docs, mixture).count()
        == 0
    )
