"""Tests for the core operators against plain Python and NumPy reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_records
from tillwatch.operators import chance, joins
from tillwatch.operators.frames import (
    ANSWERED,
    OPENS_GROUP,
    REMEMBERED,
    WindowFrame,
    reduce_frames,
)
from tillwatch.operators.quantiles import distribution, exact_quantiles, quantiles
from tillwatch.operators.reuse import count_preceding_greater, with_reuse_distance
from tillwatch.operators.running import overlaps, with_running_aggregates
from tillwatch.operators.slicing import SLICE_COLUMN, SLICES_PER_PARTITION, plan_slices
from tillwatch.schema import DOUBLE, LONG, STRING, layout

KEYED_SCHEMA = layout(key=STRING, event_id=LONG, value=DOUBLE)


def make_skewed_rows(count: int) -> list[dict]:
    """Generate rows with a hot key, a null key, a single-row key and many tied values."""
    rng = random.Random(0)
    keys = ["single"] + rng.choices(["hot", None, "cold"], [70, 25, 5], k=count - 1)
    return [
        {
            "key": key,
            "event_id": 3 * i - 100,
            "value": rng.choice([0.5, -2.0, rng.random()]),
        }
        for i, key in enumerate(keys)
    ]


def test_only_hot_key_is_split_across_slices(spark):
    df = spark.range(9_000_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    slice_plan = plan_slices(df, ["key"], ["id"])
    sizes = collect_records(slice_plan.assign(df).groupBy("key", SLICE_COLUMN).count())

    assert max(size["count"] for size in sizes) < 9_000_000 / 40
    assert [
        key
        for key, n_slices in Counter(size["key"] for size in sizes).items()
        if n_slices > 1
    ] == [-1]
    assert len(slice_plan.cuts) <= SLICES_PER_PARTITION * 8
    assert not slice_plan.crowded


def test_plan_slices_detects_skew_from_duplicate_rows(spark):
    assert plan_slices(
        spark.range(600_000).selectExpr("if(id % 3 = 0, 7, id) AS id"), [], ["id"]
    ).crowded


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices(spark, tiny_slices, keys):
    rows = make_skewed_rows(500)
    slice_plan = plan_slices(create_df(spark, rows, KEYED_SCHEMA), keys, ["event_id"])
    sliced_df = slice_plan.assign(create_df(spark, rows, KEYED_SCHEMA))
    value_col = F.col("value")
    result_df = with_running_aggregates(
        sliced_df,
        slice_plan,
        sums={"sum": value_col},
        totals={"n": F.lit(1)},
        earlier_maxima={"top": value_col},
    )
    expected = []
    for group in {tuple(row[key] for key in keys) for row in rows}:
        group_rows = [row for row in rows if tuple(row[key] for key in keys) == group]
        values = [row["value"] for row in group_rows]
        for row, running_sum, preceding_max in zip(
            group_rows, accumulate(values), [None, *accumulate(values, max)]
        ):
            expected.append(
                {
                    "event_id": row["event_id"],
                    "sum": running_sum,
                    "n": len(group_rows),
                    "top": preceding_max,
                }
            )
    assert len(slice_plan.cuts) > 10
    assert_same_rows(result_df, expected)


def test_quantiles_match_numpy(spark, tiny_slices):
    rows = make_skewed_rows(400)
    expected = []
    for key in {row["key"] for row in rows}:
        values = np.array([row["value"] for row in rows if row["key"] == key])
        for step in range(17):
            quantile = float(np.quantile(values, step / 16))
            expected.append(
                {
                    "key": key,
                    "step": step,
                    "quantile": quantile,
                    "n_at_or_below": sum(values <= quantile),
                }
            )
    values = distribution(
        create_df(spark, rows + rows[:50], KEYED_SCHEMA), "value", ["key"]
    )
    assert_same_rows(quantiles(values, "value", 16, ["key"]), expected)
    subset_df = exact_quantiles(
        create_df(spark, rows, KEYED_SCHEMA), "value", 16, ["key"], [0, 7, 13]
    )
    assert_same_rows(subset_df, [row for row in expected if row["step"] in (0, 7, 13)])


def test_quantile_interpolates_across_slice_boundary(spark, tiny_slices):
    df = spark.range(320).selectExpr("double(id * id) AS value")
    upper_index = math.isqrt(int(plan_slices(df, [], ["value"]).cuts[5][1]))
    expected = {
        "quantile": ((upper_index - 1) ** 2 + upper_index**2) / 2,
        "n_at_or_below": upper_index,
    }
    assert_same_rows(
        exact_quantiles(df, "value", parts=2 * 319, steps=[2 * upper_index - 1]),
        [expected],
    )


@pytest.mark.parametrize("slice_rows", [16, 160])
def test_pruned_rows_count_toward_aggregates_regardless_of_slice_boundaries(
    spark, slice_rows
):
    df, one = spark.range(320), F.lit(1)
    slice_plan = replace(
        plan_slices(df, [], ["id"]),
        cuts=tuple((0, start) for start in range(16, 320, slice_rows)),
    )
    row_filter = overlaps(F.lit(40), F.col("n_rows") / 5)
    result_df = with_running_aggregates(
        slice_plan.assign(df),
        slice_plan,
        sums={"position": one},
        totals={"n": one},
        needed=row_filter,
    )
    assert_same_rows(
        result_df, [{"id": i, "position": i + 1, "n": 320} for i in range(39, 64)]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-5, 5) | st.integers(-(2**62), 2**62), min_size=1, max_size=70)
)
def test_count_preceding_greater_matches_brute_force(values):
    expected = [
        sum(preceding > value for preceding in values[:i])
        for i, value in enumerate(values)
    ]
    assert count_preceding_greater(np.array(values)).tolist() == expected


def test_reuse_distance_over_many_blocks(spark, tiny_slices):
    rng = random.Random(1)
    ids = [rng.choice([0, rng.randrange(10), rng.randrange(400)]) for _ in range(3000)]
    last_seen, accesses = {}, []
    for position, (entity, distance) in enumerate(
        zip(ids, brute_force.compute_reuse_distances(ids)), start=1
    ):
        if entity in last_seen:
            accesses.append(
                {
                    "position": position,
                    "last_position": last_seen[entity],
                    "reuse_distance": distance,
                }
            )
        last_seen[entity] = position
    accesses_df = create_df(spark, accesses, layout(position=LONG, last_position=LONG))
    assert_same_rows(with_reuse_distance(accesses_df, [], len(ids)), accesses)


TIMELINE_ROWS = st.fixed_dictionaries(
    {
        "ts": st.integers(0, 6).map(float),
        "amount": st.sampled_from([0.1, 0.7, 1e16, -0.5]),
        OPENS_GROUP: st.integers(0, 9).map(lambda x: x == 0),
        REMEMBERED: st.booleans(),
        ANSWERED: st.booleans(),
    }
)


@settings(deadline=None)
@given(
    st.lists(TIMELINE_ROWS, min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(1, 9),
)
def test_frames_do_not_depend_on_batch_boundaries(rows, depth, batch_size):
    frames = {
        "count": WindowFrame("count", max_age=2),
        "sum": WindowFrame("sum", "amount"),
        "distinct": WindowFrame("distinct", "amount"),
        "min": WindowFrame("min", min_age=-math.inf),
    }
    history, expected = [], []
    for row in rows:
        history = [] if row[OPENS_GROUP] else history[-depth:]
        amounts = [entry["amount"] for entry in history if entry["ts"] <= row["ts"]]
        if row[ANSWERED]:
            aggregates = {
                "count": sum(0 <= row["ts"] - entry["ts"] <= 2 for entry in history),
                "sum": list(accumulate(amounts, initial=0.0))[-1],
                "distinct": len(set(amounts)),
                "min": min((entry["ts"] for entry in history), default=math.inf),
            }
            expected.append(row | aggregates)
        history += [row] * row[REMEMBERED]
    batches = reduce_frames(
        pa.Table.from_pylist(rows).to_batches(batch_size), depth, frames
    )
    assert [row for batch in batches for row in batch.to_pylist()] == expected


def test_column_permutation_is_random_and_independent_of_row_order(spark):
    n = 5000
    df = spark.range(n).toDF("event_id")

    def collect_permutations(source_df):
        permuted_df = chance.with_permuted_columns(
            source_df, ["event_id"], n, repeats=2
        ).orderBy("repeat_no", "event_id")
        return np.array(
            [row["donor"]["event_id"] for row in collect_records(permuted_df)]
        ).reshape(2, n)

    first, second = collect_permutations(df)
    assert sorted(first) == sorted(second) == list(range(n))
    assert np.abs(
        np.corrcoef([np.arange(n), first, second])[np.triu_indices(3, 1)]
    ).max() < 5 / math.sqrt(n)
    assert (collect_permutations(df.repartition(5))[0] == first).all()


def test_stratified_sample_size_is_exact_per_stratum(spark, tiny_slices):
    df = spark.range(1001).selectExpr("id AS event_id", "int(id < 31) AS label")
    sample_df = df.filter(
        chance.stratified_sample_condition(df, "label", Fraction(1, 10))
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 97, 1: 4}


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_join_results_match_above_and_below_broadcast_limit(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    events_df = spark.range(100).selectExpr("id AS event_id", "id % 3 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "10 * id AS fact")

    joined_df = joins.skew_safe_left_join(
        events_df, lookup_df, ["key"], spread_by="event_id"
    )
    assert_same_rows(
        joined_df, [{"event_id": i, "fact": 10 * (i % 3)} for i in range(100)]
    )
    new_events_df = joins.filter_new_events(
        events_df, spark.range(-10, 500, 2).toDF("event_id")
    )
    assert_same_rows(new_events_df, [{"event_id": i} for i in range(1, 100, 2)])
