"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from tillwatch.plans import evaluation, features, operations


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(query) -> str:
        query(spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\s*$", plan, re.MULTILINE))


def test_all_features_uses_single_scan_with_one_shuffle_and_sort_per_entity_type(
    plan_of,
):
    plan = plan_of(features.all_features)
    assert [
        count_operators(operator, plan)
        for operator in ("Scan parquet", "Exchange", "Sort")
    ] == [1, 2, 2]


def test_ranking_deduplicates_and_sorts_with_one_shuffle(plan_of):
    assert count_operators("Exchange", plan_of(evaluation.gain_curve)) == 1


def test_lag_features_run_in_jvm(plan_of):
    plan = plan_of(features.travel)
    assert count_operators("Exchange", plan) == 1 and "Arrow" not in plan
    assert "GreaterThan(amount,-1.0)" in plan and "is_fraud" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.all_features,
        operations.serving_probes,
        operations.chunk_progress,
        evaluation.gain_curve,
        evaluation.pr_curve,
    ],
)
def test_split_keys_avoid_single_partition_and_cross_join(plan_of, tiny_slices, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan_of(query)
    )


def test_slice_tails_are_limited_before_shuffle(plan_of, tiny_slices):
    assert re.search(r"dense_rank.*128, Partial", plan_of(features.merchant_activity))


def test_split_keys_add_one_filtered_scan_per_entity_type(plan_of, tiny_slices):
    plan = plan_of(features.all_features)
    assert count_operators("Scan parquet", plan) == 3
    for key in ("user_id", "merchant_id"):
        assert re.search(rf"PushedFilters: .*(In|EqualTo)\({key}", plan)
