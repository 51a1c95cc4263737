"""Tests for model training, persistence and analysis, evaluated on held-out data."""

import math
import subprocess
import sys

import pytest

from tests.support import collect_records
from tillwatch.evaluation.metrics import evaluate_quality_gate, ranking_quality
from tillwatch.evaluation.ranking import rank_by_score, score_distribution
from tillwatch.jobs import training
from tillwatch.jobs.promotion import retrain_and_promote
from tillwatch.model import split
from tillwatch.operators.chance import with_permuted_columns
from tillwatch.plans.prerequisites import prepare_offline_table
from tillwatch.plans.training import promotion


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def table(spark, data_dir, tmp_path_factory) -> str:
    return prepare_offline_table(spark, data_dir, str(tmp_path_factory.mktemp("table")))


@pytest.fixture(scope="module")
def large_table(spark, sample_data, tmp_path_factory) -> str:
    return prepare_offline_table(
        spark, str(sample_data / "sf0.1"), str(tmp_path_factory.mktemp("large"))
    )


def test_default_model_passes_quality_gate_and_outperforms_rules(
    spark, sample_data, large_table, tmp_path
):
    trained = training.train_model(spark, large_table, str(tmp_path))
    (gate_results,) = collect_records(
        evaluate_quality_gate(rank_by_score(trained.test_scores(), keys=[]), keys=[])
    )
    assert all(gate_results.values()), gate_results
    (comparison,) = collect_records(
        training.compare_with_rules(
            trained, f"{sample_data}/sf0.1/card_txns.parquet", str(tmp_path)
        )
    )
    assert comparison["model_pr_auc"] > comparison["rule_pr_auc"]


def test_promotion_models_stop_early_after_twenty_rounds_without_improvement(
    spark, sample_data
):
    models = collect_records(promotion(spark, str(sample_data / "sf0.001")))
    assert sorted(model["is_served"] for model in models) == [False, True]
    assert all(
        model["n_trees"] == min(300, model["last_improving_round"] + 20)
        for model in models
    )
