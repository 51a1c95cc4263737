"""Tests for ranking metrics and rules, covering edge cases and agreement with reference implementations."""

import math

import numpy as np
import pytest

from tests.support import (
    START_TS,
    assert_matches_sql,
    assert_same_rows,
    make_edge_case_payments,
    create_df,
    make_payment,
    collect_records,
    write_rows,
)
from tillwatch.evaluation import approximate, curves, metrics, ranking, rules
from tillwatch.plans import rules_sql
from tillwatch.schema import SCORE_LOG_SCHEMA
from tillwatch.sources.logs import filter_labelled_scores


def score_log(spark, **scores_by_model):
    """Build a labelled score log from each model's (label, score) pairs, duplicating every fourth input row."""
    rows = [
        {"event_id": i, "model_name": name, "is_fraud": label, "score": score}
        for name, labelled_scores in scores_by_model.items()
        for i, (label, score) in enumerate(labelled_scores)
    ]
    return filter_labelled_scores(create_df(spark, rows + rows[::4], SCORE_LOG_SCHEMA))


def test_metrics_match_numpy_reference(spark, tiny_slices):
    rng = np.random.default_rng(0)
    labels = (rng.random(600) < 0.1).astype(int)
    scores = np.clip(np.round(rng.normal(0.3 + 0.4 * labels, 0.25) * 32) / 32, 0, 1)
    fraud_scores = scores[labels == 1]
    legit_scores = scores[labels == 0]
    top_indices = np.lexsort((np.arange(600), -scores))[:30]
    expected = {
        "pr_auc": np.mean([labels[scores >= score].mean() for score in fraud_scores]),
        "roc_auc": np.mean(
            (fraud_scores[:, None] > legit_scores)
            + (fraud_scores[:, None] == legit_scores) / 2
        ),
        "baseline_pr_auc": labels.mean(),
        "alert_k": 30,
        "fraud_caught": labels[top_indices].sum(),
        "alert_threshold": scores[top_indices].min(),
    }
    scores_df = score_log(spark, model=zip(labels.tolist(), scores.tolist()))
    assert_same_rows(
        metrics.evaluate(ranking.rank_by_score(scores_df), budget=0.05), [expected]
    )
    quality_df = metrics.ranking_quality(ranking.score_distribution(scores_df))
    assert_same_rows(
        quality_df, [{name: expected[name] for name in ("pr_auc", "roc_auc")}]
    )


def test_degenerate_rankings(spark):
    scores_df = score_log(
        spark,
        constant=[(0, 0.5), (1, 0.5), (0, 0.5), (0, 0.5)],
        honest=[
            (0, 0.25),
            (0, 0.75),
            (None, 0.5),
            (-1, 0.5),
            (1, math.nan),
            (1, 100.0),
            (1, None),
        ],
        Honest=[(1, 0.25)],
    )
    columns = (
        "model_name",
        "n_rows",
        "pr_auc",
        "roc_auc",
        "lift_over_baseline",
        "alert_recall",
    )
    expected = [
        ("constant", 4, 0.25, 0.5, 1.0, 0.0),
        ("honest", 2, 0.0, None, math.inf, 0.0),
        ("Honest", 1, 1.0, None, 1.0, 1.0),
    ]
    assert_same_rows(
        metrics.evaluate(ranking.rank_by_score(scores_df)),
        [dict(zip(columns, row)) for row in expected],
    )
    assert_same_rows(
        metrics.evaluate_quality_gate(ranking.rank_by_score(scores_df)),
        [{"roc_auc_ok": False, "passed": False}] * 3,
    )


def test_alert_budget_rounds_down_without_floating_point_error(spark):
    scores_df = score_log(spark, model=[(0, 0.5)] * 100)
    assert [
        row["event_id"]
        for row in collect_records(
            ranking.alerts(ranking.rank_by_score(scores_df), budget=0.29)
        )
    ] == list(range(29))


def test_calibration_falls_back_to_equal_width_bins(spark):
    scores_df = score_log(
        spark, constant=[(0, 0.5)] * 5, lopsided=[(0, 0.0)] * 40 + [(0, 0.5), (1, 1.0)]
    )
    expected = [
        ("constant", 0, 5),
        ("lopsided", 0, 40),
        ("lopsided", 4, 1),
        ("lopsided", 9, 1),
    ]
    bins_df = curves.calibration(ranking.score_distribution(scores_df))
    assert_same_rows(
        bins_df,
        [dict(zip(("model_name", "bin_no", "n_rows"), row)) for row in expected],
    )


@pytest.fixture(scope="module")
def crowded_scores(spark):
    """Return model scores that are spread out, tied, or clustered near 0, 0.5 or 1, with enough frauds for binning."""
    df = spark.range(120_000).selectExpr(
        "id AS event_id", "int(rand(1) < 0.2) AS is_fraud", "rand(1000) AS noise"
    )
    return df.selectExpr("*", "0.8 * noise + 0.2 * is_fraud AS merit").selectExpr(
        "event_id",
        "is_fraud",
        """stack(5, 'spread', float(merit), 'tied', float(round(merit, 1)), 'low', float(pow(merit, 40)),
                    'middle', float(0.5 + merit / 1e4), 'high', float(1 - (1 - merit) / 1e5)) AS (model_name, score)""",
    )


def test_approximate_metrics_stay_within_error_bounds(crowded_scores):
    quality_df = metrics.ranking_quality(
        ranking.score_distribution(crowded_scores, has_copies=False)
    )
    exact_by_model = {row["model_name"]: row for row in collect_records(quality_df)}
    estimates = collect_records(approximate.approx_ranking_quality(crowded_scores))
    assert len(estimates) == len(exact_by_model) == 5
    for estimate in estimates:
        expected = exact_by_model[estimate["model_name"]]
        assert (estimate["n_rows"], estimate["n_fraud"]) == (
            expected["n_rows"],
            expected["fraud_total"],
        )
        assert estimate["pr_auc"] == pytest.approx(expected["pr_auc"], abs=0.01)
        assert estimate["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.002)


def test_approximate_calibration_bins_have_nearly_equal_counts(crowded_scores):
    bins = collect_records(
        approximate.approx_calibration(
            crowded_scores.filter("model_name = 'spread'")
        ).orderBy("bin_no")
    )
    assert [row["bin_no"] for row in bins] == list(range(10))
    assert np.cumsum([row["n_rows"] for row in bins]) / 120_000 == pytest.approx(
        np.arange(1, 11) / 10, abs=0.005
    )
    assert all(
        lower_bin["max_score"] < upper_bin["min_score"]
        for lower_bin, upper_bin in zip(bins, bins[1:])
    )
    assert {row["model_rows"] for row in bins} == {120_000}


def test_episode_ends_after_inactivity_gap_and_sums_loss_before_first_flag(spark):
    rows = [
        make_payment(1, START_TS, amount=100.0),
        *[
            make_payment(2 + i, START_TS + 1000 + i, amount=2.0, is_fraud=1)
            for i in range(5)
        ],
        make_payment(7, START_TS + 1304, amount=50.0, is_fraud=1),
        make_payment(8, START_TS + 1605, amount=60.0, is_fraud=1),
    ]
    expected = [
        {
            "first_event_id": 2,
            "n_events": 6,
            "amount_sum": 60.0,
            "first_flagged_no": 4,
            "amount_before_flag": 6.0,
        },
        {
            "first_event_id": 8,
            "n_events": 1,
            "amount_sum": 60.0,
            "first_flagged_no": None,
            "amount_before_flag": 60.0,
        },
    ]
    assert_same_rows(rules.fraud_episodes(create_df(spark, rows)), expected)


def test_episodes_match_sql_when_user_spans_partitions(spark, tiny_slices, tmp_path):
    rows = make_edge_case_payments(900, seed=1)
    write_rows(tmp_path / "card_txns.parquet", rows)
    assert_matches_sql(
        rules.fraud_episodes(create_df(spark, rows)), rules_sql.FRAUD_EPISODES, tmp_path
    )
