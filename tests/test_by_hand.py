"""Boundary tests for named queries, using small inputs and hand-computed expected values."""

import math
from datetime import date

import pytest

from tests.support import START_TS, assert_same_rows, make_payment, write_rows
from tillwatch.plans import evaluation, features, operations, rules, training
from tillwatch.schema import INGEST_RUN_SCHEMA, SCORE_LOG_SCHEMA

DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes transactions to a data directory and runs a query on it."""

    def run_query(query, rows):
        write_rows(tmp_path / "card_txns.parquet", rows)
        return query(spark, str(tmp_path))

    return run_query


def assert_rows(actual, columns: str, *expected: tuple) -> None:
    assert_same_rows(
        actual, [dict(zip(columns.split(), row, strict=True)) for row in expected]
    )


def test_history_depth_is_capped_and_lookback_can_be_negative(run):
    rows = [make_payment(i, START_TS + i) for i in range(130)] + [
        make_payment(130, START_TS)
    ]
    assert_rows(
        run(features.history_depth, rows).filter("event_id IN (0, 64, 65, 129, 130)"),
        "event_id user_history_len merchant_history_len user_reach_sec merchant_reach_sec",
        (0, 0, 0, None, None),
        (64, 64, 64, 64, 64),
        (65, 64, 65, 64, 65),
        (129, 64, 128, 64, 128),
        (130, 64, 128, -66, -2),
    )


def test_late_arrival_requires_strictly_earlier_timestamp_for_same_user(run):
    rows = [
        make_payment(1, START_TS, amount=4.0),
        make_payment(2, START_TS + 100, amount=50.0),
        make_payment(3, START_TS + 100),
        make_payment(4, START_TS + 60, amount=90.0),
        make_payment(5, START_TS + 30),
        make_payment(6, START_TS, user_id=2),
    ]
    assert_rows(
        run(features.late_arrivals, rows),
        "event_id late_by_sec n_skipped n_usable user_txn_count_24h user_amount_mean_hist count_24h_in_time_order",
        (4, 40, 2, 1, 1, 4, 2),
        (5, 70, 3, 1, 1, 4, 1),
    )


def test_uncapped_counts_exceed_history_limits_and_include_window_boundary(run):
    rows = [make_payment(i, START_TS) for i in range(130)] + [
        make_payment(-2, START_TS + 300),
        make_payment(-1, START_TS + 3601),
    ]
    assert_rows(
        run(features.uncapped_velocity, rows).filter(
            "event_id IN (64, 65, 128, 129, -2, -1)"
        ),
        "event_id user_count_5m user_count_1h user_count_24h merchant_count_1h user_saturated merchant_saturated",
        (64, 64, 64, 64, 64, False, False),
        (65, 65, 65, 65, 65, True, False),
        (128, 128, 128, 128, 128, True, False),
        (129, 129, 129, 129, 129, True, True),
        (-2, 130, 130, 130, 130, True, True),
        (-1, 0, 1, 131, 1, True, False),
    )


def test_probes_against_frozen_state_are_independent(run):
    rows = [make_payment(i, START_TS + 10 * i, amount=float(i)) for i in range(1, 6)]
    assert_rows(
        run(features.staleness, rows).filter(
            "feature IN ('amount', 'user_txn_count_5m', 'time_since_last_sec')"
        ),
        "feature n_probes mean_live mean_frozen mean_abs_diff",
        ("amount", 2, 4.5, 4.5, 0),
        ("user_txn_count_5m", 2, 3.5, 3, 0.5),
        ("time_since_last_sec", 2, 10, 15, 5),
    )


def test_serving_probes_are_selected_by_row_number_not_event_id(run):
    rows = [make_payment(7 * i, START_TS - i) for i in range(512)]
    assert_rows(
        run(operations.serving_probes, rows + rows[:99]),
        "arrival_no event_id",
        (40, 280),
        (41, 287),
    )


def test_ingest_statistics_account_for_every_row(run):
    refund = make_payment(4, START_TS, user_id=9, amount=-1.0)
    rows = [
        make_payment(1, START_TS, is_fraud=1),
        make_payment(2, START_TS, 2, 2, is_fraud=None),
        make_payment(3, START_TS, 3, is_fraud=-1),
    ]
    assert_rows(
        run(operations.ingest_stats, [*rows, rows[0], refund, refund]),
        "n_rows_read n_repeats n_rejected n_events n_fraud fraud_rate n_tracked_users n_tracked_merchants",
        (6, 2, 1, 3, 1, 1 / 3, 3, 2),
    )


def test_chunk_progress_includes_partial_last_chunk(run):
    rows = [
        make_payment(2 * i, START_TS, user_id=i // 500, is_fraud=int(i in (999, 1000)))
        for i in range(1001)
    ]
    assert_rows(
        run(operations.chunk_progress, rows),
        "chunk_rows chunk_no n_events last_event_id events_so_far fraud_so_far users_so_far",
        (1000, 0, 1000, 1998, 1000, 1, 2),
        (1000, 1, 1, 2000, 1001, 2, 3),
        (250_000, 0, 1001, 2000, 1001, 2, 3),
    )


def test_lateness_bounds_are_inclusive(run):
    rows = [
        make_payment(1, START_TS),
        make_payment(2, START_TS - 60, 2, is_fraud=1),
        make_payment(3, START_TS - 599.5),
        make_payment(4, 0.0),
    ]
    counts = [
        (1, 3, 1),
        (60, 3, 1),
        (300, 2, 0),
        (600, 1, 0),
        (3600, 1, 0),
        (DAY, 1, 0),
    ]
    expected = [(*row, row[1] / 4) for row in counts]
    assert_rows(
        run(operations.lateness_profile, rows),
        "bound_sec n_late n_late_fraud late_share",
        *expected,
    )


def test_tracked_entities_are_grouped_by_event_day(run):
    rows = [make_payment(i, 0.0) for i in range(70)] + [
        make_payment(70, -1.0),
        make_payment(71, float(DAY), user_id=2),
    ]
    assert_rows(
        run(operations.tracked_entities, rows),
        "entity event_day n_active n_new n_tracked n_entries",
        ("user", date(1969, 12, 31), 1, 1, 1, 1),
        ("user", date(1970, 1, 1), 1, 0, 1, 64),
        ("user", date(1970, 1, 2), 1, 1, 2, 65),
        ("merchant", date(1969, 12, 31), 1, 1, 1, 1),
        ("merchant", date(1970, 1, 1), 1, 0, 1, 71),
        ("merchant", date(1970, 1, 2), 1, 0, 1, 72),
    )


def test_user_is_evicted_only_when_reuse_distance_reaches_cap(run):
    user_ids = [0, *range(1, 50), 0, *range(1, 51), 0]
    assert_rows(
        run(
            operations.entity_cap_misses,
            [make_payment(i, START_TS, user_id) for i, user_id in enumerate(user_ids)],
        ).filter("entity = 'user' AND max_entities <= 1000"),
        "max_entities n_first n_forgotten n_remembered n_tracked",
        (50, 51, 1, 50, 50),
        (1000, 51, 0, 51, 51),
    )


def test_class_weights_include_row_at_split_boundary(run):
    rows = [
        make_payment(i, START_TS + i, is_fraud=label)
        for i, label in enumerate([0, 0, None, 0, 1, 1])
    ]
    assert_rows(
        run(training.class_weights, rows),
        "event_id weight",
        (0, 2 / 3),
        (1, 2 / 3),
        (3, 2 / 3),
        (4, 2),
    )


ATTACKS = [
    *[make_payment(i, START_TS + i, amount=100.0) for i in range(3)],
    make_payment(3, START_TS + 300, amount=14.0, device_id=2, is_fraud=1),
    make_payment(4, START_TS + 301, amount=16.0, device_id=2, is_fraud=1),
    make_payment(5, START_TS, user_id=2, lat=0.0),
    # 4.5 degrees of latitude is 500.4 km; 4.4 degrees is 489.3 km.
    make_payment(6, START_TS + 1800, user_id=2, lat=4.5, is_fraud=1),
    make_payment(7, START_TS + 1801, user_id=2, lat=8.9),
    make_payment(8, START_TS, user_id=3),
    make_payment(9, START_TS + DAY, user_id=3, amount=30.0),
    make_payment(10, START_TS + 2 * DAY, user_id=3, amount=91.0),
    make_payment(11, START_TS + 3 * DAY, user_id=3, amount=999.0, is_fraud=-1),
]


def test_rule_flags_at_thresholds(run):
    expected_flags = {3: (True, False, False, True), 6: (False, True, False, False)}
    expected_flags |= dict.fromkeys((10, 11), (False, False, True, False))
    assert_rows(
        run(rules.rule_flags, ATTACKS),
        "event_id velocity_attack geo_impossible amount_anomaly account_takeover",
        *[
            (event_id, *expected_flags.get(event_id, [False] * 4))
            for event_id in range(12)
        ],
    )


def test_rule_score_reports_first_matching_pattern(run):
    assert_rows(
        run(rules.rule_score, ATTACKS).filter("event_id IN (3, 4, 11)"),
        "event_id score pattern is_fraud",
        (3, 0.5, "velocity_attack", 1),
        (4, 0, "legit", 1),
        (11, 0.25, "amount_anomaly", None),
    )


def test_rule_performance_counts_labelled_rows_only(run):
    assert_rows(
        run(rules.rule_performance, ATTACKS),
        "rule n_flagged n_fraud_caught n_fraud_alone precision recall",
        ("velocity_attack", 1, 1, 0, 1, 1 / 3),
        ("geo_impossible", 1, 1, 1, 1, 1 / 3),
        ("amount_anomaly", 1, 0, 0, 0, 0),
        ("account_takeover", 1, 1, 0, 1, 1 / 3),
        ("any", 3, 2, 1, 2 / 3, 2 / 3),
    )


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    """Return a query runner over 12 scores for model `a` (fraud at ranks 1, 10, 11) and one non-fraud score for `A`."""
    data_dir = tmp_path_factory.mktemp("scores")
    scores = [1.0] + [0.75] * 8 + [0.5, 0.5, 0.0]
    rows = [
        {
            "event_id": i,
            "model_name": "a",
            "ts": DAY - 9.0 + i,
            "is_fraud": int(i in (0, 9, 10)),
            "score": score,
        }
        for i, score in enumerate(scores)
    ]
    invalid_rows = [
        rows[0] | {"event_id": 20, "score": 100.0},
        rows[0] | {"event_id": 21, "is_fraud": -1},
    ]
    other_model_row = rows[1] | {"model_name": "A", "ts": math.nan}
    write_rows(
        data_dir / "score_log.parquet",
        [*rows, rows[0], *invalid_rows, other_model_row],
        SCORE_LOG_SCHEMA,
    )
    return lambda query: query(spark, str(data_dir))


def test_precision_and_recall_at_each_threshold(scored):
    assert_rows(
        scored(evaluation.pr_curve),
        "model_name point_no threshold recall precision",
        ("a", 0, None, 0, 1),
        ("a", 1, 1, 1 / 3, 1),
        ("a", 2, 0.75, 1 / 3, 1 / 9),
        ("a", 3, 0.5, 1, 3 / 11),
        ("a", 4, 0, 1, 1 / 4),
        ("A", 0, None, 0, 1),
        ("A", 1, 0.75, 0, 0),
    )


def test_tie_at_rank_k_does_not_expand_top_k(scored):
    assert_rows(
        scored(evaluation.precision_at_k).filter(
            "model_name = 'a' AND requested_k <= 100"
        ),
        "requested_k k threshold n_fraud_caught precision recall",
        (0, 0, 1, 0, 0, 0),
        (10, 10, 0.5, 2, 0.2, 2 / 3),
        (100, 12, 0, 3, 0.25, 1),
    )


def test_class_separation_reports_mean_score_per_class(scored):
    assert_rows(
        scored(evaluation.class_separation),
        "model_name n_fraud n_legit mean_fraud_score mean_legit_score score_ratio",
        ("a", 3, 9, 2 / 3, 2 / 3, 1),
        ("A", 0, 1, None, 0.75, None),
    )


def test_daily_metrics_assign_midnight_to_next_day(scored):
    assert_rows(
        scored(evaluation.daily_metrics),
        "model_name event_day n_rows fraud_total pr_auc roc_auc alert_k alert_recall alert_threshold",
        ("a", date(1970, 1, 1), 9, 1, 1, 1, 1, 1, 1),
        ("a", date(1970, 1, 2), 3, 2, 1, 1, 1, 0.5, 0.5),
    )


def test_score_of_one_falls_in_last_bin(scored):
    bin_counts = {0: (1, 0), 29: (0, 2), 44: (8, 0), 58: (0, 1)}
    expected = [(i, i / 59, *bin_counts.get(i, (0, 0))) for i in range(59)]
    histogram_df = scored(evaluation.score_histogram).filter("model_name = 'a'")
    assert_rows(histogram_df, "bin_no bin_low n_legit n_fraud", *expected)


EXPECTED_FRAUDS_CAUGHT = list(enumerate([1] * 9 + [2, 3, 3], start=1))


def test_budget_curve_includes_every_rank_for_small_input(scored):
    expected = [
        ("a", k, caught, caught / k, 100 * k / 12)
        for k, caught in EXPECTED_FRAUDS_CAUGHT
    ] + [("A", 1, 0, 0, 100)]
    assert_rows(
        scored(evaluation.budget_curve),
        "model_name k n_fraud_caught precision budget_pct",
        *expected,
    )


def test_gain_curve_is_zero_without_fraud(scored):
    expected = [
        ("a", k, k - 1, 100 * k / 12, 100 * caught / 3)
        for k, caught in EXPECTED_FRAUDS_CAUGHT
    ] + [("A", 1, 1, 100, 0)]
    assert_rows(
        scored(evaluation.gain_curve),
        "model_name rank event_id reviewed_pct caught_pct",
        *expected,
    )


def test_scaling_report_rounds_half_to_even_and_skips_invalid_runs(spark, tmp_path):
    runs = [
        {
            "run_id": 1,
            "n_events": 25,
            "n_fraud": 1,
            "elapsed_sec": 2.0,
            "n_tracked_users": 3,
            "rss_mb": 0.25,
        },
        {"run_id": 2, "n_events": 125, "elapsed_sec": 0.125},
        {"run_id": 3, "n_events": 0, "elapsed_sec": 1.0},
        {"run_id": 4, "n_events": 9, "elapsed_sec": 0.0},
    ]
    write_rows(tmp_path / "ingest_runs.parquet", runs, INGEST_RUN_SCHEMA)
    hours = 1e6 / 3600
    assert_rows(
        operations.scaling_report(spark, str(tmp_path)),
        "run_id elapsed_sec events_per_sec rss_mb fraud_rate_pct users_tracked hours_per_billion hours_32_shards",
        (1, 2, 12, 0.2, 4, 3, hours, hours / 32),
        (2, 0.12, 1000, None, None, None, hours, hours / 32),
    )
