"""Tests for the twenty features against hand-computed values and a brute-force reference."""

import math
import random

import pytest

from tests import brute_force
from tests.support import (
    START_TS,
    assert_same_rows,
    make_edge_case_payments,
    create_df,
    make_payment,
    collect_records,
)
from tillwatch import FEATURE_NAMES
from tillwatch.features import retention
from tillwatch.features.definitions import FEATURES, HistoryLimits, select_features
from tillwatch.features.state import TIME_ORDER, aggregate_state
from tillwatch.features.vector import featurize, interleave, lookup, lookup_as_of

NEW_YORK = {"lat": 40.71, "lon": -74.01}
LOS_ANGELES = {"lat": 34.05, "lon": -118.24}

# Each case holds one user's payments in arrival order and the expected features of the last payment.
CASES = {
    "windows, profile and recency": (
        [
            dict(ts=0, merchant_id=100, amount=10),
            dict(ts=60, merchant_id=101, amount=20),
            dict(ts=1800, merchant_id=100, amount=30),
            dict(ts=2000, merchant_id=102, amount=50),
        ],
        dict(
            user_txn_count_5m=1,
            user_txn_count_1h=3,
            user_amount_sum_1h=60,
            user_amount_mean_hist=20,
            user_amount_std_hist=math.sqrt(200 / 3),
            user_distinct_merchants_hist=2,
            time_since_last_sec=200,
            amount_to_hist_max_ratio=50 / 30,
        ),
    ),
    "old payments leave the windows": (
        [dict(ts=0), dict(ts=90_000), dict(ts=97_200)],
        dict(user_txn_count_5m=0, user_txn_count_1h=0, user_txn_count_24h=1),
    ),
    "a first payment is neutral": (
        [dict(ts=100, amount=42)],
        dict.fromkeys(FEATURE_NAMES[3:], 0) | dict(amount=42, is_new_user=1),
    ),
    "a payment is not in its own history": (
        [dict(ts=0, amount=10), dict(ts=100, amount=999)],
        dict(user_txn_count_1h=1, user_amount_sum_1h=10, merchant_amount_mean_1h=10),
    ),
    "both ends of a window count": (
        [
            dict(ts=START_TS - 86_400),
            dict(ts=START_TS - 3600),
            dict(ts=START_TS - 300),
            dict(ts=START_TS),
            dict(ts=START_TS),
        ],
        dict(
            user_txn_count_5m=2,
            user_txn_count_1h=3,
            user_txn_count_24h=4,
            merchant_txn_count_1h=3,
        ),
    ),
    "coast to coast in a minute": (
        [dict(ts=START_TS, **NEW_YORK), dict(ts=START_TS + 60, **LOS_ANGELES)],
        dict(geo_dist_from_last_km=3935.2, geo_speed_kmh=3935.2 * 60),
    ),
    "the short way over the date line": (
        [
            dict(ts=START_TS, lat=0, lon=179.5),
            dict(ts=START_TS + 3600, lat=0, lon=-179.5),
        ],
        dict(geo_dist_from_last_km=111.195, geo_speed_kmh=111.195),
    ),
    "an unset clock hides the gap": (
        [dict(ts=0), dict(ts=60)],
        dict(time_since_last_sec=0, user_txn_count_5m=1),
    ),
    "back to an older device": (
        [
            dict(ts=1, device_id=111),
            dict(ts=2, device_id=222),
            dict(ts=3, device_id=111),
        ],
        dict(device_changed=1, is_new_user=0),
    ),
    "a late payment skips later entries but not the maximum": (
        [dict(ts=START_TS, amount=80), dict(ts=START_TS - 5, amount=20)],
        dict(
            user_txn_count_24h=0,
            amount_zscore=0,
            amount_to_hist_max_ratio=0.25,
            time_since_last_sec=0,
            is_new_user=0,
        ),
    ),
    "histories are bounded, the maximum is not": (
        [dict(ts=START_TS, amount=500)] + [dict(ts=START_TS, amount=5)] * 130,
        dict(
            user_txn_count_5m=64,
            user_amount_mean_hist=5,
            merchant_txn_count_1h=128,
            amount_to_hist_max_ratio=0.01,
        ),
    ),
    "the hour before 1970": (
        [dict(ts=-1, amount=-0.5)],
        dict(hour_of_day=23, amount_log=math.log(0.5)),
    ),
    "amounts whose squares overflow": (
        [dict(ts=1, amount=1e200), dict(ts=2, amount=1e200)],
        dict(user_amount_mean_hist=1e200, user_amount_std_hist=0, amount_zscore=0),
    ),
}


@pytest.fixture(scope="module")
def last_rows(spark):
    """Return the last feature row of each case. Cases run in one job, isolated by user and merchant ID."""
    rows = [
        make_payment(
            1000 * case_index + i,
            user_id=case_index,
            **fields
            | {"merchant_id": 1000 * case_index + fields.get("merchant_id", 0)},
        )
        for case_index, (payments, _) in enumerate(CASES.values())
        for i, fields in enumerate(payments)
    ]
    results = sorted(
        collect_records(featurize(create_df(spark, rows))),
        key=lambda row: row["event_id"],
    )
    return {list(CASES)[row["event_id"] // 1000]: row for row in results}


@pytest.mark.parametrize("case", CASES)
def test_hand_computed_case(last_rows, case):
    expected = CASES[case][1]
    assert {name: last_rows[case][name] for name in expected} == pytest.approx(
        expected, rel=1e-4
    )


def test_definition_order_matches_feature_names():
    assert tuple(FEATURES) == FEATURE_NAMES


def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
    return random.Random(1).sample(rows + rows[::3], len(rows) + len(rows[::3]))


def test_features_ignore_row_order_and_duplicates(spark):
    rows = make_edge_case_payments(700)
    assert_same_rows(
        featurize(create_df(spark, shuffle_with_duplicates(rows))),
        brute_force.compute_all_features(rows),
    )


@pytest.mark.parametrize("depths", [(64, 128), (3, 1)])
def test_features_are_unchanged_when_keys_span_partitions(spark, tiny_slices, depths):
    rows = make_edge_case_payments(700, seed=2)
    features_df = featurize(
        create_df(spark, shuffle_with_duplicates(rows)), limits=HistoryLimits(*depths)
    )
    assert_same_rows(features_df, brute_force.compute_all_features(rows, depths))


def test_heavily_duplicated_event_is_counted_once(spark, tiny_slices):
    rows = make_edge_case_payments(300, seed=3)
    assert_same_rows(
        featurize(create_df(spark, rows + [rows[150]] * 150)),
        brute_force.compute_all_features(rows),
    )


def test_features_do_not_leak_later_arrivals_or_labels(spark):
    rows = make_edge_case_payments(300, seed=4)
    all_features = sorted(
        collect_records(featurize(create_df(spark, rows))),
        key=lambda row: row["event_id"],
    )
    relabelled = [row | {"is_fraud": 1} for row in rows[:200]]
    assert_same_rows(
        featurize(create_df(spark, relabelled)), all_features[:200], tolerance=0
    )


def test_event_time_order(spark, tiny_slices):
    rows = make_edge_case_payments(400, seed=5)
    sorted_rows = sorted(rows, key=lambda row: (row["ts"], row["event_id"]))
    assert_same_rows(
        featurize(create_df(spark, rows), order=TIME_ORDER),
        brute_force.compute_all_features(sorted_rows),
    )


def test_requests_against_frozen_state_are_independent(spark, tiny_slices):
    history = make_edge_case_payments(400, seed=6)
    requests = make_edge_case_payments(200, seed=7, users=15, merchants=8)
    features_df = lookup(
        create_df(spark, shuffle_with_duplicates(requests)),
        aggregate_state(create_df(spark, history)),
    )
    assert_same_rows(
        features_df, [brute_force.features_of(request, history) for request in requests]
    )


def test_as_of_lookup_uses_exactly_the_events_with_smaller_ids(spark, tiny_slices):
    history = make_edge_case_payments(300, seed=8)
    burst = [
        history[-1] | {"event_id": history[-1]["event_id"] + i, "user_id": 0}
        for i in range(1, 80)
    ]
    requests = (
        history[::5]
        + [row | {"event_id": row["event_id"] + 1} for row in history[:-1:7]]
        + burst
    )
    expected = [
        brute_force.features_of(
            request, [row for row in history if row["event_id"] < request["event_id"]]
        )
        for request in requests
    ]
    assert_same_rows(
        lookup_as_of(interleave(create_df(spark, history), create_df(spark, requests))),
        expected,
    )


def test_incremental_state_matches_full_aggregation(spark, tiny_slices):
    rows = make_edge_case_payments(600, seed=9)
    state_df = aggregate_state(
        create_df(spark, shuffle_with_duplicates(rows[500:])),
        onto=aggregate_state(create_df(spark, rows[:500])),
    )
    expected = []
    for entity, depth in (("user", 64), ("merchant", 128)):
        for entity_id in {row[f"{entity}_id"] for row in rows}:
            entity_rows = [row for row in rows if row[f"{entity}_id"] == entity_id]
            history = [
                {name: row[name] for name in ("ts", "amount", "merchant_id")}
                for row in entity_rows[-depth:]
            ]
            user_fields = {
                "last_ts": entity_rows[-1]["ts"],
                "hist_max_amount": max(0, *(row["amount"] for row in entity_rows)),
            }
            expected.append(
                {
                    "entity": entity,
                    "entity_id": entity_id,
                    "n_events": len(entity_rows),
                    "history": history,
                }
                | (user_fields if entity == "user" else dict.fromkeys(user_fields))
            )
    assert_same_rows(state_df, expected)


def brute_force_features_with_resets(
    rows: list[dict], resets: dict[str, list[bool]]
) -> list[dict]:
    """Compute reference features using only the events since each entity's latest state reset."""
    expected = []
    for row_index, row in enumerate(rows):
        reset_indices = {
            entity: [
                i
                for i in range(row_index + 1)
                if flags[i] and rows[i][f"{entity}_id"] == row[f"{entity}_id"]
            ]
            for entity, flags in resets.items()
        }
        histories = [
            rows[max(reset_indices[entity], default=0) : row_index]
            for entity in ("user", "merchant")
        ]
        expected.append(
            brute_force.features_of(row, *histories)
            | {"user_resets": len(reset_indices["user"])}
        )
    assert all(any(flags) for flags in resets.values())
    return expected


def test_idle_entities_are_evicted(spark, tiny_slices):
    rows = make_edge_case_payments(300, seed=10)

    def is_reset(row_index: int, key: str) -> bool:
        prior_timestamps = [
            row["ts"] for row in rows[:row_index] if row[key] == rows[row_index][key]
        ]
        return (
            bool(prior_timestamps)
            and rows[row_index]["ts"] - max(prior_timestamps) > 3600
        )

    resets = {
        entity: [is_reset(i, f"{entity}_id") for i in range(len(rows))]
        for entity in ("user", "merchant")
    }
    features_df = retention.features_with_idle_limit(
        create_df(spark, shuffle_with_duplicates(rows)), 3600
    )
    assert_same_rows(features_df, brute_force_features_with_resets(rows, resets))


def test_entities_over_cap_are_evicted(spark):
    rows = make_edge_case_payments(300, seed=11)
    resets = {
        entity: [
            (distance or 0) >= 4
            for distance in brute_force.compute_reuse_distances(
                [row[f"{entity}_id"] for row in rows]
            )
        ]
        for entity in ("user", "merchant")
    }
    features_df = retention.features_with_entity_cap(
        create_df(spark, shuffle_with_duplicates(rows)), 4
    )
    assert_same_rows(features_df, brute_force_features_with_resets(rows, resets))


def test_empty_input_returns_no_rows(spark):
    assert featurize(create_df(spark, [])).count() == 0
    assert featurize(create_df(spark, []), select_features("amount_log")).columns == [
        "event_id",
        "ts",
        "amount_log",
    ]
