"""Tests for recalibration, drift and budget alerts against brute-force references on small synthetic logs."""

import json
import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_stream_file,
    collect_records,
    write_rows,
)
from tillwatch.evaluation.isotonic import pool_violators
from tillwatch.jobs.drift import judge_drift, measure_drift
from tillwatch.jobs.recalibration import apply_saved_maps, recalibrate_scores
from tillwatch.plans import streams_sql
from tillwatch.schema import FEATURE_NAMES, OFFLINE_SCHEMA, SCORE_LOG_SCHEMA
from tillwatch.streaming.budget_alerts import review_days, stream_budget_alerts
from tillwatch.streaming.runner import MicroBatchConfig

DAY = 86_400.0


def brute_force_isotonic_fit(counts: list[tuple[int, int]]) -> list[Fraction]:
    """Fit isotonic regression to (n_rows, n_fraud) pairs in score order using the min-max formula."""

    def compute_fraud_rate(first: int, last: int) -> Fraction:
        n_rows, n_fraud = map(sum, zip(*counts[first : last + 1]))
        return Fraction(n_fraud, n_rows)

    indices = range(len(counts))
    return [
        max(
            min(compute_fraud_rate(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 3)).filter(any),
        min_size=1,
        max_size=14,
    )
)
@settings(deadline=None)
def test_pool_violators_matches_brute_force_isotonic_fit(class_counts):
    counts = [
        (n_legitimate + n_fraud, n_fraud) for n_legitimate, n_fraud in class_counts
    ]
    blocks = [
        {"low": i, "high": i, "n_rows": n_rows, "n_fraud": n_fraud}
        for i, (n_rows, n_fraud) in enumerate(counts)
    ]
    pools = pool_violators(pa.Table.from_pylist(blocks[::-1])).to_pylist()
    fitted = [
        Fraction(pool["n_fraud"], pool["n_rows"])
        for pool in pools
        for _ in range(pool["low"], pool["high"] + 1)
    ]
    assert fitted == brute_force_isotonic_fit(counts)


def scored(
    event_id: int,
    model: str,
    ts: float | None,
    score: float | None,
    label: int | None = 0,
) -> dict:
    return {
        "event_id": event_id,
        "model_name": model,
        "ts": ts,
        "is_fraud": label,
        "score": score,
    }


def test_later_scores_are_calibrated_with_map_fitted_on_earlier_scores(
    spark, tmp_path, tiny_slices
):
    rng, rows = random.Random(3), []
    for i in range(400):
        score = rng.randrange(4, 29) / 32 if i < 290 else rng.randrange(257) / 256
        label = None if i % 40 == 39 else int(rng.random() < score**2)
        rows += [
            scored(i, "m", i, score, label),
            scored(i, "M", i, score),
            scored(i, "blind", i, score, -1),
        ]
    invalid_rows = [
        scored(900, "m", math.nan, 0.5, 1),
        scored(901, "m", 1.0, 100.0, 1),
        scored(902, "m", 999.0, None),
    ]
    log_path = write_rows(
        tmp_path / "log.parquet", rows + rows[:50] + invalid_rows, SCORE_LOG_SCHEMA
    )

    expected = []
    for model in ("m", "M"):
        model_rows = [row for row in rows if row["model_name"] == model]
        labelled_rows = [row for row in model_rows if row["is_fraud"] is not None]
        ts_split = np.quantile([row["ts"] for row in labelled_rows], 0.75)
        knots = sorted({row["score"] for row in labelled_rows if row["ts"] <= ts_split})
        labels_by_knot = [
            [
                row["is_fraud"]
                for row in labelled_rows
                if row["ts"] <= ts_split and row["score"] == knot
            ]
            for knot in knots
        ]
        fitted = np.array(
            brute_force_isotonic_fit(
                [(len(labels), sum(labels)) for labels in labels_by_knot]
            ),
            float,
        )
        holdout_rows = [
            {name: row[name] for name in row if name != "ts"}
            for row in model_rows
            if row["ts"] > ts_split
        ]
        expected += [
            row | {"calibrated_score": np.interp(row["score"], knots, fitted)}
            for row in holdout_rows
        ]
    assert_same_rows(recalibrate_scores(spark, log_path, str(tmp_path)), expected)
    row_counts = json.loads((tmp_path / "rows.json").read_text())
    assert row_counts == {"read": 1253, "used": 1200, "unusable": 3, "repeated": 50}
    assert {
        row["stage"]
        for row in collect_records(spark.read.parquet(f"{tmp_path}/curves"))
    } == {"before", "after"}

    new_rows = [scored(1, "M", 999.0, 1.0), scored(2, "unknown", 999.0, 1.0)]
    new_log_path = write_rows(tmp_path / "new.parquet", new_rows, SCORE_LOG_SCHEMA)
    calibrated_df = apply_saved_maps(
        spark, new_log_path, f"{tmp_path}/maps", f"{tmp_path}/new"
    )
    assert_same_rows(calibrated_df, [{"event_id": 1, "calibrated_score": 0.0}])


def make_offline_row(
    event_id: int, ts: float, amount: float, label: int | None = 0
) -> dict:
    return dict.fromkeys(FEATURE_NAMES, 1.0) | {
        "event_id": event_id,
        "ts": ts,
        "amount": amount,
        "is_fraud": label,
    }


def test_psi_is_zero_for_training_distribution_and_finite_for_empty_bins(
    spark, tmp_path
):
    rows = [make_offline_row(i, 0.0, i % 10) for i in range(100)]
    rows += [make_offline_row(100 + i, DAY, i % 10, None) for i in range(20)] + [
        make_offline_row(200, 2 * DAY, math.inf)
    ]
    table_path = write_rows(tmp_path / "table.parquet", rows, OFFLINE_SCHEMA)
    profile_path = f"{tmp_path}/profile"
    drift_rows = collect_records(
        measure_drift(spark, table_path, profile_path, str(tmp_path))
    )

    shifted_psi = 9 * (1e-6 - 0.1) * math.log(1e-6 / 0.1) + 0.9 * math.log(10)
    expected = [
        {"n_train": 100, "n_bins": 10, "n_rows": n_rows, "psi": psi}
        for n_rows, psi in ((20, 0.0), (1, shifted_psi))
    ]
    assert_same_rows(
        [row for row in drift_rows if row["feature"] == "amount"], expected
    )
    assert_same_rows(
        [row for row in drift_rows if row["feature"] != "amount"],
        [{"n_bins": 2, "psi": 0.0}] * 38,
    )

    no_baseline_path = write_rows(
        tmp_path / "later.parquet", rows[100:120], OFFLINE_SCHEMA
    )
    assert_same_rows(
        judge_drift(spark, no_baseline_path, profile_path, str(tmp_path)),
        [{"n_rows": 20, "psi": 0.0}] * 20,
    )
    assert (
        measure_drift(spark, no_baseline_path, profile_path, str(tmp_path)).count() == 0
    )


def test_budget_alerts_survive_restart_and_retain_only_recent_scores(
    spark, tmp_path, through_a_stop
):
    rng, source, rows = random.Random(5), tmp_path / "score_log.parquet", []
    for i in range(200):
        day = i // 40 + i // 130 * 3 - rng.choice([0] * 9 + [2])
        rows += [
            scored(i, model, DAY * day, rng.randrange(21) / 20, i % 3)
            for model in ("m", "M")[: 1 + i % 2]
        ]
    for start, stop in ((0, 70), (70, 200), (200, 220), (220, 290), (290, 300)):
        invalid_ts_row = scored(10**9 + stop, "m", math.inf, 1.0)
        write_stream_file(
            source,
            [*rows[start:stop], *rows[:stop:11], invalid_ts_row],
            SCORE_LOG_SCHEMA,
        )
    stream_args = (
        str(source),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        MicroBatchConfig(files_per_batch=1, partitions=2),
    )
    alerts_df = through_a_stop(
        lambda: stream_budget_alerts(spark, *stream_args, budget=0.1)
    )
    assert_matches_sql(
        alerts_df, streams_sql.BUDGET_ALERTS.replace("// 1000", "// 10"), tmp_path
    )

    daily_stats = collect_records(review_days(spark, stream_args[1]).read())
    alerts = collect_records(alerts_df)
    totals = [
        sum(day[name] for day in daily_stats)
        for name in ("n_rows", "n_fraud", "n_alerts", "n_caught_in_budget")
    ]
    n_caught = sum(
        alert["in_budget"] and alert["event_id"] % 3 == 1 for alert in alerts
    )
    assert totals == [
        300,
        sum(row["is_fraud"] == 1 for row in rows),
        len(alerts),
        n_caught,
    ]
    assert {alert["in_budget"] for alert in alerts} == {False, True}
    snapshots = [
        spark.read.parquet(f"{stream_args[2]}/scores/{slot}").select("day_no").collect()
        for slot in range(2)
    ]
    assert {day for snapshot in snapshots for (day,) in snapshot} == {6, 7}
    with pytest.raises(ValueError, match="cannot be resumed"):
        stream_budget_alerts(spark, *stream_args)
