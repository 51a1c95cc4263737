"""Tests for the bounds and invariants of approximate or randomized queries: sketches, samples and permutations."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import collect_records, run_sql
from tillwatch.plans import inputs_sql, operations, training, training_sql


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def assert_near_quantile(values, estimate: float, quantile: float) -> None:
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approximate_split(spark, data_dir):
    labelled_pdf = run_sql(training_sql.TIME_SPLIT, data_dir).to_pandas()
    (row,) = collect_records(training.approx_split_counts(spark, data_dir))
    train_pdf = labelled_pdf[labelled_pdf.ts <= row["ts_split"]]

    assert_near_quantile(labelled_pdf.ts, row["ts_split"], 0.75)
    assert (row["n_events"], row["n_fraud"]) == (
        len(labelled_pdf),
        labelled_pdf.is_fraud.sum(),
    )
    assert (row["train_rows"], row["train_fraud"]) == (
        len(train_pdf),
        train_pdf.is_fraud.sum(),
    )


def test_approximate_latency(spark, data_dir):
    calls_pdf = (
        run_sql(f"SELECT * FROM {inputs_sql.CALLS}", data_dir)
        .to_pandas()
        .fillna({"shard": -1})
    )
    rows = collect_records(operations.approx_latency_percentiles(spark, data_dir))
    assert len(rows) == 3 * calls_pdf.shard.nunique()
    for row in rows:
        latencies = calls_pdf[calls_pdf.shard == row["shard"]][f"{row['stage']}_ms"]
        assert (row["n_calls"], row["max_ms"]) == (len(latencies), latencies.max())
        assert_near_quantile(latencies, row["p50_ms"], 0.5)
        assert_near_quantile(latencies, row["p99_ms"], 0.99)


def test_approximate_tracked_entities(spark, data_dir):
    ids_by_entity_day = defaultdict(list)
    query = f"SELECT entity, entity_id, {inputs_sql.EVENT_DAY} AS day FROM {inputs_sql.ENTITY_EVENTS}"
    for event in run_sql(query, data_dir).to_pylist():
        ids_by_entity_day[event["entity"], event["day"]].append(event["entity_id"])

    rows = collect_records(operations.approx_tracked_entities(spark, data_dir))
    assert {(row["entity"], row["event_day"]): row["n_events"] for row in rows} == {
        k: len(v) for k, v in ids_by_entity_day.items()
    }
    for row in rows:
        ids_by_day = {
            day: ids
            for (entity, day), ids in ids_by_entity_day.items()
            if entity == row["entity"]
        }
        for column, n_days in (
            ("approx_day", 1),
            ("approx_week", 7),
            ("approx_total", 10**5),
        ):
            first_day = row["event_day"] - datetime.timedelta(n_days - 1)
            daily_ids = [
                ids
                for day, ids in ids_by_day.items()
                if first_day <= day <= row["event_day"]
            ]
            assert row[column] == pytest.approx(
                len(set().union(*daily_ids)), rel=0.05, abs=2
            )


@pytest.fixture(scope="module")
def test_ids(data_dir) -> list[int]:
    query = f"SELECT event_id FROM ({training_sql.TIME_SPLIT}) WHERE split = 'test' ORDER BY 1"
    return run_sql(query, data_dir)["event_id"].to_pylist()


def test_samples_have_exact_size_and_are_uniform(spark, data_dir, test_ids):
    sampled_ids = (
        training.importance_samples(spark, data_dir)
        .toPandas()
        .groupby("max_rows")
        .event_id.apply(sorted)
    )
    assert sampled_ids[60_000] == test_ids
    assert len(set(sampled_ids[1000]) & set(test_ids)) == len(sampled_ids[1000]) == 1000
    cdf_values = np.searchsorted(test_ids, sampled_ids[1000], side="right") / len(
        test_ids
    )
    assert np.abs(cdf_values - np.arange(1, 1001) / 1000).max() < 2.5 / math.sqrt(1000)


def test_each_permutation_uses_every_amount_exactly_once(spark, data_dir, test_ids):
    permutations = (
        training.shuffled_amounts(spark, data_dir).toPandas().groupby("repeat_no")
    )
    assert list(permutations.groups) == [1, 2, 3]
    for _, pdf in permutations:
        assert sorted(pdf.event_id) == sorted(pdf.donor_event_id) == test_ids
        assert dict(zip(pdf.donor_event_id, pdf.shuffled_amount)) == dict(
            zip(pdf.event_id, pdf.amount)
        )
