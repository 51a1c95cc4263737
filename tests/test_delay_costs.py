"""Tests for the shuffle cost of streaming latency percentiles."""

from tests.support import collect_records
from tillwatch.monitoring.latency import stage_percentiles
from tillwatch.operators import quantiles


def test_calls_without_duplicates_are_aggregated_before_sorting(spark, monkeypatch):
    latency_exprs = (
        "double(id div 300) AS feat_ms",
        "double(id % 2) AS score_ms",
        "id div 300 + 1D AS e2e_ms",
    )
    calls_df = spark.range(1200).selectExpr("id AS call_id", *latency_exprs)
    expected = collect_records(stage_percentiles(calls_df))
    row_counts = []
    original_plan_slices = quantiles.plan_slices
    monkeypatch.setattr(
        quantiles,
        "plan_slices",
        lambda df, *args: row_counts.append(df.count())
        or original_plan_slices(df, *args),
    )

    assert collect_records(stage_percentiles(calls_df, has_copies=False)) == expected
    assert (expected[0]["feat_p50_ms"], expected[0]["e2e_p99_ms"]) == (1.5, 4)
    assert row_counts == [4 + 2 + 4]
    assert set(stage_percentiles(calls_df.limit(0), has_copies=False).first()) == {None}
