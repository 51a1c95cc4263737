"""Shuffle cost of computing exact split timestamps on a deduplicated table."""

import pytest

from tests.support import assert_same_rows, collect_records
from tillwatch.model import split
from tillwatch.operators import quantiles


def labelled(spark, n_rows: int, ts_expr: str = "hash(id) / 7"):
    return spark.range(n_rows).selectExpr(
        "id AS event_id",
        f"double({ts_expr}) AS ts",
        "nullif(id % 5 % 3, 2) AS is_fraud",
    )


@pytest.mark.parametrize(
    ("count", "ts"),
    [
        (0, "id"),
        (1, "id"),
        (8, "id * id"),
        (3000, "id div 600"),
        (9001, "if(id = 0, 1e300, sqrt(id))"),
    ],
)
def test_bracketing_returns_exact_quantiles(spark, count, ts):
    df = labelled(spark, count, ts)
    steps = [0, 1, 3, 4]
    expected = collect_records(split.time_quantiles(df, 4, steps))
    assert_same_rows(
        collect_records(split.time_quantiles(df, 4, steps, has_copies=False)),
        expected,
        tolerance=0,
    )


def test_only_timestamps_near_split_are_sorted(spark, monkeypatch):
    df = labelled(spark, 50_000)
    row_counts = []
    original_plan_slices = quantiles.plan_slices
    expected = split.split_time(df)
    monkeypatch.setattr(
        quantiles,
        "plan_slices",
        lambda candidates_df, *args: row_counts.append(candidates_df.count())
        or original_plan_slices(candidates_df, *args),
    )
    assert split.split_time(df, has_copies=False) == expected
    assert 0 < sum(row_counts) < 200
