"""Tests for the shuffle cost of stratified holdout sampling."""

from fractions import Fraction

import pytest

from tillwatch.operators import chance


@pytest.mark.parametrize(
    ("share", "n_drawn"),
    [(Fraction(0), 0), (Fraction(1, 10), 1998 + 3 + 1), (Fraction(1), 20_000)],
)
def test_sampling_deduplicated_input_selects_same_rows_and_sorts_few_ids(
    spark, monkeypatch, share, n_drawn
):
    df = spark.range(20_000).selectExpr(
        "id * 7 AS event_id", "if(id = 0, 2, int(id < 24)) AS label"
    )
    expected = chance.stratified_sample_condition(df, "label", share)
    row_counts = []
    original_numbered = chance.numbered
    monkeypatch.setattr(
        chance,
        "numbered",
        lambda ids_df, *args: row_counts.append(ids_df.count())
        or original_numbered(ids_df, *args),
    )

    is_sampled = chance.stratified_sample_condition(
        df, "label", share, has_copies=False
    )
    assert (
        df.filter(is_sampled).count(),
        df.filter(~is_sampled.eqNullSafe(expected)).count(),
    ) == (n_drawn, 0)
    assert 0 < sum(row_counts) < 100
