"""Tests that a saved history is shuffled as one row and yields the same features as its individual entries."""

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edge_case_payments,
    create_df,
    get_physical_plan,
)
from tillwatch.features.definitions import FEATURES, select_features
from tillwatch.features.state import aggregate_state
from tillwatch.features.vector import featurize
from tillwatch.runtime import materialize


@pytest.mark.parametrize(
    "features", [FEATURES, select_features("geo_speed_kmh", "amount_to_hist_max_ratio")]
)
def test_featurize_resumes_from_state_without_exploding_histories(
    spark, tiny_slices, features
):
    rows = make_edge_case_payments(600, seed=3)
    state_df = materialize(aggregate_state(create_df(spark, rows[:300])))
    features_df = featurize(
        create_df(spark, rows[300:] + rows[300::7]),
        features,
        keep=["event_id"],
        state=state_df,
    )
    assert "posexplode" not in get_physical_plan(features_df)
    expected = brute_force.compute_all_features(rows)[300:]
    assert_same_rows(
        features_df,
        [{name: row[name] for name in features_df.columns} for row in expected],
    )
