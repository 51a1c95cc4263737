"""Tests that reuse distances are not computed for entity types that fit within the entity cap."""

import pytest

from tests.support import START_TS, create_df, make_payment, collect_records
from tillwatch.features import retention


@pytest.mark.parametrize(
    ("cap", "crowded"), [(2, {"user", "merchant"}), (3, {"user"}), (5, set())]
)
def test_computes_reuse_distances_only_for_entity_types_over_cap(
    spark, monkeypatch, cap, crowded
):
    seen_entity_types = set()
    original_with_reuse_distance = retention.with_reuse_distance

    def spy_with_reuse_distance(events_df, *args):
        seen_entity_types.update(row["entity"] for row in collect_records(events_df))
        return original_with_reuse_distance(events_df, *args)

    monkeypatch.setattr(retention, "with_reuse_distance", spy_with_reuse_distance)
    rows = [
        make_payment(i, START_TS + i, user_id=i % 5, merchant_id=i % 3)
        for i in range(30)
    ]
    features_df = retention.features_with_entity_cap(create_df(spark, rows), cap)
    resets = sorted(
        map(
            tuple,
            features_df.select("event_id", "user_resets", "merchant_resets").collect(),
        )
    )
    assert resets == [(i, i // 5 * (cap < 5), i // 3 * (cap < 3)) for i in range(30)]
    assert seen_entity_types == crowded
