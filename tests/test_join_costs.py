"""Tests that joins against few distinct keys use a broadcast to avoid shuffling the large table."""

import pytest

from tests.support import as_if_large, get_physical_plan
from tillwatch.operators import joins
from tillwatch.schema import LONG, layout
from tillwatch.sources import buckets


@pytest.mark.parametrize(("n_keys", "is_broadcast"), [(10, True), (11, False)])
def test_duplicate_keys_do_not_count_toward_broadcast_limit(
    spark, monkeypatch, n_keys, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    with as_if_large(spark):
        matched_df = joins.semi_join(
            spark.range(1000), spark.range(200).selectExpr(f"id % {n_keys} AS id"), 200
        )
        assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) == is_broadcast
        assert sorted(row.id for row in matched_df.collect()) == list(range(n_keys))


def test_small_upsert_uses_broadcast_join(spark, monkeypatch, tmp_path):
    table = buckets.BucketedTable(
        spark, str(tmp_path), layout(id=LONG, value=LONG), ["id"]
    )
    table.replace(spark.range(5).selectExpr("id", "0L AS value"), 0, 5)
    plans, write_table = [], buckets.write_table

    def spy_write_table(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        write_table(df, *args, **kwargs)

    monkeypatch.setattr(buckets, "write_table", spy_write_table)
    with as_if_large(spark):
        table.upsert(spark.range(4, 6).selectExpr("id", "1L AS value"), 1)
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True]
    assert dict(table.read().collect()) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}
