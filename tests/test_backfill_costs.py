"""Tests that a backfill minimizes shuffles of existing rows."""

from datetime import date

from tests.support import as_if_large, assert_same_rows, create_df, get_physical_plan
from tillwatch.jobs.backfill import DATED_SCHEMA, _upsert_changed_days
from tillwatch.operators.joins import exclude_events

DAY = date(2025, 3, 3)


def make_dated_rows(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("event_id", "event_day", "amount", "amount_log", "action"), row))
        for row in rows
    ]


def test_changed_days_are_upserted_and_partitioned_in_one_shuffle(spark):
    existing = make_dated_rows(
        (1, DAY, 1.0, 1.0, "inserted"),
        (2, DAY, 2.0, 2.0, "kept"),
        (3, None, 3.0, 3.0, "kept"),
    )
    existing += make_dated_rows((6, date(2025, 3, 4), 6.0, 6.0, "kept"))
    inserted = make_dated_rows(
        (3, None, 8.0, 8.0, "inserted"), (4, DAY, 4.0, 4.0, "inserted")
    )
    restated = make_dated_rows(
        (2, DAY, None, 7.0, "restated"), (5, DAY, 5.0, 5.0, "restated")
    )
    changes_df = create_df(spark, inserted + restated, DATED_SCHEMA)
    merged_df = _upsert_changed_days(
        create_df(spark, existing, DATED_SCHEMA), changes_df, changes_df
    )
    assert get_physical_plan(merged_df).count("Exchange") == 1
    assert_same_rows(
        merged_df,
        make_dated_rows((1, DAY, 1.0, 1.0, "kept"), (2, DAY, 2.0, 7.0, "restated"))
        + inserted,
    )


def test_exclude_events_does_not_shuffle_existing_events(spark):
    existing_df = spark.range(100).toDF("event_id")
    new_df = spark.range(97, 300).toDF("event_id")
    with as_if_large(spark):
        remaining_df = exclude_events(existing_df, new_df)
        assert "hashpartitioning" not in get_physical_plan(remaining_df)
        assert sorted(row.event_id for row in remaining_df.collect()) == list(range(97))
