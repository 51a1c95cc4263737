"""Queries for state snapshots, feature lookups and incremental updates from the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.definitions import MERCHANT, USER
from tillwatch.features.state import STATE_KEY, get_merchant_state, get_user_state
from tillwatch.features.store import StateTables
from tillwatch.features.vector import interleave, lookup_as_of
from tillwatch.jobs import backfill
from tillwatch.jobs import feed as jobs
from tillwatch.jobs.offline_table import read_offline_table, table_path
from tillwatch.jobs.serving import frozen_features
from tillwatch.plans.inputs import FEED, TRANSACTIONS, events, get_table_path, requests
from tillwatch.plans.prerequisites import (
    prepare_offline_table,
    prepare_feed_events,
    prepare_warm_state,
)
from tillwatch.runtime import materialize, new_temp_path
from tillwatch.sources.feed import parse_messages, read_feed, get_rejected_messages
from tillwatch.sources.tables import write_table


def _build_state_snapshot(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    state_tables = StateTables(spark, new_temp_path(spark, "state"), [entity])
    state_tables.start_from(events(spark, data_dir))
    return state_tables.read()


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's state after all transactions, as saved for serving."""
    return get_user_state(_build_state_snapshot(spark, data_dir, USER))


def merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's state after all transactions, as saved for serving."""
    return get_merchant_state(_build_state_snapshot(spark, data_dir, MERCHANT))


def snapshot_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features from the state snapshot taken after all transactions."""
    requests_df = requests(spark, data_dir)
    return frozen_features(
        requests_df,
        prepare_warm_state(spark, data_dir, new_temp_path(spark, "lookup")),
        requests_df.count(),
    )


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features as of its arrival."""
    return lookup_as_of(interleave(events(spark, data_dir), requests(spark, data_dir)))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected feed messages with their rejection reasons."""
    parsed_df = parse_messages(read_feed(spark, get_table_path(data_dir, FEED)))
    return get_rejected_messages(materialize(parsed_df.drop("payload")))


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new events that the feed adds to the event table."""
    return prepare_feed_events(spark, data_dir, new_temp_path(spark, "feed"))


def refreshed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state after applying the feed events, with each row's `action`: 'inserted', 'updated' or 'kept'."""
    output_dir = new_temp_path(spark, "refresh")
    prepare_feed_events(
        spark,
        data_dir,
        output_dir,
        lambda: prepare_warm_state(spark, data_dir, output_dir),
    )
    state_tables = StateTables(spark, f"{output_dir}/state")
    before_df = state_tables.read().select(
        *STATE_KEY, F.col("n_events").alias("n_before")
    )
    jobs.refresh_state(spark, f"{output_dir}/events", state_tables.path)

    after_df = state_tables.read()
    action = F.when(F.isnull("n_before"), "inserted").when(
        F.col("n_events") > F.col("n_before"), "updated"
    )
    value_columns = after_df.drop(*STATE_KEY, "n_events", "last_event_id").columns
    joined_df = after_df.join(before_df, list(STATE_KEY), "left")
    return joined_df.select(
        "entity", "entity_id", action.otherwise("kept").alias("action"), *value_columns
    )


def appended_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended to the offline table for the new feed events."""
    output_dir = new_temp_path(spark, "extend")
    new_events_df = prepare_feed_events(
        spark,
        data_dir,
        output_dir,
        lambda: prepare_warm_state(spark, data_dir, output_dir),
        lambda: prepare_offline_table(spark, data_dir, output_dir),
    )
    jobs.extend_offline_table(
        spark, f"{output_dir}/events", f"{output_dir}/state", table_path(output_dir)
    )
    return read_offline_table(spark, table_path(output_dir)).join(
        new_events_df, "event_id", "left_semi"
    )


def backfilled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time table backfilled from the feed, with each row's `action`: 'inserted', 'restated' or 'kept'."""
    output_dir = new_temp_path(spark, "backfill")
    transactions_path = get_table_path(data_dir, TRANSACTIONS)
    new_events_df = prepare_feed_events(
        spark,
        data_dir,
        output_dir,
        lambda: backfill.start_dated_table(
            spark, transactions_path, f"{output_dir}/table"
        ),
    )
    write_table(new_events_df, f"{output_dir}/new_events")
    backfill.backfill(
        spark, transactions_path, f"{output_dir}/new_events", f"{output_dir}/table"
    )
    return backfill.read_dated_table(spark, f"{output_dir}/table")
