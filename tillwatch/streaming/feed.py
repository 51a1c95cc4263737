"""Streaming pipeline that computes features from raw feed messages."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.store import StateTables
from tillwatch.jobs.feed import open_event_table
from tillwatch.schema import DOUBLE, FEATURE_NAMES, FEED_SCHEMA, LONG, layout
from tillwatch.sources.feed import (
    FEED_EVENT_SCHEMA,
    get_invalid_messages,
    parse_messages,
)
from tillwatch.streaming.copies import deduplicate_table, deduplicate_within_batches
from tillwatch.streaming.live import StatefulStream, live_features_from_state
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    appending,
    pin_settings,
    read_stream,
)

FEED_FEATURE_SCHEMA = layout(
    event_id=LONG, message_id=LONG, ts=DOUBLE, **dict.fromkeys(FEATURE_NAMES, DOUBLE)
)

_IDS_PER_GROUP = 1 << 19


def _keep_first_occurrence(claims: pa.Table) -> pa.Table:
    """Deduplicate by `event_id`, keeping the stored row if there is one and the earliest message otherwise."""
    return deduplicate_table(claims, ["event_id"], "message_id")


def _deduplicate_feed_stream(
    messages_df: DataFrame, stored_ids_df: DataFrame, n_stored: int, n_slices: int
) -> DataFrame:
    """Return the valid events that are neither stored nor previously seen, range-partitioned by `message_id`.

    IDs can arrive in any order, so `dropDuplicates` keeps all of them in its state. The stored IDs are added in the
    first batch. Since `dropDuplicates` keeps an arbitrary row within a batch, the earliest row is selected beforehand.
    """
    partitioned_df = messages_df.repartitionByRange(n_slices, "message_id").withColumn(
        "slice", F.spark_partition_id()
    )
    valid_df = (
        parse_messages(partitioned_df, keep=["slice"])
        .filter(F.isnull("reason"))
        .select("slice", *FEED_EVENT_SCHEMA.names)
    )
    candidates_df = deduplicate_within_batches(
        valid_df, ["event_id"], "message_id"
    ).unionByName(stored_ids_df, allowMissingColumns=True)
    hash_bucket = F.pmod(
        F.xxhash64("event_id"), F.lit(4 * n_slices + n_stored // _IDS_PER_GROUP)
    )
    deduplicated_df = (
        candidates_df.groupBy(hash_bucket)
        .applyInArrow(_keep_first_occurrence, candidates_df.schema)
        .dropDuplicates(["event_id"])
    )
    return (
        deduplicated_df.filter(F.isnotnull("message_id"))
        .repartitionById(n_slices, "slice")
        .drop("slice")
    )


def stream_feed_features(
    spark: SparkSession,
    source: str,
    events: str,
    state: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse and deduplicate feed messages, then append the new events and their features to `features`.

    The saved `state`, built from the `events` table, initializes the user and merchant operators; neither table is
    modified. Invalid messages are appended to `bad_messages`. Size `pace.key_groups` to account for the stored events
    as well.
    """
    event_table = open_event_table(spark, events)
    saved_state = StateTables.saved(spark, state)
    n_slices = pace.n_slices(spark)
    messages_df = read_stream(spark, source, FEED_SCHEMA, pace)
    pin_settings(spark, checkpoint, **asdict(saved_state.limits), **pace.state_layout)

    new_events_df = _deduplicate_feed_stream(
        messages_df,
        event_table.stream().select("event_id"),
        event_table.read().count(),
        n_slices,
    )
    features_df, operators = live_features_from_state(
        new_events_df,
        "message_id",
        n_slices,
        saved_state.read(),
        saved_state.limits,
        pace.key_groups,
    )
    dead_letter_sink = appending(
        get_invalid_messages(parse_messages(messages_df)), f"{output}/bad_messages"
    )
    output_df = StatefulStream(features_df, ["event_id", *operators]).append_to(
        "features", output, checkpoint, pace, dead_letter_sink
    )
    return output_df.to(FEED_FEATURE_SCHEMA)
