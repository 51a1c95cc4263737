"""Queries that run the streaming jobs on a replay of the stored tables. Each returns once its stream is drained."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.feed import start_event_table
from tillwatch.plans.inputs import (
    FEED,
    LATENCY_LOG,
    REQUESTS,
    SCORE_LOG,
    TRANSACTIONS,
    get_table_path,
    transactions,
)
from tillwatch.plans.prerequisites import (
    prepare_serving_artifacts,
    prepare_model,
    prepare_warm_state,
)
from tillwatch.runtime import new_temp_path, run_concurrently
from tillwatch.sources.feed import read_feed
from tillwatch.sources.logs import read_latency_log, read_score_log
from tillwatch.sources.payments import read_requests
from tillwatch.streaming import features, feed, serving, totals
from tillwatch.streaming.budget_alerts import stream_budget_alerts
from tillwatch.streaming.groups import compute_group_count
from tillwatch.streaming.replay import MIN_BATCHES, replay
from tillwatch.streaming.runner import MicroBatchConfig


class ReplayConfig(NamedTuple):
    """Directories and micro-batch settings for a replay, ordered to match the streaming jobs' positional arguments."""

    source: str
    output: str
    checkpoint: str
    pace: MicroBatchConfig


def _prepare_replay(
    rows: DataFrame, order: str = "event_id", min_batches: int = MIN_BATCHES
) -> ReplayConfig:
    replay_dir = new_temp_path(rows.sparkSession, "stream")
    batch_config = replay(rows, order, f"{replay_dir}/source", min_batches)
    return ReplayConfig(
        f"{replay_dir}/source",
        f"{replay_dir}/output",
        f"{replay_dir}/checkpoint",
        batch_config,
    )


def offline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline table from bounded state, appending one micro-batch at a time."""
    return features.stream_offline_table(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def keyed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's user, merchant and unrounded features from the two keyed state operators."""
    return features.stream_features(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def features_with_state_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features with a state TTL that evicts users and merchants after three days of inactivity."""
    return features.stream_forgetting(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's features from live state and score it with a previously saved model."""
    model_path, (source_dir, *stream_args) = run_concurrently(
        spark,
        lambda: prepare_model(
            spark, data_dir, new_temp_path(spark, "training")
        ).model_path,
        lambda: _prepare_replay(transactions(spark, data_dir)),
    )
    return features.stream_scores(spark, source_dir, model_path, *stream_args)


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each transaction that matches a fraud pattern."""
    return features.stream_alerts(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def state_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and merchant state, upserted after each micro-batch."""
    return features.stream_state(spark, *_prepare_replay(transactions(spark, data_dir)))


def event_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features in event-time order for transactions that are less than ten minutes late."""
    return features.stream_in_event_time(
        spark, *_prepare_replay(transactions(spark, data_dir)), end_of_input=True
    )


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the new feed events in message order, starting from the warm state."""
    bootstrap_dir = new_temp_path(spark, "feed")
    _, initial_state, (source_dir, *stream_dirs, batch_config) = run_concurrently(
        spark,
        lambda: start_event_table(
            spark, get_table_path(data_dir, TRANSACTIONS), f"{bootstrap_dir}/events"
        ),
        lambda: prepare_warm_state(spark, data_dir, bootstrap_dir),
        lambda: _prepare_replay(
            read_feed(spark, get_table_path(data_dir, FEED)), "message_id"
        ),
    )
    batch_config = replace(
        batch_config,
        key_groups=batch_config.key_groups
        + compute_group_count(transactions(spark, data_dir).count()),
    )
    return feed.stream_feed_features(
        spark,
        source_dir,
        f"{bootstrap_dir}/events",
        initial_state.path,
        *stream_dirs,
        batch_config,
    )


def live_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features from state that the transaction stream continuously updates."""
    request_replay, (source_dir, *stream_args) = run_concurrently(
        spark,
        lambda: _prepare_replay(
            read_requests(spark, get_table_path(data_dir, REQUESTS))
        ),
        lambda: _prepare_replay(transactions(spark, data_dir)),
    )
    return serving.stream_lookups(
        spark,
        source_dir,
        request_replay.source,
        *stream_args,
        request_files_per_batch=request_replay.pace.files_per_batch,
        end_of_input=True,
    )


def serving_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency and throughput of a stream that scores all requests."""
    (state_path, model_path), (source_dir, *stream_args) = run_concurrently(
        spark,
        lambda: prepare_serving_artifacts(
            spark, data_dir, new_temp_path(spark, "serving")
        ),
        lambda: _prepare_replay(
            read_requests(spark, get_table_path(data_dir, REQUESTS)),
            min_batches=serving.TIMED_BATCHES,
        ),
    )
    return serving.stream_serving(
        spark, source_dir, state_path, model_path, *stream_args
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily event count, fraud count, fraud rate and distinct user count."""
    return totals.stream_daily_totals(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def merchant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's hourly transaction count and mean amount, with an allowed lateness of ten minutes."""
    return totals.stream_merchant_hours(
        spark, *_prepare_replay(transactions(spark, data_dir))
    )


def latency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly latency metrics per scoring shard, flagging breaches of the latency budget."""
    latency_df = read_latency_log(spark, get_table_path(data_dir, LATENCY_LOG))
    return totals.stream_latency_budget(spark, *_prepare_replay(latency_df, "call_id"))


def tracked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and merchants still within the three-day state TTL when the stream ends."""
    replay_config = _prepare_replay(transactions(spark, data_dir))
    return totals.stream_tracked_entities(
        spark, replay_config.source, replay_config.checkpoint, replay_config.pace
    )


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores at or above the review budget threshold, derived from each model's previous day of scores."""
    return stream_budget_alerts(
        spark,
        *_prepare_replay(read_score_log(spark, get_table_path(data_dir, SCORE_LOG))),
    )
