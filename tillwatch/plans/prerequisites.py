"""Shared query setup: build the offline table, warm state, model and feed events from a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.store import StateTables
from tillwatch.jobs.feed import merge_feed, start_event_table
from tillwatch.jobs.offline_table import build_offline_table, table_path
from tillwatch.jobs.serving import warm_state
from tillwatch.jobs.training import TrainingResult, train_model
from tillwatch.plans.inputs import FEED, TRANSACTIONS, get_table_path
from tillwatch.runtime import run_concurrently


def prepare_offline_table(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Build the offline table in `output_dir` and return its path."""
    build_offline_table(spark, get_table_path(data_dir, TRANSACTIONS), output_dir)
    return table_path(output_dir)


def prepare_warm_state(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StateTables:
    """Build the state from all transactions and save it to `{output_dir}/state`."""
    return warm_state(
        spark, get_table_path(data_dir, TRANSACTIONS), f"{output_dir}/state"
    )


def prepare_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> TrainingResult:
    """Build the offline table, train a model on it, and save both in `output_dir`."""
    return train_model(
        spark,
        prepare_offline_table(spark, data_dir, output_dir),
        output_dir,
        without_copies=True,
    )


def prepare_serving_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[str]:
    """Save the warm state and a trained model in `output_dir`, and return their paths."""
    return run_concurrently(
        spark,
        lambda: prepare_warm_state(spark, data_dir, output_dir).path,
        lambda: prepare_model(spark, data_dir, output_dir).model_path,
    )


def prepare_feed_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *setup_actions: Callable[[], object],
) -> DataFrame:
    """Initialize `{output_dir}/events`, merge in the feed and return the new events. Run `setup_actions` concurrently."""

    def ingest_feed() -> DataFrame:
        start_event_table(
            spark, get_table_path(data_dir, TRANSACTIONS), f"{output_dir}/events"
        )
        return merge_feed(
            spark, get_table_path(data_dir, FEED), f"{output_dir}/events", output_dir
        )

    return run_concurrently(spark, ingest_feed, *setup_actions)[0]
