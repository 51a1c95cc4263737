"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.logs import (
    read_latency_log,
    read_score_log,
    filter_valid_calls,
    filter_labelled_scores,
)
from tillwatch.sources.payments import (
    filter_valid_payments,
    read_requests,
    read_transactions,
)

TRANSACTIONS = "card_txns"
REQUESTS = "auth_requests"
FEED = "txn_feed"
SCORE_LOG = "score_log"
LATENCY_LOG = "latency_log"
INGEST_RUNS = "ingest_runs"


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw transactions."""
    return read_transactions(spark, get_table_path(data_dir, TRANSACTIONS))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid transactions, including duplicates."""
    return filter_valid_payments(transactions(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid requests, including duplicates."""
    return filter_valid_payments(
        read_requests(spark, get_table_path(data_dir, REQUESTS))
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid labelled rows from the score log, including duplicates."""
    return filter_labelled_scores(
        read_score_log(spark, get_table_path(data_dir, SCORE_LOG))
    )


def load_valid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calls with valid timings from the latency log, including duplicates."""
    return filter_valid_calls(
        read_latency_log(spark, get_table_path(data_dir, LATENCY_LOG))
    )
