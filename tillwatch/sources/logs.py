"""Readers and filters for model score logs and scoring latency logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.validity import is_finite, is_timed_call, is_usable_score
from tillwatch.schema import LATENCY_LOG_SCHEMA, SCORE_LOG_SCHEMA
from tillwatch.sources.tables import read_table

UNKNOWN_SHARD = -1


def read_score_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a score log."""
    return read_table(spark, path, SCORE_LOG_SCHEMA)


def filter_labelled_scores(score_log_df: DataFrame) -> DataFrame:
    """Return labelled rows with a score in [0, 1]. Duplicates are retained."""
    return score_log_df.filter(is_usable_score())


def filter_timestamped_scores(score_log_df: DataFrame) -> DataFrame:
    """Return rows with a finite timestamp and a score in [0, 1], labelled or not. Duplicates are retained."""
    return score_log_df.filter(is_finite("ts") & F.col("score").between(0, 1))


def read_latency_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a latency log."""
    return read_table(spark, path, LATENCY_LOG_SCHEMA)


def filter_valid_calls(latency_log_df: DataFrame) -> DataFrame:
    """Return calls with valid timings, adding the end-to-end latency `e2e_ms`. Duplicates are retained."""
    return latency_log_df.filter(is_timed_call()).withColumns(
        {
            "shard": F.coalesce("shard", F.lit(UNKNOWN_SHARD)),
            "e2e_ms": F.col("feat_ms") + F.col("score_ms"),
        }
    )
