"""Operational queries: data quality, traffic, state size, latency and build throughput."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.retention import MAX_ENTITIES, count_cache_misses
from tillwatch.functions.clock import DAY, HOUR, MINUTE
from tillwatch.jobs.scaling import measure_scaling, publish_scaling
from tillwatch.jobs.validation import validate_transactions
from tillwatch.monitoring import capacity, latency, traffic
from tillwatch.plans.inputs import (
    INGEST_RUNS,
    TRANSACTIONS,
    load_valid_calls,
    events,
    get_table_path,
    transactions,
)
from tillwatch.runtime import new_temp_path
from tillwatch.sources.tables import CHUNK_ROWS

ENTITY_CAPS = (50, 1000, MAX_ENTITIES)
CHUNK_SIZES = (CHUNK_ROWS, 1000)
LATENESS_BOUNDS_SEC = (1, MINUTE, 5 * MINUTE, 10 * MINUTE, HOUR, DAY)
WARM_UP_SHARE = Fraction(2, 25)
PROBE_SHARE = Fraction(1, 250)


def event_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction and report the reason for any failure."""
    return validate_transactions(
        spark,
        get_table_path(data_dir, TRANSACTIONS),
        new_temp_path(spark, "validation"),
    )


def serving_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the events that follow the warm-up period, for use as probe requests against a serving setup."""
    return traffic.arrival_slice(events(spark, data_dir), WARM_UP_SHARE, PROBE_SHARE)


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the input row, event, user and merchant counts and the fraud rate."""
    return traffic.ingest_stats(transactions(spark, data_dir))


def chunk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative event, fraud and user counts after each chunk of the stream."""
    return traffic.chunk_progress(events(spark, data_dir), CHUNK_SIZES)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each of six allowed-lateness thresholds would drop."""
    return traffic.lateness_profile(events(spark, data_dir), LATENESS_BOUNDS_SEC)


def entity_cap_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions whose history would be evicted under three caps on tracked users and merchants."""
    return count_cache_misses(events(spark, data_dir), ENTITY_CAPS)


def tracked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily state growth."""
    return capacity.daily_entity_counts(events(spark, data_dir))


def approx_tracked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users and merchants in state with one-day, one-week and unlimited retention."""
    return capacity.approx_daily_entity_counts(events(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact median and tail latency by stage, throughput, and whether the latency budget is met."""
    return latency.latency_report(load_valid_calls(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per scorer and stage."""
    return latency.approx_percentiles_by_shard(load_valid_calls(spark, data_dir))


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the throughput and memory usage of past table builds."""
    return publish_scaling(
        spark, get_table_path(data_dir, INGEST_RUNS), new_temp_path(spark, "scaling")
    )


def scaling_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure runtime, throughput and peak memory of the table build on 25%, 50% and 100% of the stream."""
    return measure_scaling(
        spark, get_table_path(data_dir, TRANSACTIONS), new_temp_path(spark, "scaling")
    )
