"""Monitor feature drift to decide when to retrain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.offline_table import read_offline_table
from tillwatch.model.split import TEST_FRACTION, is_train, split_time
from tillwatch.monitoring.drift import (
    PROFILE_SCHEMA,
    daily_bin_counts,
    build_feature_profile,
    population_stability_index,
)
from tillwatch.schema import DOUBLE, layout
from tillwatch.sources.tables import read_table, write_and_read, write_table

SAVED_PROFILE_SCHEMA = layout(PROFILE_SCHEMA, ts_split=DOUBLE)


def save_profile(
    spark: SparkSession, table: str, profile: str, test_share: float = TEST_FRACTION
) -> None:
    """Save a baseline profile: each feature's bins over an offline table's training rows, and the split timestamp."""
    features = read_offline_table(spark, table)
    ts_split = split_time(features, test_share)
    baseline = build_feature_profile(features.filter(is_train(ts_split)))
    write_table(baseline.withColumn("ts_split", F.lit(ts_split).cast(DOUBLE)), profile)


def judge_drift(
    spark: SparkSession, table: str, profile: str, output: str
) -> DataFrame:
    """Compute daily drift against a saved profile for all rows after its split timestamp, labelled or not.

    Overwrites `bins` with row counts per feature, day and bin, and `drift` with the population stability indexes.
    """
    baseline = read_table(spark, profile, SAVED_PROFILE_SCHEMA)
    monitored = read_offline_table(spark, table).filter(
        F.col("ts") > baseline.agg(F.max("ts_split")).first()[0]
    )
    bin_counts = write_and_read(daily_bin_counts(monitored, baseline), f"{output}/bins")
    return write_and_read(
        population_stability_index(bin_counts, baseline), f"{output}/drift"
    )


def measure_drift(
    spark: SparkSession,
    table: str,
    profile: str,
    output: str,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Save a baseline profile of an offline table's training rows, and compute daily drift for later rows."""
    save_profile(spark, table, profile, test_share)
    return judge_drift(spark, table, profile, output)
