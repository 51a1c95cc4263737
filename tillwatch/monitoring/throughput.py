"""Table build throughput and projected runtime for one billion events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import HOUR
from tillwatch.functions.validity import is_finite

PROJECTED_EVENTS = 1e9
PROJECTED_SHARDS = 32


def scaling_table(runs: DataFrame) -> DataFrame:
    """Return metrics for completed runs, rounded for reporting, with the runtime projected from the fastest run."""
    completed_runs = runs.filter(
        (F.col("n_events") > 0) & is_finite("elapsed_sec") & (F.col("elapsed_sec") > 0)
    )
    metrics = completed_runs.select(
        "run_id",
        F.col("n_events").alias("events"),
        F.bround("elapsed_sec", 2).alias("elapsed_sec"),
        F.rint(F.col("n_events") / F.col("elapsed_sec"))
        .try_cast("long")
        .alias("events_per_sec"),
        F.bround("rss_mb", 1).alias("rss_mb"),
        F.bround(100.0 * F.col("n_fraud") / F.col("n_events"), 3).alias(
            "fraud_rate_pct"
        ),
        F.col("n_tracked_users").alias("users_tracked"),
    )
    projected_hours = metrics.agg(
        F.try_divide(F.lit(PROJECTED_EVENTS), F.max("events_per_sec")) / HOUR
    ).scalar()
    return metrics.withColumn("hours_per_billion", projected_hours).withColumn(
        f"hours_{PROJECTED_SHARDS}_shards",
        F.col("hours_per_billion") / PROJECTED_SHARDS,
    )
