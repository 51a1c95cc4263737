"""Benchmark how the offline table build scales and publish the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.offline_table import build_from
from tillwatch.monitoring.memory import measure_peak_memory
from tillwatch.monitoring.throughput import scaling_table
from tillwatch.schema import INGEST_RUN_SCHEMA
from tillwatch.sources.payments import read_transactions
from tillwatch.sources.tables import (
    CHUNK_ROWS,
    read_csv,
    read_table,
    create_summary_df,
    write_csv,
    write_table,
)


def publish_scaling(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """Write the build benchmarks to `scaling.csv`, with the projected runtime for a billion events."""
    scaling_df = scaling_table(read_table(spark, runs, INGEST_RUN_SCHEMA))
    path = f"{output}/scaling.csv"
    write_csv(scaling_df, path)
    return read_csv(spark, path, scaling_df.schema)


def measure_scaling(
    spark: SparkSession,
    transactions: str,
    output: str,
    n_runs: int = 3,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Benchmark the offline table build, doubling the input size on each run up to the full dataset.

    Writes each build under `builds` and the benchmark metrics to `runs`, then publishes the metrics.
    """
    transactions_df = read_transactions(spark, transactions)
    input_fractions = [0.5**exponent for exponent in reversed(range(n_runs))]
    cutoff_ids = (
        transactions_df.agg(F.percentile_approx("event_id", input_fractions)).first()[0]
        or []
    )

    benchmark_rows = []
    for run_id, cutoff_id in enumerate(cutoff_ids, start=1):
        run_build = partial(
            build_from,
            transactions_df.filter(F.col("event_id") <= cutoff_id),
            f"{output}/builds/{run_id}",
            chunk_rows,
        )
        stats, peak_mb = measure_peak_memory(spark, run_build)
        run_metrics = (
            stats.n_events,
            stats.n_fraud,
            stats.elapsed_sec,
            stats.n_tracked_users,
            peak_mb,
        )
        benchmark_rows.append((run_id, *run_metrics, chunk_rows))
    write_table(
        create_summary_df(spark, benchmark_rows, INGEST_RUN_SCHEMA), f"{output}/runs"
    )
    return publish_scaling(spark, f"{output}/runs", output)
