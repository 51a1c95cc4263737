"""Build and audit the offline feature table used for model training."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features import audit
from tillwatch.features.definitions import DEFAULT_LIMITS, HistoryLimits
from tillwatch.features.retention import features_with_entity_cap
from tillwatch.features.vector import LABELLED_COLUMNS, featurize, offline_rows
from tillwatch.functions.validity import is_fraud
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import OFFLINE_SCHEMA
from tillwatch.sources.payments import (
    filter_valid_payments,
    read_transactions,
    rejected,
)
from tillwatch.sources.tables import CHUNK_ROWS, read_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildStats:
    """Row counts and throughput for one build of the offline table."""

    n_events: int
    n_fraud: int
    fraud_rate: float
    n_tracked_users: int
    elapsed_sec: float
    events_per_sec: float
    chunk_rows: int


def table_path(output: str) -> str:
    """Return the path of the offline table within a build's output directory."""
    return f"{output}/features"


def read_offline_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the offline table and validate its schema."""
    return read_table(spark, path, OFFLINE_SCHEMA)


def build_offline_table(
    spark: SparkSession,
    transactions: str,
    output: str,
    chunk_rows: int = CHUNK_ROWS,
    max_entities: int | None = None,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> BuildStats:
    """Compute twenty point-in-time features and a label per event from raw transactions.

    Writes `features` and `quarantine`, overwriting existing output. If `max_entities` is set, state is retained
    for only that many of the most recent users and merchants; otherwise no entity is evicted.
    """
    return build_from(
        read_transactions(spark, transactions), output, chunk_rows, max_entities, limits
    )


def build_from(
    transactions: DataFrame,
    output: str,
    chunk_rows: int = CHUNK_ROWS,
    max_entities: int | None = None,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> BuildStats:
    """Build the offline table from a DataFrame of transactions. See `build_offline_table`."""
    spark = transactions.sparkSession
    start_time = time.perf_counter()

    def write_features() -> None:
        events_df = filter_valid_payments(transactions)
        if max_entities is None:
            features_df = featurize(events_df, keep=LABELLED_COLUMNS, limits=limits)
        else:
            features_df = features_with_entity_cap(
                events_df, max_entities, LABELLED_COLUMNS, limits
            )
        write_table(offline_rows(features_df), table_path(output), chunk_rows)

    run_concurrently(
        spark,
        write_features,
        lambda: write_table(rejected(transactions), f"{output}/quarantine"),
    )

    written_df = spark.read.schema(OFFLINE_SCHEMA).parquet(table_path(output))
    counts_df = written_df.agg(
        F.count("*"), F.count_if(is_fraud()), F.count_if(F.col("is_new_user") == 1)
    )
    n_events, n_fraud, n_new_users = counts_df.first()
    elapsed = time.perf_counter() - start_time
    stats = BuildStats(
        n_events=n_events,
        n_fraud=n_fraud,
        fraud_rate=n_fraud / max(n_events, 1),
        n_tracked_users=min(n_new_users, max_entities or n_new_users),
        elapsed_sec=elapsed,
        events_per_sec=n_events / elapsed,
        chunk_rows=chunk_rows,
    )
    logger.info("built %s: %s", table_path(output), stats)
    return stats


def audit_offline_table(
    spark: SparkSession, transactions: str, table: str, output: str
) -> DataFrame:
    """Reconcile every row of an offline table with recomputed point-in-time features and return daily findings.

    Writes `mismatches`: the events whose row is missing or differs, with both the stored and recomputed values.
    """
    recomputed_df = audit.recompute_features(
        filter_valid_payments(read_transactions(spark, transactions)),
        DEFAULT_LIMITS.per_user,
    )
    comparison_df = materialize(
        audit.compare_with_offline_table(
            recomputed_df, read_offline_table(spark, table)
        )
    )
    write_table(comparison_df.filter("mismatch"), f"{output}/mismatches")
    return audit.count_daily_findings(comparison_df)
