"""Validate raw transactions and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import TXN_SCHEMA
from tillwatch.sources.payments import read_transactions, verdicts
from tillwatch.sources.tables import write_table


def validate_transactions(
    spark: SparkSession, transactions: str, output: str
) -> DataFrame:
    """Validate every raw transaction and return one validation result per event.

    Writes the deduplicated valid events to `events`, and invalid rows with their rejection reason to `quarantine`.
    """
    validated_df = materialize(verdicts(read_transactions(spark, transactions)))
    is_valid = F.col("status") == "ok"
    run_concurrently(
        spark,
        lambda: write_table(
            validated_df.filter(is_valid).select(*TXN_SCHEMA.names), f"{output}/events"
        ),
        lambda: write_table(validated_df.filter(~is_valid), f"{output}/quarantine"),
    )
    return validated_df.select(
        "event_id", "status", "bad_column", "labelled", "n_copies"
    )
