"""Readers and validation for card transactions and authorization requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.validity import is_labelled, is_valid_payment, payment_fault
from tillwatch.schema import REQUEST_SCHEMA, TXN_SCHEMA
from tillwatch.sources.tables import read_table


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a transaction table, validating its schema against the nine declared columns."""
    return read_table(spark, path, TXN_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of authorization requests (transactions without a label)."""
    return read_table(spark, path, REQUEST_SCHEMA)


def filter_valid_payments(df: DataFrame) -> DataFrame:
    """Return the rows that are valid for feature computation.

    Duplicates are retained: downstream operators drop them during a shuffle they already require.
    """
    return df.filter(is_valid_payment())


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with `status` and `bad_column`."""
    return df.withColumns(payment_fault()).filter(F.col("status") != "ok")


def verdicts(transactions: DataFrame) -> DataFrame:
    """Return each distinct row with its validation result, a `labelled` flag and its occurrence count `n_copies`."""
    row_counts_df = transactions.groupBy(*transactions.columns).agg(
        F.count("*").alias("n_copies")
    )
    return row_counts_df.withColumns(
        payment_fault() | {"labelled": F.coalesce(is_labelled(), F.lit(False))}
    )
