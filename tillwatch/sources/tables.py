"""Readers and writers for Parquet tables and small JSON or CSV summaries with declared schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from tillwatch.schema import TIMESTAMP

CHUNK_ROWS = 250_000


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def _types_match(actual: DataType, expected: DataType) -> bool:
    if expected == TIMESTAMP and isinstance(actual, TimestampNTZType):
        return True
    return actual.simpleString() == expected.simpleString()


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a Parquet table.

    Spark would fill a missing column with nulls, so the stored schema is validated first.
    """
    df = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual_types:
            raise SchemaMismatchError(f"{path} has no column {field.name}")
        if not _types_match(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise SchemaMismatchError(
                f"column {field.name} of {path} is {actual}, not {expected}"
            )
    return df.select(*schema.names)


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame. Using Arrow embeds the rows in the query plan as a local relation."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    rows: DataFrame,
    path: str,
    chunk_rows: int = CHUNK_ROWS,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write zstd-compressed Parquet files of at most `chunk_rows` rows, applying any additional writer `options`."""
    if chunk_rows < 1:
        raise ValueError(f"chunk_rows must be positive, not {chunk_rows}")
    writer = rows.write.options(
        compression="zstd",
        maxRecordsPerFile=chunk_rows,
        partitionOverwriteMode="static",
    )
    writer.options(**options or {}).parquet(
        path, mode=mode, partitionBy=list(partition_by) or None
    )


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_summary(summary_df: DataFrame, path: str) -> None:
    """Write summary rows as a single JSON Lines file, preserving nulls and infinities."""
    summary_df.repartition(1).write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a summary written by `write_json_summary`, failing if it is missing or malformed."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_csv(summary_df: DataFrame, path: str) -> None:
    """Write summary rows as CSV with a header."""
    summary_df.write.mode("overwrite").csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by `write_csv`, validating its header against the schema."""
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
