"""Helpers for building small test tables and comparing results with DuckDB or plain Python."""

import math
import os
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schema import TXN_SCHEMA

START_TS = 1_741_000_000.0


def make_payment(
    event_id: int,
    ts: float,
    user_id: int = 1,
    merchant_id: int = 1,
    amount: float = 10.0,
    **overrides,
) -> dict:
    """Build a transaction record, using defaults for unspecified fields."""
    fields = {
        "event_id": event_id,
        "ts": ts,
        "user_id": user_id,
        "merchant_id": merchant_id,
        "amount": amount,
    }
    return (
        fields | {"lat": 40.0, "lon": -74.0, "device_id": 1, "is_fraud": 0} | overrides
    )


def make_edge_case_payments(
    count: int, seed: int = 0, users: int = 12, merchants: int = 6
) -> list[dict]:
    """Generate valid transactions in arrival order, with hot keys, refunds, and tied, late or unset timestamps."""
    rng = random.Random(seed)
    current_ts = START_TS
    event_id = -50
    rows = []
    for _ in range(count):
        current_ts += rng.choices(
            [0, 1, 60, 300, 3600, 86_400, 300_000], [20, 40, 20, 10, 5, 1, 0.3]
        )[0]
        event_id += rng.choice([2, 3, 10**9])
        user_id = rng.choice([0, rng.randrange(users), rng.randrange(users)])
        amount = rng.choices(
            [round(rng.lognormvariate(3, 1), 2), 0.0, -0.5, 999_999.99], [90, 4, 4, 1]
        )[0]
        rows.append(
            make_payment(
                event_id,
                rng.choices(
                    [
                        current_ts,
                        current_ts - 300,
                        current_ts - 600,
                        current_ts - 90_000,
                        0.0,
                        -1.0,
                    ],
                    [85, 5, 4, 4, 1, 1],
                )[0],
                user_id,
                rng.choice([2**62, rng.randrange(merchants)]),
                19.99 if user_id == 1 else amount,
                lat=rng.choices([40.0, 40.1, -33.9, 151.2], [70, 20, 8, 2])[0],
                lon=rng.choices([-74.0, 179.9, -179.9], [90, 5, 5])[0],
                device_id=rng.choices([1, -(2**63)], [9, 1])[0],
                is_fraud=rng.choices([0, 1, None, -1], [75, 20, 3, 2])[0],
            )
        )
    return rows


def create_arrow_table(
    rows: Iterable[Mapping], schema: StructType = TXN_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = TXN_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[Mapping], schema: StructType = TXN_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_stream_file(
    source_dir: Path, rows: Iterable[Mapping], schema: StructType = TXN_SCHEMA
) -> None:
    """Write the next Parquet file to a streaming source directory."""
    file_index = len(list(source_dir.glob("*.parquet")))
    path = write_rows(source_dir / f"{file_index:04d}.parquet", rows, schema)
    os.utime(path, (START_TS + file_index, START_TS + file_index))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables. Explicit broadcast hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def _sort_key(value: object) -> tuple:
    return (
        value is None,
        value != value,
        0 if value is None or isinstance(value, list | dict) else value,
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping], tolerance=1e-9
) -> None:
    """Assert that the rows match on the columns of `expected`, ignoring row order."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []

    def sort_rows(rows: Sequence[Mapping]) -> list[Mapping]:
        return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: actual_row[name]
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"found {mismatches} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame matches the query's schema and rows. Floats may differ in their last digit."""
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    has_floats = any(dtype == "float" for _, dtype in actual.dtypes)
    assert_same_rows(actual, expected.to_pylist(), 2e-7 if has_floats else 1e-9)
