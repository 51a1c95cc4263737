"""Shared Spark helpers for corpus operators: document keys, Arrow UDFs, aggregation, materialization and joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwatch.llm.arrays import CHUNK_BYTES, byte_lengths, chunk_by_size
from tillwatch.operators.joins import MAX_BROADCAST_ROWS
from tillwatch.runtime import new_temp_path
from tillwatch.sources import files

KEY = ["id", "variant"]

_LAST_ID = 2**63 - 1
_SALTS = 1024
_TOTAL_BLOCKS = 256
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def key_columns() -> list[Column]:
    """Return the non-null `KEY` columns that identify and order documents.

    Documents are ordered by `doc_id`, nulls last, and then by a hash of the text. Rows with the same id and text
    are the same document, while rows that share only the id are distinct documents.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.xxhash64("text").alias("variant"),
    ]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split excluded from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying `kernel` to chunks of about `chunk_bytes`. Texts are never split."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk])
                for chunk in chunk_by_size(byte_lengths(texts), chunk_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)


def aggregate_array_sum(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate `rows` into a fixed-shape integer array, calling `accumulate` to add each batch in place.

    Each task builds a partial array, and these are summed block by block on the executors. Integer sums do not
    depend on how the rows were partitioned.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(total, batch)
        yield _blocks_to_batch(
            dict(enumerate(np.array_split(total.ravel(), _TOTAL_BLOCKS)))
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for idx, values in zip(
                batch["block"].to_pylist(), batch["values"], strict=True
            ):
                blocks[idx] = blocks.get(idx, 0) + np.frombuffer(
                    values.as_py(), np.int64
                )
        yield _blocks_to_batch(blocks)

    schema = "block int, values binary"
    result = np.zeros(shape, np.int64)
    block_views = np.array_split(result.reshape(-1), _TOTAL_BLOCKS)
    for idx, values in (
        rows.mapInArrow(sum_partition, schema)
        .repartition("block")
        .mapInArrow(merge, schema)
        .collect()
    ):
        block_views[idx][:] = np.frombuffer(values, np.int64)
    return result


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {idx: values.tobytes() for idx, values in blocks.items() if values.any()}
    return pa.record_batch(
        {
            "block": pa.array(nonzero, pa.int32()),
            "values": pa.array(nonzero.values(), pa.binary()),
        }
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame` as Parquet in the shared temp directory and release its shuffle files immediately."""
    path = new_temp_path(frame.sparkSession, purpose)
    _intermediate_paths.get([]).append(path)
    return _materialize_at(frame, path)


def materialize_with_cleanup(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created with `stored`."""
    context_token = _intermediate_paths.set(paths := [])
    try:
        frame = build()
    finally:
        _intermediate_paths.reset(context_token)
    result = stored(frame, purpose)
    for path in paths:
        files.delete_dir(frame.sparkSession, path)
    return result


@contextmanager
def scratch(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `frame` as a temporary table that is deleted on exit. Results must not read it afterwards."""
    path = new_temp_path(frame.sparkSession, purpose)
    try:
        yield _materialize_at(frame, path)
    finally:
        files.delete_dir(frame.sparkSession, path)


def _materialize_at(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    original_setting = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_CLEANUP_SETTING, original_setting)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(lookup: DataFrame, n_values: int) -> DataFrame:
    """Hint a broadcast join if `n_values`, the count of fixed-size values in `lookup`, is small, else sort-merge."""
    return (
        F.broadcast(lookup) if n_values <= MAX_BROADCAST_ROWS else lookup.hint("merge")
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left join `rows` to `lookup`, which has one row per key, salting the join key to spread skew across tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys cost nothing extra.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(_SALTS)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")
