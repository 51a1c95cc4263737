"""Helpers for reading file streams, configuring sinks and running streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.sources import files
from tillwatch.sources.tables import CHUNK_ROWS, read_table
from tillwatch.streaming.progress import reporting

# Name of a job's main query. Each query in a job has its own checkpoint subdirectory, named after the query.
MAIN_QUERY_NAME = "query"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_INTERVAL_SEC = 0.2

# Without this, shuffle files from completed batches stay on disk until the driver happens to run garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """Batch size and trigger interval. Without an interval, a stream processes all available input and stops.

    A stream with keyed state splits each batch into `slices`, and a task holds one slice. Its state is spread over
    `partitions`, which is fixed for the life of the checkpoint. Both default to the session's shuffle partitions.

    With `key_groups`, also fixed, users and merchants are hashed into that many state values. This is much cheaper
    when a batch touches a large share of the keys. Otherwise each key has its own value, which suits low volumes.
    """

    files_per_batch: int = 64
    interval_sec: int | None = None
    slices: int | None = None
    partitions: int | None = None
    key_groups: int | None = None

    @property
    def state_layout(self) -> dict[str, int]:
        """The settings that determine how history state is stored."""
        return {"key_groups": self.key_groups} if self.key_groups else {}

    def n_partitions(self, spark: SparkSession) -> int:
        """Return the partition count, defaulting to the session's shuffle partitions."""
        return self.partitions or int(spark.conf.get(_PARTITIONS_SETTING))

    def n_slices(self, spark: SparkSession) -> int:
        """Return the slice count, defaulting to the partition count."""
        return self.slices or self.n_partitions(spark)


AVAILABLE_NOW = MicroBatchConfig()


@dataclass(frozen=True)
class BatchMetadataStore:
    """Stores per-batch metadata in two alternating files, since a batch only needs the previous batch's metadata."""

    spark: SparkSession
    folder: str
    at_start: dict[str, Any]

    def read(self, batch: int) -> dict[str, Any]:
        """Return the metadata for one of the last two batches, or `at_start` if `batch` is negative."""
        return (
            files.read_metadata(self.spark, f"{self.folder}/{batch % 2}.json")
            if batch >= 0
            else self.at_start
        )

    def write(self, batch: int, metadata: dict[str, Any]) -> None:
        """Record the stream's progress after `batch`."""
        files.write_metadata(self.spark, f"{self.folder}/{batch % 2}.json", metadata)


def read_stream(
    spark: SparkSession, source_dir: str, schema: StructType, pace: MicroBatchConfig
) -> DataFrame:
    """Stream a directory's Parquet files, oldest first. One existing file, if any, is validated against the schema."""
    for path in files.glob_paths(spark, f"{source_dir}/*.parquet", limit=1):
        read_table(spark, path, schema)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(source_dir)
    )


def get_query_checkpoint_path(
    checkpoint: str, query_name: str = MAIN_QUERY_NAME
) -> str:
    """Return the path of a query's offsets and operator state within a job's checkpoint directory."""
    return f"{checkpoint}/{query_name}"


def pin_settings(spark: SparkSession, checkpoint: str, **settings: object) -> None:
    """Record the settings that a checkpoint's state depends on, and raise if it is resumed with different ones."""
    path = f"{checkpoint}/settings.json"
    if not files.exists(spark, get_query_checkpoint_path(checkpoint)):
        files.write_metadata(spark, path, settings)
    elif (pinned := files.read_metadata(spark, path)) != settings:
        raise ValueError(
            f"{checkpoint} was started with {pinned} and cannot be resumed with {settings}"
        )


def appending(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build a zstd Parquet file sink. Its metadata log exposes each batch to readers atomically and exactly once."""
    return rows.writeStream.format("parquet").options(
        path=path, compression="zstd", maxRecordsPerFile=CHUNK_ROWS
    )


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    pace: MicroBatchConfig,
    output: str | None = None,
) -> None:
    """Call `handle` with each micro-batch and its id. An unfinished batch is reprocessed on restart."""
    run_queries(
        stream.sparkSession,
        {MAIN_QUERY_NAME: stream.writeStream.foreachBatch(handle)},
        checkpoint,
        pace,
        output,
    )


def run_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint: str,
    pace: MicroBatchConfig,
    output: str | None = None,
    operators: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Run a job's named queries concurrently until they finish or are stopped. If one fails, all are stopped.

    With `output`, the main query's batch reports are written there, including key counts for its stateful `operators`.
    `defaults` supplies values for Spark settings that are not set in the session.
    """
    is_available_now = pace.interval_sec is None
    trigger = (
        {"availableNow": True}
        if is_available_now
        else {"processingTime": f"{pace.interval_sec} seconds"}
    )
    with ExitStack() as stack:
        active_queries = []
        if output:
            writers[MAIN_QUERY_NAME].queryName(checkpoint)
            stack.enter_context(reporting(spark, checkpoint, output, operators))
        with _stream_settings(spark, pace, _STATE_DEFAULTS | dict(defaults or {})):
            for name, writer in writers.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=get_query_checkpoint_path(checkpoint, name)
                    )
                )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SEC)
            ]


@contextmanager
def _stream_settings(
    spark: SparkSession, pace: MicroBatchConfig, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply the configured partition count and any unset `defaults` to queries started within this context."""
    with _start_lock:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (*defaults, _PARTITIONS_SETTING)
        }
        effective_conf = {
            name: original_conf[name] or value for name, value in defaults.items()
        }
        for name, value in (
            effective_conf | {_PARTITIONS_SETTING: pace.n_partitions(spark)}
        ).items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
