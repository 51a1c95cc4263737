"""Replay a stored table as a stream, for backfills and test runs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime import new_temp_path
from tillwatch.sources import files
from tillwatch.streaming.groups import compute_group_count
from tillwatch.streaming.runner import MicroBatchConfig

MIN_BATCHES = 3
ROWS_PER_FILE = 500_000
MAX_FILES_PER_CORE = 4
ROWS_PER_SLICE = 32_768
# Once every core has a slice, slices grow to this size before more are added.
MAX_ROWS_PER_SLICE = 131_072
MIN_ROWS_PER_PARTITION = 4096


def replay(
    rows: DataFrame, order: str, folder: str, min_batches: int = MIN_BATCHES
) -> MicroBatchConfig:
    """Write all rows to a new `folder` so that a file stream reads them in ascending `order`.

    Returns a config that yields about `min_batches` batches, or more for a large table. Duplicates
    of a row may be split across adjacent batches, so heavy duplication cannot produce an oversized batch.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    n_files = max(min_batches, math.ceil(n_rows / ROWS_PER_FILE))
    n_cores = spark.sparkContext.defaultParallelism
    files_per_batch = min(n_files // min_batches, MAX_FILES_PER_CORE * n_cores)
    n_batches = math.ceil(n_files / files_per_batch)
    indexed_df = rows.withColumn("_copy", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        n_batches * files_per_batch, order, "_copy"
    ).select(rows.columns)

    # The file source reads files by modification time, oldest first.
    if files.can_be_dated(spark, f"{folder}/_clock"):
        partitioned_df.write.parquet(folder, "append")
        part_files = files.glob_paths(spark, f"{folder}/part-*")
        files.set_sequential_mtimes(
            spark, sorted(part_files, key=lambda path: (len(path), path))
        )
    else:
        _write_batch_by_batch(partitioned_df, folder, n_batches, files_per_batch)
    n_slices, max_partitions = (
        max(2, math.ceil(n_rows / n_batches / size))
        for size in (ROWS_PER_SLICE, MIN_ROWS_PER_PARTITION)
    )
    n_slices = min(
        n_slices,
        max(2, n_cores * math.ceil(n_rows / n_batches / n_cores / MAX_ROWS_PER_SLICE)),
    )
    # Even one partition beyond the core count would make every stateful stage wait for a second wave of tasks.
    n_partitions = min(max_partitions, n_cores * max(1, files_per_batch // n_cores))
    return MicroBatchConfig(
        files_per_batch,
        slices=n_slices,
        partitions=n_partitions,
        key_groups=compute_group_count(n_rows),
    )


def _write_batch_by_batch(
    partitioned_df: DataFrame, folder: str, n_batches: int, files_per_batch: int
) -> None:
    """Stage the batches, then write them sequentially with the same number of files each.

    This is the fallback for file systems where modification times cannot be set.
    """
    spark = partitioned_df.sparkSession
    staging_path = new_temp_path(partitioned_df.sparkSession, "replay")
    batched_df = partitioned_df.withColumn(
        "batch", F.floor(F.spark_partition_id() / files_per_batch)
    )
    batched_df.write.parquet(staging_path, partitionBy="batch")
    staged_df = spark.read.schema(batched_df.schema).parquet(staging_path)
    for batch_id in range(n_batches):
        batch_df = staged_df.filter(F.col("batch") == batch_id).drop("batch")
        (
            batch_df.repartition(files_per_batch)
            if files_per_batch > 1
            else batch_df.coalesce(1)
        ).write.parquet(folder, "append")
        files.wait_for_mtime_change(spark, f"{staging_path}/_clock")
    files.delete_dir(spark, staging_path)
