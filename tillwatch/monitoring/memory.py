"""Executor memory usage of a workload, including Python workers, as reported by Linux."""

import os
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The JVM returns freed heap to the OS asynchronously.
_RELEASE_SEC = 0.5


def measure_peak_memory[T](
    spark: SparkSession, workload: Callable[[], T]
) -> tuple[T, float | None]:
    """Run `workload` and return its result with the largest executor's peak RSS in MB (None if not on Linux).

    A full GC first makes each JVM release the heap left over from earlier jobs. The JVM then retains what it allocates
    until the next full GC, so its size right after the workload is that workload's peak.
    """
    _one_row_per_core(spark).select(
        F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()
    time.sleep(_RELEASE_SEC)
    result = workload()
    return (
        result,
        _one_row_per_core(spark)
        .mapInArrow(_probe_memory, "mb double")
        .agg(F.max("mb"))
        .first()[0],
    )


def _one_row_per_core(spark: SparkSession) -> DataFrame:
    n_cores = spark.sparkContext.defaultParallelism
    return spark.range(n_cores, numPartitions=n_cores)


def _probe_memory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        yield pa.record_batch({"mb": pa.array([_executor_memory_mb()], pa.float64())})


def _executor_memory_mb() -> float | None:
    """Return the total anonymous RSS in MB of this process's ancestor JVM and all of that JVM's descendants."""
    processes = {}
    for path in Path("/proc").glob("[0-9]*/status"):
        with suppress(OSError):
            fields = (
                line.split() for line in path.read_text(errors="replace").splitlines()
            )
            processes[path.parent.name] = {
                tokens[0]: tokens[1] for tokens in fields if len(tokens) > 1
            }

    def get_ancestry(pid: str) -> list[str]:
        return [pid, *get_ancestry(processes[pid]["PPid:"])] if pid in processes else []

    jvm_pid = next(
        (
            pid
            for pid in get_ancestry(str(os.getpid()))
            if processes[pid]["Name:"] == "java"
        ),
        None,
    )
    rss_kb = [
        int(status.get("RssAnon:", 0))
        for pid, status in processes.items()
        if jvm_pid in get_ancestry(pid)
    ]
    return sum(rss_kb) / 1024 if rss_kb else None


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
