"""Report Spark's own progress metrics for each micro-batch, without running a job or scanning the state."""

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)
from pyspark.sql.types import MapType

from tillwatch.schema import LONG, STRING, layout
from tillwatch.sources import files
from tillwatch.sources.tables import read_json_summary

logger = logging.getLogger(__name__)

_COUNT_MAP_TYPE = MapType(STRING, LONG)

# `duration_ms` is keyed by trigger phase, and `tracked` holds each stateful operator's key count after the batch.
# `rows_too_late` counts rows dropped by the watermark, and `repeats_met` counts rows dropped by `dropDuplicates`.
BATCH_REPORT_SCHEMA = layout(
    batch=LONG,
    started_at=STRING,
    duration_ms=_COUNT_MAP_TYPE,
    observed=_COUNT_MAP_TYPE,
    tracked=_COUNT_MAP_TYPE,
    state_bytes=LONG,
    rows_too_late=LONG,
    repeats_met=LONG,
)

_LAST_EVENT_TIMEOUT_SEC = 30


class _BatchReporter(StreamingQueryListener):
    """Writes one report for each batch of the query with the given name."""

    def __init__(
        self,
        spark: SparkSession,
        query_name: str,
        output: str,
        operators: Sequence[str],
    ):
        self._session = spark
        self._query_name = query_name
        self._output = output
        self._operators = operators
        self.run_id = None
        self.has_ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self.run_id or "addBatch" not in progress.durationMs:
            return
        # Spark lists the operators in sink-to-source order.
        state_operators = progress.stateOperators[::-1]
        key_counts = {
            name: op.numRowsTotal for name, op in zip(self._operators, state_operators)
        }
        observed_metrics = dict(progress.observedMetrics)
        for name in key_counts.keys() & observed_metrics.keys():
            (observed_count,) = observed_metrics.pop(name)
            if key_counts[name]:
                key_counts[name] = (
                    self._tracked_before(progress.batchId, name)
                    if observed_count is None
                    else observed_count
                )
        report = {
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "duration_ms": dict(progress.durationMs),
            "observed": {
                name: n
                for row in observed_metrics.values()
                for name, n in row.asDict().items()
            },
            "tracked": key_counts,
            "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
            "rows_too_late": sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ),
            "repeats_met": sum(
                op.customMetrics.get("numDroppedDuplicateRows", 0)
                for op in state_operators
            ),
        }
        files.write_metadata(
            self._session, f"{self._output}/batches/{progress.batchId}.json", report
        )
        logger.info("%s: %s", self._output, report)

    def _tracked_before(self, batch_id: int, operator_name: str) -> int | None:
        """Return the operator's key count from the previous batch report, if available.

        An operator that counts its own entities emits no count in a batch that does not touch it.
        """
        report = files.try_read_metadata(
            self._session, f"{self._output}/batches/{batch_id - 1}.json"
        )
        return report["tracked"].get(operator_name) if report else None

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run_id:
            self.has_ended.set()


@contextmanager
def reporting(
    spark: SparkSession, query_name: str, output: str, operators: Sequence[str]
) -> Iterator[None]:
    """Log a report for each batch of a query and write it under `batches` in `output`.

    The query must start and stop within this context. `operators` names its stateful operators in source-to-sink order.
    """
    reporter = _BatchReporter(spark, query_name, output, operators)
    spark.streams.addListener(reporter)
    try:
        yield
    finally:
        # Listener events arrive on a separate thread, so wait for the termination event, which comes last.
        if reporter.run_id is not None:
            reporter.has_ended.wait(_LAST_EVENT_TIMEOUT_SEC)
        spark.streams.removeListener(reporter)


def batch_reports(spark: SparkSession, output: str) -> DataFrame:
    """Return the durations and state key counts for each batch of the stream that writes to `output`."""
    return read_json_summary(spark, f"{output}/batches", BATCH_REPORT_SCHEMA).orderBy(
        "batch"
    )
