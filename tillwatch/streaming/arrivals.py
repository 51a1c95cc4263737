"""Validation, deduplication and progress tracking for a stream of raw payments.

Payments are expected in `event_id` order, with only duplicates arriving out of order. A row is therefore new if and
only if its ID exceeds all IDs from earlier batches, so a high-water mark replaces an unbounded set of seen IDs. Valid
rows at or below the mark are quarantined as 'repeat' and counted in the progress report, which exposes any source
that violates the ordering.
"""

import logging
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.validity import is_valid_payment
from tillwatch.runtime import cached
from tillwatch.schema import LONG, STRING, TXN_SCHEMA, layout
from tillwatch.sources import files
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.payments import verdicts
from tillwatch.streaming.runner import BatchMetadataStore

logger = logging.getLogger(__name__)

# Name of the audit query that writes the quarantine and progress reports alongside a job's main query.
LEDGER = "ledger"

QUARANTINE_SCHEMA = layout(TXN_SCHEMA, status=STRING, bad_column=STRING, n_copies=LONG)

_FIGURES = (
    "sum(n_copies) AS read",
    "sum(if(status NOT IN ('ok', 'repeat'), n_copies, 0)) AS rejected",
    "sum(if(status = 'repeat', n_copies, 0)) AS behind",
    "count_if(status = 'ok') AS events",
    "count_if(status = 'ok' AND is_fraud = 1) AS frauds",
    "max(if(status = 'ok', event_id, null)) AS last_id",
    "max(if(status = 'ok', ts, null)) AS clock",
)
_COUNTED_COLUMNS = ("event_id", "ts", "is_fraud")


@dataclass(frozen=True)
class BatchProgress:
    """Metrics for one micro-batch, and the stream's cumulative progress after it.

    `rows_behind` counts valid rows at or below the previous high-water mark, and `clock` is the maximum `ts` so far.
    """

    batch: int = -1
    rows_read: int = 0
    rows_rejected: int = 0
    rows_behind: int = 0
    n_events: int = 0
    events_per_sec: float = 0.0
    events_so_far: int = 0
    fraud_so_far: int = 0
    last_event_id: int | None = None
    clock: float | None = None


class EventBatch(NamedTuple):
    """The new, deduplicated events of a micro-batch, with the progress before and after it."""

    events: DataFrame
    before: BatchProgress
    after: BatchProgress

    @property
    def batch(self) -> int:
        """The batch ID."""
        return self.after.batch


BatchHandler = Callable[[EventBatch], None]


def read_progress(spark: SparkSession, output: str, batch: int) -> BatchProgress:
    """Read the progress report for a batch."""
    return BatchProgress(
        **files.read_metadata(spark, f"{output}/progress/{batch}.json")
    )


def validate_batch(rows: DataFrame, last_event_id: Column) -> DataFrame:
    """Validate a batch with `verdicts`, marking valid rows at or below `last_event_id` as 'repeat'."""
    is_duplicate = (F.col("status") == "ok") & (F.col("event_id") <= last_event_id)
    return verdicts(rows).withColumn(
        "status", F.when(is_duplicate, "repeat").otherwise(F.col("status"))
    )


def _zero_unused_columns(rows: DataFrame, last_event_id: Column) -> DataFrame:
    """For new events, zero the columns the metrics do not use, to reduce shuffle size during deduplication."""
    is_new = is_valid_payment() & (
        last_event_id.isNull() | (F.col("event_id") > last_event_id)
    )
    unused_columns = [name for name in rows.columns if name not in _COUNTED_COLUMNS]
    return rows.withColumns(
        {name: F.when(is_new, 0).otherwise(F.col(name)) for name in unused_columns}
    )


def payment_step(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    rows: DataFrame,
    batch: int,
    handle: BatchHandler | None = None,
) -> None:
    """Append a batch's invalid and previously seen rows to `quarantine`, and report metrics to the log and `progress`.

    The metrics are observed during the quarantine write, so both share one Spark job. The optional `handle` callback
    then receives the `EventBatch`. It must be idempotent, since a batch may be replayed.
    """
    start_time = time.perf_counter()
    metadata_store = BatchMetadataStore(spark, f"{checkpoint}/progress", {})
    before = BatchProgress(**metadata_store.read(batch - 1))
    observation = Observation()
    quarantine_table = BatchTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    rows = rows.to(TXN_SCHEMA)
    high_water_mark = F.lit(before.last_event_id)
    with (
        cached(validate_batch(rows, high_water_mark))
        if handle
        else nullcontext(
            validate_batch(_zero_unused_columns(rows, high_water_mark), high_water_mark)
        )
    ) as validated_df:
        quarantine_table.write(
            validated_df.observe(observation, *map(F.expr, _FIGURES)).filter(
                "status != 'ok'"
            ),
            batch,
        )
        after = _advance_progress(observation.get, before)
        if handle:
            handle(
                EventBatch(
                    validated_df.filter("status = 'ok'").to(TXN_SCHEMA), before, after
                )
            )
    after = replace(
        after, events_per_sec=after.n_events / (time.perf_counter() - start_time)
    )
    metadata_store.write(batch, asdict(after))
    files.write_metadata(spark, f"{output}/progress/{batch}.json", asdict(after))
    logger.info("%s: %s", output, after)


def ledger(payments_df: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Build a stream writer that runs `payment_step` on every micro-batch of raw payments."""
    return payments_df.writeStream.foreachBatch(
        partial(payment_step, payments_df.sparkSession, output, checkpoint)
    )


def _advance_progress(metrics: dict[str, Any], before: BatchProgress) -> BatchProgress:
    return BatchProgress(
        batch=before.batch + 1,
        rows_read=metrics["read"] or 0,
        rows_rejected=metrics["rejected"] or 0,
        rows_behind=metrics["behind"] or 0,
        n_events=metrics["events"],
        events_so_far=before.events_so_far + metrics["events"],
        fraud_so_far=before.fraud_so_far + metrics["frauds"],
        last_event_id=highest(before.last_event_id, metrics["last_id"]),
        clock=highest(before.clock, metrics["clock"]),
    )


def highest(*marks: float | None) -> float | None:
    """Return the maximum of the non-null values, or None if there are none."""
    return max((value for value in marks if value is not None), default=None)
