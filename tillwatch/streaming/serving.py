"""Serve streams of authorization requests: feature lookups from live state, or model scoring from a state snapshot."""

import time
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.definitions import DEFAULT_LIMITS, HistoryLimits
from tillwatch.features.store import StateTables
from tillwatch.features.vector import interleave
from tillwatch.functions.arithmetic import safe_divide
from tillwatch.jobs.serving import frozen_features, scored
from tillwatch.model.registry import load_model
from tillwatch.monitoring.latency import stage_percentiles
from tillwatch.runtime import cached
from tillwatch.schema import (
    DOUBLE,
    FEATURE_SCHEMA,
    FLOAT,
    INT,
    LONG,
    REQUEST_SCHEMA,
    ROUNDED_SCHEMA,
    TXN_SCHEMA,
    layout,
)
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.payments import filter_valid_payments
from tillwatch.streaming.arrivals import (
    QUARANTINE_SCHEMA,
    EventBatch,
    highest,
    validate_batch,
    payment_step,
)
from tillwatch.streaming.live import EndOfInputSignal, live_lookups
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    BatchMetadataStore,
    MicroBatchConfig,
    pin_settings,
    read_stream,
    run_batches,
)

# Minimum number of batches for a replay that measures latency percentiles.
TIMED_BATCHES = 8

SERVED_SCHEMA = layout(ROUNDED_SCHEMA, score=FLOAT)
TIMING_SCHEMA = layout(call_id=LONG, feat_ms=DOUBLE, score_ms=DOUBLE, e2e_ms=DOUBLE)


def stream_lookups(
    spark: SparkSession,
    transactions: str,
    requests: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    request_files_per_batch: int | None = None,
    end_of_input: bool = False,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each request's features to `answers`, computed from exactly the transactions with a smaller `event_id`.

    Either source may run ahead, so a row is buffered until both have reached its id; setting
    `request_files_per_batch` separately keeps that buffer small. With `end_of_input`, requests still
    buffered once both sources are exhausted are flushed as well. This is irreversible: the checkpoint
    then rejects further input.
    """
    requests_df = read_stream(
        spark,
        requests,
        REQUEST_SCHEMA,
        MicroBatchConfig(request_files_per_batch or pace.files_per_batch),
    )
    payments = interleave(
        read_stream(spark, transactions, TXN_SCHEMA, pace), requests_df
    )
    end_signal = EndOfInputSignal(spark, checkpoint)
    quarantine = BatchTable(
        spark, f"{output}/quarantine", layout(QUARANTINE_SCHEMA, is_transaction=INT)
    )
    is_accepted = F.col("status") == "ok"
    is_transaction = F.col("is_transaction") == 1
    source_filters = {"transactions": is_transaction, "requests": ~is_transaction}
    max_id_exprs = [
        F.max(F.when(is_accepted & is_source, F.col("event_id"))).alias(source)
        for source, is_source in source_filters.items()
    ]
    high_water_store = BatchMetadataStore(
        spark, f"{checkpoint}/marks", dict.fromkeys(source_filters)
    )

    def update_ledger(batch_df: DataFrame, batch_id: int) -> None:
        end_signal.refuse_if_announced()
        high_water_marks = high_water_store.read(batch_id - 1)
        observation = Observation()
        validated_df = validate_batch(
            batch_df,
            F.when(is_transaction, high_water_marks["transactions"]).otherwise(
                high_water_marks["requests"]
            ),
        )
        quarantine.write(
            validated_df.observe(observation, *max_id_exprs).filter(~is_accepted),
            batch_id,
        )
        high_water_store.write(
            batch_id,
            {
                source: highest(high_water_marks[source], observation.get[source])
                for source in source_filters
            },
        )

    pin_settings(spark, checkpoint, **asdict(limits), **pace.state_layout)
    stream = live_lookups(
        end_signal.joined_to(filter_valid_payments(payments)),
        pace.n_slices(spark),
        limits,
        pace.key_groups,
    )
    stream = stream.transform(lambda df: df.to(FEATURE_SCHEMA))
    run_stream = partial(
        stream.append_to,
        "answers",
        output,
        checkpoint,
        pace,
        payments.writeStream.foreachBatch(update_ledger),
    )
    answers_df = run_stream()
    return run_stream() if end_of_input and end_signal.announce() else answers_df


def get_serving_tables(
    spark: SparkSession, output: str
) -> tuple[BatchTable, BatchTable]:
    """Return the `served` and `timings` tables that `stream_serving` writes."""
    return BatchTable(spark, f"{output}/served", SERVED_SCHEMA), BatchTable(
        spark, f"{output}/timings", TIMING_SCHEMA
    )


def stream_serving(
    spark: SparkSession,
    requests: str,
    state: str,
    model: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score a stream of requests against saved state, and return a single-row latency summary.

    Appends scored requests to `served` and their latencies to `timings`. Each request waits for its whole batch.
    `feat_ms` covers the time from the batch's trigger, through reading, validation and deduplication, until the
    features are computed; `score_ms` covers the remaining time until the result is readable.
    """
    scorer = load_model(spark, model)
    state_tables = StateTables.saved(spark, state)
    served_table, timings_table = get_serving_tables(spark, output)

    def score_batch(triggered_ms: float, event_batch: EventBatch) -> None:
        with cached(
            frozen_features(
                event_batch.events,
                state_tables,
                event_batch.after.n_events,
                has_copies=False,
            )
        ) as features:
            features.count()
            feat_ms = 1000 * time.time() - triggered_ms
            served_table.write(scored(features, scorer), event_batch.batch)
            e2e_ms = 1000 * time.time() - triggered_ms
        latency_cols = {
            "feat_ms": F.lit(feat_ms),
            "score_ms": F.lit(e2e_ms - feat_ms),
            "e2e_ms": F.lit(e2e_ms),
        }
        timings_table.write(
            event_batch.events.withColumns(
                {"call_id": F.col("event_id")} | latency_cols
            ),
            event_batch.batch,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (triggered_ms,) = batch_df.select("triggered_ms").first() or [0]
        payment_step(
            spark,
            output,
            checkpoint,
            batch_df,
            batch_id,
            partial(score_batch, triggered_ms),
        )

    # In a streaming query, `current_timestamp` returns the batch's trigger time.
    trigger_time_col = F.unix_millis(F.current_timestamp()).alias("triggered_ms")
    requests_df = read_stream(spark, requests, REQUEST_SCHEMA, pace).select(
        "*", trigger_time_col
    )
    run_batches(requests_df, process_batch, checkpoint, pace, output)

    timings_df = timings_table.read_numbered(timings_table.batches())
    batch_stats = timings_df.groupBy("batch").agg(
        F.count("*").alias("requests"), F.max("e2e_ms").alias("ms")
    )
    totals = batch_stats.agg(
        F.struct(
            F.coalesce(F.sum("requests"), F.lit(0)).alias("n_requests"),
            F.count("*").alias("n_batches"),
            safe_divide(1000 * F.sum("requests"), F.sum("ms")).alias(
                "requests_per_sec"
            ),
        )
    )
    percentiles = stage_percentiles(timings_df, has_copies=False)
    return percentiles.withColumn("totals", totals.scalar()).select(
        "totals.*", *percentiles.columns
    )
