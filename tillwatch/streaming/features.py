"""Feature computation, scoring and alerting on the transaction stream, in arrival or event-time order.

Besides its output table, each job writes the `quarantine` and `progress` audit outputs, and Spark's own metrics under
`batches`.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    FEATURES,
    Feature,
    HistoryLimits,
    select_features,
)
from tillwatch.features.retention import IDLE_LIMIT_SEC
from tillwatch.features.store import StateTables
from tillwatch.features.vector import offline_rows
from tillwatch.functions.clock import MINUTE
from tillwatch.functions.rules import (
    DEFAULT_RULES,
    RULE_FEATURES,
    RuleThresholds,
    flag_count,
    matched_patterns,
)
from tillwatch.model.boosting import with_score
from tillwatch.model.registry import load_model
from tillwatch.monitoring.traffic import with_lateness
from tillwatch.schema import DOUBLE, FEATURE_SCHEMA, LONG, STRING, TXN_SCHEMA, layout
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.buckets import DEFAULT_BUCKETS
from tillwatch.sources.payments import filter_valid_payments
from tillwatch.streaming.arrivals import EventBatch, ledger, payment_step
from tillwatch.streaming.live import (
    EndOfInputSignal,
    live_features,
    live_features_in_event_time,
)
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    pin_settings,
    read_stream,
    run_batches,
)

MAX_LATENESS_SEC = 10 * MINUTE

ALERT_SCHEMA = layout(
    event_id=LONG,
    ts=DOUBLE,
    user_id=LONG,
    merchant_id=LONG,
    amount=DOUBLE,
    patterns=ArrayType(STRING),
)


def _append_in_arrival_order(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig,
    limits: HistoryLimits,
    table_name: str,
    transform_fn: Callable[[DataFrame], DataFrame],
    features: Mapping[str, Feature] = FEATURES,
    idle_limit_sec: float | None = None,
    tracked_apart: bool = False,
) -> DataFrame:
    """Compute features for new events, apply `transform_fn`, append the result to the table, and return the table."""
    payments_df = read_stream(spark, source, TXN_SCHEMA, pace)
    state_options = {
        "idle_limit_sec": idle_limit_sec,
        "tracked_apart": tracked_apart,
    } | pace.state_layout
    pin_settings(spark, checkpoint, **state_options, **asdict(limits))
    feature_stream = live_features(
        filter_valid_payments(payments_df),
        pace.n_slices(spark),
        features,
        limits,
        **state_options,
    )
    return feature_stream.transform(transform_fn).append_to(
        table_name, output, checkpoint, pace, ledger(payments_df, output, checkpoint)
    )


def _select_feature_columns(featured: DataFrame) -> DataFrame:
    return featured.to(FEATURE_SCHEMA)


def stream_features(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each incoming transaction's unrounded features and entity keys to `features`.

    Users and merchants have separate stateful operators, so the reports under `batches` show how many of each are tracked.
    """
    output_schema = layout(FEATURE_SCHEMA, user_id=LONG, merchant_id=LONG)
    return _append_in_arrival_order(
        spark,
        source,
        output,
        checkpoint,
        pace,
        limits,
        "features",
        lambda df: df.to(output_schema),
        tracked_apart=True,
    )


def stream_offline_table(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each incoming transaction's features to `features` in the offline table format."""
    return _append_in_arrival_order(
        spark, source, output, checkpoint, pace, limits, "features", offline_rows
    )


def stream_forgetting(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    idle_limit_sec: float = IDLE_LIMIT_SEC,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each incoming transaction's features to `features`, expiring the state of idle users and merchants.

    Stream time is the maximum event time so far. As soon as an event advances it more than `idle_limit_sec` past an
    entity's latest event, that entity is treated as unseen. A timer evicts its state in the next batch, which Spark runs
    even without new input. The reports under `batches` show how many entities are still tracked.
    """
    return _append_in_arrival_order(
        spark,
        source,
        output,
        checkpoint,
        pace,
        limits,
        "features",
        _select_feature_columns,
        idle_limit_sec=idle_limit_sec,
    )


def stream_scores(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each incoming transaction's features and the saved model's score to `scored`."""
    scorer = load_model(spark, model)

    def score_transactions(featured: DataFrame) -> DataFrame:
        return with_score(offline_rows(featured), scorer)

    return _append_in_arrival_order(
        spark, source, output, checkpoint, pace, limits, "scored", score_transactions
    )


def stream_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    rules: RuleThresholds = DEFAULT_RULES,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append each transaction that matches an attack pattern to `alerts`, in the batch where it arrives."""

    def build_alerts(featured: DataFrame) -> DataFrame:
        flagged_df = featured.withColumns(rules.flags()).filter(flag_count() > 0)
        return flagged_df.withColumn("patterns", matched_patterns()).to(ALERT_SCHEMA)

    return _append_in_arrival_order(
        spark,
        source,
        output,
        checkpoint,
        pace,
        limits,
        "alerts",
        build_alerts,
        select_features(*RULE_FEATURES),
    )


def stream_state(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    limits: HistoryLimits = DEFAULT_LIMITS,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the serving tables in `state` up to date by upserting each batch's users and merchants."""
    state_tables = StateTables(
        spark, f"{output}/state", limits=limits, n_buckets=n_buckets
    )
    process_batch = partial(
        payment_step,
        spark,
        output,
        checkpoint,
        handle=lambda event_batch: state_tables.advance(
            event_batch.events, event_batch.batch
        ),
    )
    pin_settings(spark, checkpoint, **asdict(limits))
    run_batches(
        read_stream(spark, source, TXN_SCHEMA, pace),
        process_batch,
        checkpoint,
        pace,
        output,
    )
    return state_tables.read()


def stream_in_event_time(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    max_lateness_sec: float = MAX_LATENESS_SEC,
    end_of_input: bool = False,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Append features in event-time order to `features`, and events at least `max_lateness_sec` late to `too_late`.

    Lateness is measured per row, not by a watermark that advances between batches, so batch boundaries
    cannot change the result. An event is buffered until no event within the allowed lateness can precede it.
    With `end_of_input`, events still buffered once the source is drained are flushed as well. This is
    irreversible: the checkpoint then rejects further input.
    """
    payments_df = read_stream(spark, source, TXN_SCHEMA, pace)
    end_signal = EndOfInputSignal(spark, checkpoint)
    late_events_table = BatchTable(
        spark, f"{output}/too_late", layout(TXN_SCHEMA, lateness=DOUBLE)
    )

    def write_late_events(event_batch: EventBatch) -> None:
        lateness_df = with_lateness(event_batch.events, event_batch.before.clock)
        late_events_table.write(
            lateness_df.filter(F.col("lateness") >= max_lateness_sec), event_batch.batch
        )

    def audit_batch(batch_df: DataFrame, batch: int) -> None:
        end_signal.refuse_if_announced()
        payment_step(spark, output, checkpoint, batch_df, batch, write_late_events)

    pin_settings(
        spark,
        checkpoint,
        max_lateness_sec=max_lateness_sec,
        **asdict(limits),
        **pace.state_layout,
    )
    events_df = end_signal.joined_to(filter_valid_payments(payments_df))
    feature_stream = live_features_in_event_time(
        events_df, pace.n_slices(spark), max_lateness_sec, limits, pace.key_groups
    )
    feature_stream = feature_stream.transform(_select_feature_columns)
    run_stream = partial(
        feature_stream.append_to,
        "features",
        output,
        checkpoint,
        pace,
        payments_df.writeStream.foreachBatch(audit_batch),
    )
    features_df = run_stream()
    return run_stream() if end_of_input and end_signal.announce() else features_df
