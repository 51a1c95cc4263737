"""Streaming aggregations over transactions and call timings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.features.retention import IDLE_LIMIT_SEC
from tillwatch.features.state import STATE_KEY, explode_by_entity
from tillwatch.functions.arithmetic import safe_divide
from tillwatch.functions.clock import HOUR, event_day, hour_start, watermark_time
from tillwatch.functions.validity import is_fraud, is_labelled
from tillwatch.monitoring.latency import BUDGET_MS, hourly_budget_breaches
from tillwatch.schema import (
    DOUBLE,
    LATENCY_LOG_SCHEMA,
    LONG,
    STRING,
    TXN_SCHEMA,
    layout,
)
from tillwatch.sources import files
from tillwatch.sources.buckets import BucketedTable
from tillwatch.sources.logs import filter_valid_calls
from tillwatch.sources.payments import filter_valid_payments
from tillwatch.sources.tables import create_summary_df
from tillwatch.streaming.arrivals import LEDGER, ledger
from tillwatch.streaming.copies import deduplicate_within_batches
from tillwatch.streaming.features import MAX_LATENESS_SEC
from tillwatch.streaming.live import StatefulStream, new_events
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    MAIN_QUERY_NAME,
    MicroBatchConfig,
    get_query_checkpoint_path,
    read_stream,
    run_queries,
)

TRACKED_SCHEMA = layout(
    entity=STRING, entity_id=LONG, latest_ts=DOUBLE, idle_sec=DOUBLE
)

# Adjacent hours share a bucket, so a batch spanning many hours does not rewrite all earlier ones. Each day is one row.
_PERIOD_BUCKETS = {
    "hour_start": {"n_buckets": 4096, "span": 6 * HOUR},
    "event_day": {"n_buckets": 128},
}
_SPANS_PER_IDLE_LIMIT = 3


def _with_watermark(events: DataFrame, delay_sec: int) -> DataFrame:
    """Add a watermarked `event_time` column.

    It has whole-second precision, so the delay is padded by one second to retain every event within `delay_sec`.
    """
    return events.withColumn("event_time", watermark_time()).withWatermark(
        "event_time", f"{delay_sec + 1} seconds"
    )


def _upsert_updates(
    totals: StatefulStream,
    keys: list[str],
    name: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig,
    **extra_writers: DataStreamWriter,
) -> DataFrame:
    """Upsert streaming aggregates into a bucketed table and return its contents.

    The first key is the time period, so a batch rewrites only the few buckets for the periods it touches.
    """
    totals_df, operators = totals
    bucket_options = _PERIOD_BUCKETS[keys[0]]
    table = BucketedTable(
        totals_df.sparkSession,
        f"{output}/{name}",
        totals_df.schema.toNullable(),
        keys,
        **bucket_options,
    )
    upsert_writer = totals_df.writeStream.outputMode("update").foreachBatch(
        table.upsert
    )
    run_queries(
        table.spark,
        {MAIN_QUERY_NAME: upsert_writer} | extra_writers,
        checkpoint,
        pace,
        output,
        operators,
    )
    return table.read()


def stream_daily_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily event, fraud and exact distinct user counts into `daily_totals`, with no limit on lateness.

    The operator state holds the totals and each day's users, but no event ids.
    """
    payments = read_stream(spark, source, TXN_SCHEMA, pace)
    events = new_events(
        filter_valid_payments(payments).select("event_id", "ts", "is_fraud"),
        pace.n_slices(spark),
    )
    distinct_user_days = deduplicate_within_batches(
        filter_valid_payments(payments).select(event_day(), "user_id"),
        ["event_day", "user_id"],
    ).dropDuplicates()
    n_events = F.count("event_id")
    n_fraud = F.count_if(is_fraud())
    daily_df = (
        events.select(event_day(), "event_id", "is_fraud")
        .unionByName(distinct_user_days, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(
            n_events.alias("n_events"),
            n_fraud.alias("n_fraud"),
            (n_events - F.count_if(is_labelled())).alias("n_unlabelled"),
            safe_divide(n_fraud, n_events).alias("fraud_rate"),
            F.count("user_id").alias("n_users"),
        )
    )
    totals = StatefulStream(daily_df, ["user_day", "gate", "day"])
    extra_writers = {LEDGER: ledger(payments, output, checkpoint)}
    return _upsert_updates(
        totals, ["event_day"], "daily_totals", output, checkpoint, pace, **extra_writers
    )


def stream_merchant_hours(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    max_lateness_sec: int = MAX_LATENESS_SEC,
) -> DataFrame:
    """Upsert each merchant's hourly count and mean amount into `merchant_hours`.

    A watermark evicts the state of closed windows. Events within the allowed lateness are always counted; later ones
    are counted only if the watermark has not passed them yet. The reports under `batches` show how many were dropped.
    """
    payments = filter_valid_payments(
        read_stream(spark, source, TXN_SCHEMA, pace)
    ).select("event_id", "ts", "merchant_id", "amount")
    hourly_df = (
        _with_watermark(
            deduplicate_within_batches(payments, ["event_id"]), max_lateness_sec
        )
        .dropDuplicates(["event_id", "event_time"])
        .groupBy(F.window("event_time", f"{HOUR} seconds"), "merchant_id", hour_start())
        .agg(F.count("*").alias("n_events"), F.avg("amount").alias("amount_mean"))
    )
    totals = StatefulStream(hourly_df.drop("window"), ["event_id", "hour"])
    return _upsert_updates(
        totals,
        ["hour_start", "merchant_id"],
        "merchant_hours",
        output,
        checkpoint,
        pace,
    )


def stream_latency_budget(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    budget_ms: float = BUDGET_MS,
) -> DataFrame:
    """Upsert each scorer's hourly metrics into `scorer_hours`, flagging hours that exceed the latency budget.

    Timings may arrive out of order and be duplicated at any time, so every `call_id` stays in the operator state.
    """
    calls = deduplicate_within_batches(
        filter_valid_calls(read_stream(spark, source, LATENCY_LOG_SCHEMA, pace)),
        ["call_id"],
    )
    totals = StatefulStream(
        hourly_budget_breaches(calls, budget_ms), ["call_id", "hour"]
    )
    return _upsert_updates(
        totals, ["hour_start", "shard"], "scorer_hours", output, checkpoint, pace
    )


def stream_tracked_entities(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    idle_limit_sec: int = IDLE_LIMIT_SEC,
) -> DataFrame:
    """Track users and merchants until they have been idle for `idle_limit_sec`, and return those still tracked.

    The operator state holds each entity's latest timestamp per event-time window, and the watermark evicts
    a window once it is entirely past the limit. The result is read from the state store. Duplicates do not
    affect a maximum, so no deduplication state is needed.
    """
    events = _with_watermark(
        filter_valid_payments(read_stream(spark, source, TXN_SCHEMA, pace)),
        idle_limit_sec,
    )
    time_window = F.window(
        "event_time", f"{max(1, idle_limit_sec // _SPANS_PER_IDLE_LIMIT)} seconds"
    )
    windowed_df = (
        explode_by_entity(events, "event_time", "ts")
        .groupBy(time_window, *STATE_KEY)
        .agg(F.max("ts"))
    )
    run_queries(
        spark,
        {MAIN_QUERY_NAME: windowed_df.writeStream.outputMode("update").format("noop")},
        checkpoint,
        pace,
    )

    if not files.exists(spark, f"{get_query_checkpoint_path(checkpoint)}/state"):
        return create_summary_df(spark, [], TRACKED_SCHEMA)
    state_df = (
        spark.read.format("statestore")
        .load(get_query_checkpoint_path(checkpoint))
        .select("key.*", "value.max")
    )
    latest_df = state_df.groupBy(*STATE_KEY).agg(F.max("max").alias("latest_ts"))
    idle_time_df = latest_df.withColumn(
        "idle_sec", F.lit(state_df.agg(F.max("max")).first()[0]) - F.col("latest_ts")
    )
    return idle_time_df.filter(F.col("idle_sec") <= idle_limit_sec).to(TRACKED_SCHEMA)
