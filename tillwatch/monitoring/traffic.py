"""Ingestion metrics: event volume, arrival order and lateness."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.state import ARRIVAL_ORDER
from tillwatch.functions.arithmetic import (
    safe_divide,
    floor_fraction_of,
    integer_divide,
)
from tillwatch.functions.validity import is_fraud, is_valid_payment
from tillwatch.operators.running import numbered, with_running_aggregates
from tillwatch.operators.slicing import SLICE_COLUMN, plan_slices


def ingest_stats(transactions: DataFrame) -> DataFrame:
    """Return one row with read, duplicate, rejected and valid counts, the fraud rate, and user and merchant counts."""
    event_counts = transactions.groupBy(
        "event_id",
        "user_id",
        "merchant_id",
        "is_fraud",
        is_valid_payment().eqNullSafe(True).alias("valid"),
    ).count()
    valid = F.col("valid")
    n_read = F.coalesce(F.sum("count"), F.lit(0))
    n_events = F.count_if(valid)
    n_fraud = F.count_if(valid & is_fraud())
    return event_counts.agg(
        n_read.alias("n_rows_read"),
        (n_read - F.count("*")).alias("n_repeats"),
        F.count_if(~valid).alias("n_rejected"),
        n_events.alias("n_events"),
        n_fraud.alias("n_fraud"),
        safe_divide(n_fraud, n_events).alias("fraud_rate"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("n_tracked_users"),
        F.count_distinct(F.when(valid, F.col("merchant_id"))).alias(
            "n_tracked_merchants"
        ),
    )


def chunk_progress(events: DataFrame, chunk_sizes: Sequence[int]) -> DataFrame:
    """Return cumulative event, fraud and user counts after each chunk in arrival order, for each chunk size."""
    first_seen = events.groupBy("user_id").agg(
        F.min("event_id").alias("event_id"), F.lit(1).alias("debut")
    )
    flags = events.select("event_id", "is_fraud").unionByName(
        first_seen.drop("user_id"), allowMissingColumns=True
    )

    slicing = plan_slices(events, [], ARRIVAL_ORDER)
    arrivals = (
        slicing.gather(flags)
        .groupBy(SLICE_COLUMN, "event_id")
        .agg(
            F.max(F.when(is_fraud(), 1).otherwise(0)).alias("fraud"),
            F.count("debut").alias("debut"),
        )
    )
    sums = {
        "events_so_far": F.lit(1),
        "fraud_so_far": F.col("fraud"),
        "users_so_far": F.col("debut"),
    }
    running_totals = with_running_aggregates(arrivals, slicing, sums=sums).withColumn(
        "chunk_rows", F.explode(F.lit(list(chunk_sizes)))
    )
    chunk_no = integer_divide(F.col("events_so_far") - 1, F.col("chunk_rows")).alias(
        "chunk_no"
    )
    return running_totals.groupBy("chunk_rows", chunk_no).agg(
        F.count("*").alias("n_events"),
        F.max("event_id").alias("last_event_id"),
        *[F.max(name).alias(name) for name in sums],
    )


def arrival_slice(
    events: DataFrame, skip_fraction: float | Fraction, take_fraction: float | Fraction
) -> DataFrame:
    """Skip `skip_fraction` of events and take the next `take_fraction` (at least one), with zero-based `arrival_no`."""
    offset = floor_fraction_of(F.col("n_rows"), skip_fraction)
    length = F.greatest(floor_fraction_of(F.col("n_rows"), take_fraction), F.lit(1))
    selected = numbered(events, ARRIVAL_ORDER, between=(offset + 1, offset + length))
    return selected.select(*events.columns, (F.col("position") - 1).alias("arrival_no"))


def with_max_event_time(
    events: DataFrame, prior_max_ts: float | None = None
) -> DataFrame:
    """Deduplicate events and add `clock`, the running maximum of `ts` in arrival order, starting at `prior_max_ts`."""
    slicing = plan_slices(events, [], ARRIVAL_ORDER)
    with_max = with_running_aggregates(
        slicing.gather(events).distinct(),
        slicing,
        earlier_maxima={"clock": F.col("ts")},
    )
    return with_max.select(
        *events.columns,
        F.greatest("clock", F.lit(prior_max_ts).cast("double"), "ts").alias("clock"),
    )


def with_lateness(events: DataFrame, prior_max_ts: float | None = None) -> DataFrame:
    """Deduplicate events and add `lateness`, the seconds by which each lags the maximum event time seen so far.

    `prior_max_ts` is the maximum event time seen before any of these events arrived.
    """
    return with_max_event_time(events, prior_max_ts).select(
        *events.columns, (F.col("clock") - F.col("ts")).alias("lateness")
    )


def lateness_profile(events: DataFrame, bounds_sec: Sequence[int]) -> DataFrame:
    """Count the events and fraud events that a stream would drop as late under each lateness bound."""
    bound_stats = []
    for bound in bounds_sec:
        is_late = F.col("lateness") >= bound
        bound_stats.append(
            F.struct(
                F.lit(bound).alias("bound_sec"),
                F.count("*").alias("n_events"),
                F.count_if(is_late).alias("n_late"),
                F.count_if(is_late & is_fraud()).alias("n_late_fraud"),
                safe_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            )
        )
    event_lateness = with_lateness(events.select("event_id", "ts", "is_fraud"))
    return event_lateness.agg(F.array(*bound_stats).alias("lines")).select(
        F.inline("lines")
    )
