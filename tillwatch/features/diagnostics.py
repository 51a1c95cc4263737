"""Feature diagnostics: history depth and the effects of late events, history limits and stale state."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    ENTITIES,
    FEATURES,
    MERCHANT,
    USER,
    Feature,
    HistoryLimits,
    select_features,
)
from tillwatch.features.state import (
    ARRIVAL_ORDER,
    STATE_KEY,
    TIME_ORDER,
    aggregate_state,
)
from tillwatch.features.vector import featurize, lookup
from tillwatch.functions.arithmetic import floor_fraction_of
from tillwatch.functions.clock import DAY, HOUR, MINUTE
from tillwatch.operators.frames import WindowFrame
from tillwatch.operators.running import numbered, with_running_aggregates
from tillwatch.operators.slicing import plan_slices
from tillwatch.runtime import materialize
from tillwatch.schema import FEATURE_NAMES

UNCAPPED_COUNTS: Mapping[str, tuple[str, int]] = {
    "user_count_5m": (USER, 5 * MINUTE),
    "user_count_1h": (USER, HOUR),
    "user_count_24h": (USER, DAY),
    "merchant_count_1h": (MERCHANT, HOUR),
}

_BUFFER_SIZE = WindowFrame("count", min_age=-math.inf)
_BUFFER_START = WindowFrame("min", "ts", min_age=-math.inf)


def _make_buffer_length_feature(entity: str) -> Feature:
    size_column = f"_{entity}_size"
    return Feature(
        lambda: F.col(size_column).cast("int"),
        entity,
        frames={size_column: _BUFFER_SIZE},
    )


def _make_buffer_time_span_feature(entity: str) -> Feature:
    size_column = f"_{entity}_size"
    start_column = f"_{entity}_start"
    frames = {size_column: _BUFFER_SIZE, start_column: _BUFFER_START}
    return Feature(
        lambda: F.when(F.col(size_column) > 0, F.col("ts") - F.col(start_column)),
        entity,
        frames=frames,
    )


def compute_history_depth(
    events_df: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the length and lookback span in seconds of each event's user and merchant histories."""
    length_features = {
        f"{entity}_history_len": _make_buffer_length_feature(entity)
        for entity in ENTITIES
    }
    span_features = {
        f"{entity}_reach_sec": _make_buffer_time_span_feature(entity)
        for entity in ENTITIES
    }
    return featurize(
        events_df, length_features | span_features, keep=["event_id"], limits=limits
    )


def late_arrivals(
    events_df: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return events that arrived after a newer event for the same user, with the effect on their features."""
    frames = {"_size": _BUFFER_SIZE, "_n_past": WindowFrame("count")}
    lateness_features = {
        "late_by_sec": Feature(
            lambda: F.col("_latest_ts") - F.col("ts"), USER, maxima={"_latest_ts": "ts"}
        ),
        "n_skipped": Feature(
            lambda: (F.col("_size") - F.col("_n_past")).cast("int"), USER, frames=frames
        ),
        "n_usable": Feature(lambda: F.col("_n_past").cast("int"), USER, frames=frames),
    }
    affected_features = select_features(
        "user_txn_count_24h", "user_amount_mean_hist", "time_since_last_sec"
    )
    arrival_order_df = featurize(
        events_df,
        lateness_features | affected_features,
        keep=["event_id", "user_id"],
        limits=limits,
    )

    baseline_features = {"count_24h_in_time_order": FEATURES["user_txn_count_24h"]}
    time_order_df = featurize(
        events_df, baseline_features, keep=["event_id"], order=TIME_ORDER, limits=limits
    )
    return arrival_order_df.filter(F.col("late_by_sec") > 0).join(
        time_order_df, "event_id"
    )


def uncapped_velocity(
    events_df: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count each event's preceding user and merchant events in event-time windows, without history limits.

    A sliding window frame would cost O(frame size) for every row of a hot key. Instead, each event emits a
    marker at its own timestamp and one at the start of each window. A window's count is the difference
    between the running event counts at its two markers.
    """
    lookbacks = [(entity, 0) for entity in ENTITIES] + list(UNCAPPED_COUNTS.values())
    markers = F.array(
        *[
            F.struct(
                F.lit(entity).alias("entity"),
                F.col(f"{entity}_id").alias("entity_id"),
                (F.col("ts") - seconds).alias("at"),
                F.lit(-seconds).alias("offset"),
            )
            for entity, seconds in lookbacks
        ]
    )
    payments_df = events_df.select("event_id", "ts", "user_id", "merchant_id")
    # On tied timestamps, a window start's negative offset sorts it before the events, so the lower bound is inclusive.
    slice_plan = plan_slices(
        payments_df.select("event_id", F.inline(markers)),
        STATE_KEY,
        ["at", "offset", "event_id"],
    )
    markers_df = slice_plan.assign(
        payments_df.distinct().select("event_id", F.inline(markers))
    )
    running_counts_df = with_running_aggregates(
        markers_df, slice_plan, sums={"passed": (F.col("offset") == 0).cast("int")}
    )

    def get_running_count(entity: str, seconds: int) -> Column:
        return F.max(
            F.when(
                (F.col("entity") == entity) & (F.col("offset") == -seconds),
                F.col("passed"),
            )
        )

    counts_df = running_counts_df.groupBy("event_id").agg(
        *[
            (
                get_running_count(entity, 0) - 1 - get_running_count(entity, seconds)
            ).alias(name)
            for name, (entity, seconds) in UNCAPPED_COUNTS.items()
        ]
    )
    return counts_df.withColumns(
        {
            "user_saturated": F.col("user_count_24h") > limits.per_user,
            "merchant_saturated": F.col("merchant_count_1h") > limits.per_merchant,
        }
    )


def measure_staleness(
    events_df: DataFrame, snapshot_fraction: float | Fraction = 0.75
) -> DataFrame:
    """Measure training-serving skew per feature when state stops updating after `snapshot_fraction` of the arrivals."""
    first_holdout_position = floor_fraction_of(F.col("n_rows"), snapshot_fraction) + 1
    cutoff_rows = numbered(
        events_df.select("event_id"),
        ARRIVAL_ORDER,
        between=(first_holdout_position, first_holdout_position),
    ).collect()
    is_holdout = (
        F.col("event_id") >= cutoff_rows[0]["event_id"] if cutoff_rows else F.lit(False)
    )

    holdout_df = events_df.filter(is_holdout)
    snapshot_df = materialize(aggregate_state(events_df.filter(~is_holdout)))
    live_df = featurize(holdout_df, state=snapshot_df).select(
        "event_id", F.array(*FEATURE_NAMES).alias("live")
    )
    stale_df = lookup(holdout_df, snapshot_df).select(
        "event_id", F.array(*FEATURE_NAMES).alias("frozen")
    )

    pairs_df = live_df.join(stale_df, "event_id").select(
        F.posexplode("live").alias("no", "live"), "frozen"
    )
    stale_value = F.col("frozen")[F.col("no")]
    drift_df = pairs_df.groupBy("no").agg(
        F.count("*").alias("n_probes"),
        F.avg("live").alias("mean_live"),
        F.avg(stale_value).alias("mean_frozen"),
        F.avg(F.abs(F.col("live") - stale_value)).alias("mean_abs_diff"),
    )
    return drift_df.select(
        F.lit(list(FEATURE_NAMES))[F.col("no")].alias("feature"), *drift_df.columns[1:]
    )
