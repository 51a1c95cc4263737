"""Daily counts of the users and merchants that must be held in state.

Events are aggregated by day before any window function, so a window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.definitions import DEFAULT_LIMITS, HistoryLimits
from tillwatch.features.state import STATE_KEY, explode_by_entity
from tillwatch.functions.clock import event_day

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_entity_counts(
    events: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count active, new and tracked entities, and their retained history entries, per entity type and day."""
    event_counts = _entity_activity(events).groupBy(*STATE_KEY, "event_day").count()
    running_count = F.col("so_far")
    prior_count = running_count - F.col("count")
    daily = (
        event_counts.withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy(*STATE_KEY).orderBy("event_day")),
        )
        .groupBy("entity", "event_day")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(prior_count == 0).alias("n_new"),
            F.sum(
                F.least(running_count, limits.column())
                - F.least(prior_count, limits.column())
            ).alias("added"),
        )
    )
    running_window = Window.partitionBy("entity").orderBy("event_day")
    totals = {
        "n_tracked": F.sum("n_new").over(running_window),
        "n_entries": F.sum("added").over(running_window),
    }
    return daily.withColumns(totals).drop("added")


def approx_daily_entity_counts(events: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct entities per entity type and day from HLL sketches."""
    daily = (
        _entity_activity(events)
        .groupBy("entity", "event_day")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("entity_id", SKETCH_BITS).alias("sketch"),
        )
    )
    day_window = Window.partitionBy("entity").orderBy(
        F.unix_date("event_day").cast("long")
    )
    frame_starts = {
        "approx_day": 0,
        "approx_week": -6,
        "approx_total": Window.unboundedPreceding,
    }
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(frame_start, 0))
        )
        for name, frame_start in frame_starts.items()
    }
    return daily.withColumns(estimates).drop("sketch")


def _entity_activity(events: DataFrame) -> DataFrame:
    return explode_by_entity(
        events.select("event_id", "user_id", "merchant_id", event_day()).distinct(),
        "event_day",
    )
