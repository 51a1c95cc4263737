"""Audit the offline table against a point-in-time recomputation that shares no code with the feature formulas.

Events are numbered per user in arrival order and split into fixed-size blocks. Each block also includes the
tail of the previous block, so features can be computed with plain SQL windows and array functions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import integer_divide
from tillwatch.functions.clock import DAY, HOUR, MINUTE, event_day
from tillwatch.operators.running import with_running_aggregates
from tillwatch.operators.slicing import plan_slices

AUDITED_FEATURES = (
    "user_txn_count_5m",
    "user_txn_count_1h",
    "user_txn_count_24h",
    "user_amount_sum_1h",
    "time_since_last_sec",
)
TOLERANCE = 1e-6

_HISTORIES_PER_BLOCK = 32


def recompute_features(events_df: DataFrame, depth: int) -> DataFrame:
    """Recompute `AUDITED_FEATURES` for each event and add three flags for possible temporal leakage.

    `same_ts`: its history has an entry with the same timestamp. `future_last`: the previous arrival has a
    later timestamp. `future_max`: every arrival that set the user's lifetime maximum has a later timestamp.
    """
    payments_df = events_df.select("event_id", "ts", "user_id", "amount")
    slice_plan = plan_slices(payments_df, ["user_id"], ["event_id"])
    arrivals_df = with_running_aggregates(
        slice_plan.gather(payments_df).distinct(),
        slice_plan,
        sums={"arrival": F.lit(1)},
        earlier_maxima={
            "record": F.struct("amount", (-F.col("ts")).alias("earliness"))
        },
    )
    primary_block, overlap_block = (
        integer_divide(F.col("arrival") + offset, depth * _HISTORIES_PER_BLOCK)
        for offset in (0, depth)
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("arrival")
    histories_df = (
        arrivals_df.withColumn(
            "block", F.explode(F.sequence(primary_block, overlap_block))
        )
        .withColumns(
            {
                "history": F.collect_list(F.struct("ts", "amount")).over(
                    block_window.rowsBetween(-depth, -1)
                ),
                "previous_ts": F.lag("ts").over(block_window),
            }
        )
        .filter(F.col("block") == primary_block)
    )
    event_ts = F.col("ts")
    previous_ts = F.col("previous_ts")

    def filter_to_window(array_column: str, seconds: int) -> Column:
        return F.filter(
            array_column,
            lambda entry: (event_ts - entry["ts"] <= float(seconds))
            & (entry["ts"] <= event_ts),
        )

    recent_df = histories_df.withColumn(
        "day", filter_to_window("history", DAY)
    ).withColumn("hour", filter_to_window("day", HOUR))
    return recent_df.select(
        "event_id",
        "ts",
        F.size(filter_to_window("hour", 5 * MINUTE)).alias("user_txn_count_5m"),
        F.size("hour").alias("user_txn_count_1h"),
        F.size("day").alias("user_txn_count_24h"),
        F.aggregate(
            "hour.amount", F.lit(0.0), lambda total, amount: total + amount
        ).alias("user_amount_sum_1h"),
        F.when((previous_ts > 0) & (previous_ts < event_ts), event_ts - previous_ts)
        .otherwise(0.0)
        .alias("time_since_last_sec"),
        F.array_contains("hour.ts", event_ts).alias("same_ts"),
        (previous_ts > event_ts).alias("future_last"),
        ((F.col("record.amount") > 0) & (-F.col("record.earliness") > event_ts)).alias(
            "future_max"
        ),
    )


def compare_with_offline_table(
    recomputed_df: DataFrame, offline_df: DataFrame
) -> DataFrame:
    """Add the offline values as the `stored` struct, and set `mismatch` where they differ or are missing."""
    stored_df = offline_df.select(
        "event_id", F.struct(*AUDITED_FEATURES).alias("stored")
    )

    def feature_matches(name: str) -> Column:
        actual = F.col("stored")[name]
        expected = F.col(name)
        return (actual == expected.cast("float")) | (
            F.abs(actual - expected) <= TOLERANCE * F.abs(expected)
        )

    all_match = reduce(and_, map(feature_matches, AUDITED_FEATURES))
    return recomputed_df.join(stored_df, "event_id", "left").withColumn(
        "mismatch", ~all_match.eqNullSafe(True)
    )


def count_daily_findings(comparison_df: DataFrame) -> DataFrame:
    """Count events, mismatches and leakage flags per day in the output of `compare_with_offline_table`."""
    return comparison_df.groupBy(event_day()).agg(
        F.count("*").alias("n_events"),
        F.count_if("mismatch").alias("n_mismatches"),
        *[
            F.count_if(finding).alias(f"n_{finding}")
            for finding in ("same_ts", "future_last", "future_max")
        ],
    )
