"""Streaming score alerts without look-ahead: each day's threshold and budget come from the previous day.

A model's *review day* is the day of its maximum event time so far, so late rows are assigned to the current day. The
threshold is an exact order statistic over a full day, and the data may be skewed towards one model. Each batch
therefore appends its score counts to a table, and the batch that closes a day ranks those counts across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.ranking import ALERT_BUDGET, MODEL_KEYS, alert_k
from tillwatch.features.state import ARRIVAL_ORDER
from tillwatch.functions.clock import DAY
from tillwatch.functions.validity import is_fraud
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.operators.running import numbered, with_running_aggregates
from tillwatch.operators.slicing import plan_slices
from tillwatch.runtime import cached, materialize, run_concurrently
from tillwatch.schema import (
    BOOLEAN,
    DATE,
    FLOAT,
    LONG,
    SCORE_LOG_SCHEMA,
    STRING,
    layout,
)
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.buckets import BucketedTable
from tillwatch.sources.logs import filter_timestamped_scores
from tillwatch.sources.tables import write_table
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    BatchMetadataStore,
    MicroBatchConfig,
    pin_settings,
    read_stream,
    run_batches,
)

_MODEL_DAY_KEYS = ("day_no", "model_name")
_THRESHOLD_SCHEMA = layout(alert_threshold=FLOAT, alert_k=LONG)
_COUNTERS = ("n_rows", "n_fraud", "n_alerts", "n_caught_in_budget")
_SCORE_COUNT_SCHEMA = layout(
    day_no=LONG, model_name=STRING, score=FLOAT, count=LONG, batch=LONG
)

BUDGET_ALERT_SCHEMA = layout(
    layout(model_name=STRING, event_id=LONG, review_day=DATE, score=FLOAT),
    _THRESHOLD_SCHEMA,
    alert_no=LONG,
    in_budget=BOOLEAN,
)
REVIEW_DAY_SCHEMA = layout(
    layout(model_name=STRING, review_day=DATE, **dict.fromkeys(_COUNTERS, LONG)),
    _THRESHOLD_SCHEMA,
    day_no=LONG,
    last_event_id=LONG,
)


@dataclass(frozen=True)
class _OpenDayScoreCounts:
    """Double-buffered score counts for open days. When a day closes, the remaining counts overwrite the older directory."""

    spark: SparkSession
    path: str

    def add(
        self, score_counts_df: DataFrame, closing_days_df: DataFrame, batch: int
    ) -> DataFrame:
        """Add a batch's score counts, and return all counts for the closing days, joined with `closing_days_df`."""
        metadata_store = BatchMetadataStore(
            self.spark, f"{self.path}/notes", {"turn": 0}
        )
        slot = metadata_store.read(batch - 1)["turn"]
        has_closing_days = not closing_days_df.isEmpty()
        score_counts_df = score_counts_df.withColumn("batch", F.lit(batch)).to(
            _SCORE_COUNT_SCHEMA
        )
        if has_closing_days and batch:
            existing_df = self.spark.read.schema(_SCORE_COUNT_SCHEMA).parquet(
                f"{self.path}/{slot}"
            )
            score_counts_df = score_counts_df.union(
                existing_df.filter(F.col("batch") < batch)
            )
        joined_df = skew_safe_left_join(
            score_counts_df, closing_days_df, _MODEL_DAY_KEYS, "score"
        )
        slot = slot ^ has_closing_days
        write_options = {
            "partitionOverwriteMode": "static" if has_closing_days else "dynamic"
        }
        open_counts_df = joined_df.filter(F.isnull("next_day")).to(_SCORE_COUNT_SCHEMA)
        write_table(
            open_counts_df,
            f"{self.path}/{slot}",
            partition_by=["batch"],
            options=write_options,
        )
        metadata_store.write(batch, {"turn": slot})
        return joined_df.filter(F.isnotnull("next_day"))


def _assign_review_days(scores_df: DataFrame, open_days_df: DataFrame) -> DataFrame:
    """Return each model's new rows, deduplicated, with the `day_no` of their review day."""
    joined_df = skew_safe_left_join(
        scores_df,
        open_days_df.select(*_MODEL_DAY_KEYS, "last_event_id"),
        MODEL_KEYS,
        "event_id",
    )
    slice_plan = plan_slices(scores_df, MODEL_KEYS, ARRIVAL_ORDER)
    new_scores_df = slice_plan.gather(
        joined_df.filter("last_event_id IS NULL OR event_id > last_event_id")
    ).distinct()
    running_max_df = with_running_aggregates(
        new_scores_df, slice_plan, earlier_maxima={"clock": F.col("ts")}
    )
    return running_max_df.select(
        *scores_df.columns,
        F.greatest("day_no", F.floor(F.greatest("clock", "ts") / DAY)).alias("day_no"),
    )


def _merge_daily_totals(daily_totals_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge both DataFrames into one row per model and day. `updates_df` may omit columns."""
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNTERS]
    max_exprs = [
        F.max(name).alias(name) for name in (*_THRESHOLD_SCHEMA.names, "last_event_id")
    ]
    merged_df = (
        daily_totals_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(*sum_exprs, *max_exprs)
    )
    return merged_df.withColumn(
        "review_day", F.date_from_unix_date(F.col("day_no").try_cast("int"))
    )


def _compute_next_day_thresholds(score_counts_df: DataFrame) -> DataFrame:
    """Compute the next review day's `_THRESHOLD_SCHEMA` columns from each closed day's score counts."""
    sortable_df = score_counts_df.withColumn("doubt", -F.col("score"))
    slice_plan = plan_slices(sortable_df, _MODEL_DAY_KEYS, ["doubt", "batch"])
    ranked_df = with_running_aggregates(
        slice_plan.gather(sortable_df), slice_plan, sums={"rank": F.col("count")}
    )
    thresholds_df = ranked_df.filter("alert_k > rank - count AND alert_k <= rank")
    return thresholds_df.selectExpr(
        "next_day AS day_no", "model_name", "score AS alert_threshold", "alert_k"
    )


def _build_alerts(scores_df: DataFrame, daily_totals_df: DataFrame) -> DataFrame:
    joined_df = skew_safe_left_join(
        scores_df,
        daily_totals_df.select(
            *_MODEL_DAY_KEYS, "review_day", "n_alerts", *_THRESHOLD_SCHEMA.names
        ),
        _MODEL_DAY_KEYS,
        "event_id",
    )
    alerts_df = numbered(
        joined_df.filter("score >= alert_threshold"), ARRIVAL_ORDER, _MODEL_DAY_KEYS
    )
    alert_no = F.col("n_alerts") + F.col("position")
    return alerts_df.withColumns(
        {"alert_no": alert_no, "in_budget": alert_no <= F.col("alert_k")}
    )


def review_days(spark: SparkSession, output: str) -> BucketedTable:
    """Return the table of daily totals per model maintained by `stream_budget_alerts`, in `REVIEW_DAY_SCHEMA`."""
    return BucketedTable(
        spark, f"{output}/review_days", REVIEW_DAY_SCHEMA, _MODEL_DAY_KEYS
    )


def stream_budget_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    budget: float = ALERT_BUDGET,
) -> DataFrame:
    """Append to `alerts` each incoming score that meets the threshold derived from its model's previous day.

    `alert_k` is the `budget` fraction of that day's row count (at least one), and the threshold is that day's
    `alert_k`-th highest score. The first `alert_k` alerts of a day are `in_budget`. No alerts are raised on a model's
    first day, and labels affect only the counts in `review_days`. Each model's rows must arrive in `event_id` order;
    only duplicates may arrive out of order.
    """
    alerts_table = BatchTable(spark, f"{output}/alerts", BUDGET_ALERT_SCHEMA)
    review_days_table = review_days(spark, output)
    score_count_store = _OpenDayScoreCounts(spark, f"{checkpoint}/scores")
    next_day = F.lead("day_no").over(Window.partitionBy(*MODEL_KEYS).orderBy("day_no"))

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        open_days_df = (
            review_days_table.read(before=batch)
            .withColumn("next_day", next_day)
            .filter(F.isnull("next_day"))
        )
        scores_df = materialize(
            _assign_review_days(filter_timestamped_scores(batch_df), open_days_df)
        )
        batch_totals_df = scores_df.groupBy(*_MODEL_DAY_KEYS).agg(
            F.count("*"), F.count_if(is_fraud()), F.max("event_id")
        )
        daily_totals_df = materialize(
            _merge_daily_totals(
                open_days_df,
                batch_totals_df.toDF(
                    *_MODEL_DAY_KEYS, "n_rows", "n_fraud", "last_event_id"
                ),
            )
        )

        closing_days_df = daily_totals_df.select(
            *_MODEL_DAY_KEYS,
            next_day.alias("next_day"),
            alert_k(budget).alias("alert_k"),
        ).dropna()
        closed_counts_df = score_count_store.add(
            scores_df.groupBy(*_MODEL_DAY_KEYS, "score").count(), closing_days_df, batch
        )
        daily_totals_df = materialize(
            _merge_daily_totals(
                daily_totals_df, _compute_next_day_thresholds(closed_counts_df)
            )
        )

        with cached(_build_alerts(scores_df, daily_totals_df)) as alerts_df:
            alert_counts_df = alerts_df.groupBy(*_MODEL_DAY_KEYS).agg(
                F.count("*"), F.count_if(is_fraud() & F.col("in_budget"))
            )
            updates_df = _merge_daily_totals(
                daily_totals_df,
                alert_counts_df.toDF(
                    *_MODEL_DAY_KEYS, "n_alerts", "n_caught_in_budget"
                ),
            )
            run_concurrently(
                spark,
                lambda: alerts_table.write(alerts_df, batch),
                lambda: review_days_table.upsert(updates_df, batch),
            )

    pin_settings(spark, checkpoint, budget=budget)
    run_batches(
        read_stream(spark, source, SCORE_LOG_SCHEMA, pace),
        process_batch,
        checkpoint,
        pace,
        output,
    )
    return alerts_table.read()
