"""The ranking and score distribution of a scored table, from which all metrics and curves are derived.

A scored table has `event_id`, `is_fraud` (0 or 1) and `score`, and may contain duplicate rows. `keys`
are the grouping columns, such as the model name; all groups are ranked at once.
A job that needs several results from the same view should compute the view once and reuse it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import floor_fraction_of
from tillwatch.operators.quantiles import distribution
from tillwatch.operators.running import overlaps, with_running_aggregates
from tillwatch.operators.slicing import SLICE_COLUMN, plan_slices

MODEL_KEYS = ("model_name",)
ALERT_BUDGET = 0.001


def select_evaluation_columns(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select only the columns needed for evaluation."""
    return scores_df.select(*keys, "event_id", "is_fraud", "score")


def rank_by_score(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    depth: Column | int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate and rank rows by descending score, breaking ties by `event_id`. Columns in `keep` pass through.

    `n_fraud_caught` is the cumulative fraud count at each `rank`; `n_rows` and `fraud_total` cover the whole ranking.
    Rows ranked beyond `depth`, which may depend on `n_rows`, are counted but omitted, mostly without being sorted.
    """
    df = select_evaluation_columns(scores_df, [*keys, *keep]).withColumn(
        "_doubt", -F.col("score")
    )
    slice_plan = plan_slices(df, keys, ["_doubt", "event_id"])
    one, label = F.lit(1), F.col("is_fraud")
    return with_running_aggregates(
        slice_plan.gather(df).distinct(),
        slice_plan,
        sums={"rank": one, "n_fraud_caught": label},
        totals={"n_rows": one, "fraud_total": label},
        needed=None if depth is None else overlaps(one, F.lit(depth)),
    ).drop("_doubt", SLICE_COLUMN)


def score_distribution(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, has_copies: bool = True
) -> DataFrame:
    """Compute the score `distribution`, with extra counters for `fraud` rows and distinct `scores`."""
    counters = {"fraud": F.sum("is_fraud"), "scores": F.lit(1)}
    return distribution(
        select_evaluation_columns(scores_df, keys), "score", keys, counters, has_copies
    )


def thresholds(
    distribution_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the confusion matrix at each distinct score of a `score_distribution`; `point_no` 1 is the highest."""

    def count_at_or_above(counter: str) -> Column:
        return (
            F.col(f"{counter}_total")
            - F.col(f"{counter}_through")
            + F.col(f"{counter}_at")
        )

    predicted_positives = count_at_or_above("rows")
    true_positives = count_at_or_above("fraud")
    false_negatives = F.col("fraud_total") - true_positives
    return distribution_df.select(
        *keys,
        count_at_or_above("scores").alias("point_no"),
        F.col("score").alias("threshold"),
        F.col("rows_at").alias("n_rows"),
        F.col("fraud_at").alias("n_fraud"),
        true_positives.alias("tp"),
        (predicted_positives - true_positives).alias("fp"),
        false_negatives.alias("fn"),
        (F.col("rows_total") - predicted_positives - false_negatives).alias("tn"),
    )


def alert_k(budget: float = ALERT_BUDGET) -> Column:
    """Return the number of alerts the budget allows for a ranking of `n_rows` rows, with a minimum of one."""
    return F.greatest(floor_fraction_of(F.col("n_rows"), budget), F.lit(1))


def alerts(
    ranked_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, budget: float = ALERT_BUDGET
) -> DataFrame:
    """Return the `rank_by_score` rows within the alert budget. Ties at the cutoff do not add extra alerts."""
    alerts_df = ranked_df.withColumn("alert_k", alert_k(budget)).filter(
        F.col("rank") <= F.col("alert_k")
    )
    return alerts_df.select(*keys, "rank", "event_id", "score", "is_fraud", "alert_k")
