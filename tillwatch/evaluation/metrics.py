"""Summary metrics of a ranking, one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.evaluation.ranking import (
    ALERT_BUDGET,
    MODEL_KEYS,
    alert_k,
    select_evaluation_columns,
    thresholds,
)
from tillwatch.functions.arithmetic import safe_divide
from tillwatch.functions.validity import is_fraud
from tillwatch.schema import DOUBLE, LONG, layout

METRICS_SCHEMA = layout(
    n_rows=LONG,
    fraud_total=LONG,
    pr_auc=DOUBLE,
    roc_auc=DOUBLE,
    baseline_pr_auc=DOUBLE,
    lift_over_baseline=DOUBLE,
    alert_k=LONG,
    fraud_caught=LONG,
    alert_precision=DOUBLE,
    alert_recall=DOUBLE,
    alert_threshold=DOUBLE,
)


def compute_auc_metrics(
    thresholds_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute average precision and ROC AUC from `n_rows`, `n_fraud`, `tp` and `fp` at each distinct score.

    Average precision weights each threshold's precision by its fraud count, without interpolation. It is
    summed as a decimal, so the result does not depend on partitioning. ROC AUC counts, for each
    legitimate row, the fraud rows scored above it plus half of those tied with it.
    """
    n_fraud = F.col("n_fraud")
    true_positives = F.col("tp")
    weighted_precision = F.when(
        n_fraud > 0, n_fraud * (true_positives / (true_positives + F.col("fp")))
    ).cast("decimal(38, 22)")
    totals_df = thresholds_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_fraud).alias("fraud_total"),
        F.sum(weighted_precision).cast("double").alias("_precision"),
        F.sum((F.col("n_rows") - n_fraud) * (true_positives - n_fraud / 2)).alias(
            "_pairs_won"
        ),
        *extra_aggs,
    )
    n_rows = F.col("n_rows")
    fraud_total = F.col("fraud_total")
    pr_auc = safe_divide("_precision", fraud_total)
    baseline = fraud_total / n_rows
    return totals_df.filter(n_rows > 0).withColumns(
        {
            "pr_auc": pr_auc,
            "roc_auc": F.try_divide(
                "_pairs_won", fraud_total.cast("double") * (n_rows - fraud_total)
            ),
            "baseline_pr_auc": baseline,
            "lift_over_baseline": safe_divide(pr_auc, baseline, float("inf")),
        }
    )


def ranking_quality(
    distribution_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute exact `pr_auc` and `roc_auc`, the prevalence baseline and the lift from a `score_distribution`."""
    return compute_auc_metrics(thresholds(distribution_df, keys), keys).select(
        *keys, *METRICS_SCHEMA.names[:6]
    )


def _summarize_metrics(
    ranked_df: DataFrame, keys: Sequence[str], budget: float
) -> DataFrame:
    is_last_alert = F.col("rank") == alert_k(budget)
    thresholds_df = ranked_df.groupBy(*keys, "score").agg(
        F.count("*").alias("n_rows"),
        F.sum("is_fraud").alias("n_fraud"),
        F.max("n_fraud_caught").alias("tp"),
        F.max(F.col("rank") - F.col("n_fraud_caught")).alias("fp"),
        F.max(F.when(is_last_alert, F.col("n_fraud_caught"))).alias("caught_at_budget"),
    )
    score = F.col("score").cast("double")
    n_fraud = F.col("n_fraud")
    n_legit = F.col("n_rows") - F.col("n_fraud")
    summary_df = compute_auc_metrics(
        thresholds_df,
        keys,
        F.max("caught_at_budget").alias("fraud_caught"),
        F.max(F.when(F.isnotnull("caught_at_budget"), score)).alias("alert_threshold"),
        F.try_divide(F.sum(score * n_fraud), F.sum(n_fraud)).alias("mean_fraud_score"),
        F.try_divide(F.sum(score * n_legit), F.sum(n_legit)).alias("mean_legit_score"),
    )
    return summary_df.withColumns(
        {
            "alert_k": alert_k(budget),
            "alert_precision": F.col("fraud_caught") / alert_k(budget),
            "alert_recall": safe_divide("fraud_caught", "fraud_total"),
        }
    )


def evaluate(
    ranked_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, budget: float = ALERT_BUDGET
) -> DataFrame:
    """Compute AUC metrics and the alert budget operating point from `rank_by_score` output; see `METRICS_SCHEMA`."""
    return _summarize_metrics(ranked_df, keys, budget).select(
        *keys, *METRICS_SCHEMA.names
    )


def class_separation(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the row count and mean score of each class, and the ratio of the means."""
    score = F.col("score").cast("double")
    class_stats_df = (
        select_evaluation_columns(scores_df, keys)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count_if(is_fraud()).alias("n_fraud"),
            F.count_if(~is_fraud()).alias("n_legit"),
            F.avg(F.when(is_fraud(), score)).alias("mean_fraud_score"),
            F.avg(F.when(~is_fraud(), score)).alias("mean_legit_score"),
        )
    )
    return class_stats_df.withColumn(
        "score_ratio", F.try_divide("mean_fraud_score", "mean_legit_score")
    )


@dataclass(frozen=True)
class QualityThresholds:
    """Model release criteria. `frauds` is an inclusive minimum; every other threshold must be exceeded."""

    frauds: int = 20
    lift: float = 10.0
    pr_auc: float = 0.30
    roc_auc: float = 0.90
    alert_precision: float = 0.5
    score_ratio: float = 5.0


RELEASE_THRESHOLDS = QualityThresholds()


def evaluate_quality_gate(
    ranked_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    criteria: QualityThresholds = RELEASE_THRESHOLDS,
    budget: float = ALERT_BUDGET,
) -> DataFrame:
    """Return one boolean per check and an overall `passed` from `rank_by_score` output. A null metric fails."""
    checks = {
        "enough_fraud": F.col("fraud_total") >= criteria.frauds,
        "lift_ok": F.col("pr_auc") > criteria.lift * F.col("baseline_pr_auc"),
        "pr_auc_ok": F.col("pr_auc") > criteria.pr_auc,
        "roc_auc_ok": F.col("roc_auc") > criteria.roc_auc,
        "alerts_ok": F.col("alert_precision") > criteria.alert_precision,
        "separation_ok": F.col("mean_fraud_score")
        > criteria.score_ratio * F.col("mean_legit_score"),
    }
    checks["passed"] = reduce(and_, checks.values())
    summary_df = _summarize_metrics(ranked_df, keys, budget)
    return summary_df.select(
        *keys, *[check.eqNullSafe(True).alias(name) for name, check in checks.items()]
    )
