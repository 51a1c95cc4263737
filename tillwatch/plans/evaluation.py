"""Model evaluation queries. Each model is evaluated on its own rows of the score log."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.evaluation import approximate, curves, metrics, ranking
from tillwatch.functions.clock import event_day
from tillwatch.functions.validity import is_finite
from tillwatch.jobs.dashboard import build_dashboard, record_operations
from tillwatch.jobs.evaluation import evaluate_score_log
from tillwatch.jobs.recalibration import recalibrate_scores
from tillwatch.plans.inputs import (
    LATENCY_LOG,
    SCORE_LOG,
    TRANSACTIONS,
    get_table_path,
    scores,
)
from tillwatch.runtime import materialize, new_temp_path, run_concurrently

TEAM_CAPACITIES = (0, 10, 100, 1000, 10_000)


def _ranked_scores(
    spark: SparkSession, data_dir: str, depth: Column | int | None = None
) -> DataFrame:
    return ranking.rank_by_score(scores(spark, data_dir), depth=depth)


def _score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_distribution(scores(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model's metrics and curves, and return its ranking quality and operating point."""
    return evaluate_score_log(
        spark, get_table_path(data_dir, SCORE_LOG), new_temp_path(spark, "evaluation")
    )


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard tables from saved artifacts and return the headline metrics per model."""
    artifacts_dir = new_temp_path(spark, "artifacts")
    run_concurrently(
        spark,
        lambda: evaluate_score_log(
            spark, get_table_path(data_dir, SCORE_LOG), artifacts_dir
        ),
        lambda: record_operations(
            spark,
            get_table_path(data_dir, TRANSACTIONS),
            get_table_path(data_dir, LATENCY_LOG),
            artifacts_dir,
        ),
    )
    return build_dashboard(spark, artifacts_dir, new_temp_path(spark, "report"))


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each distinct score, for choosing an alert threshold."""
    return ranking.thresholds(_score_distribution(spark, data_dir)).drop("point_no")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision, the prevalence baseline and the lift over it."""
    quality_df = metrics.ranking_quality(_score_distribution(spark, data_dir))
    return quality_df.select(
        "model_name", "pr_auc", "baseline_pr_auc", "lift_over_baseline"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and the class counts."""
    quality_df = metrics.ranking_quality(_score_distribution(spark, data_dir))
    return quality_df.selectExpr(
        "model_name",
        "fraud_total AS n_fraud",
        "n_rows - fraud_total AS n_legit",
        "roc_auc",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve."""
    return curves.pr_curve(_score_distribution(spark, data_dir))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and threshold when only the top k transactions can be reviewed."""
    return curves.precision_at(
        _ranked_scores(spark, data_dir, max(TEAM_CAPACITIES)), TEAM_CAPACITIES
    )


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions within the alert budget, ranked by review priority."""
    return ranking.alerts(_ranked_scores(spark, data_dir, ranking.alert_k()))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed fraud rate in ten quantile bins."""
    return curves.calibration(materialize(_score_distribution(spark, data_dir)))


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean scores of fraudulent and legitimate transactions."""
    return metrics.class_separation(scores(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model meets the quality thresholds for release."""
    return metrics.evaluate_quality_gate(_ranked_scores(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ranking quality and alert precision, with a separate alert budget per day."""
    daily_scores_df = (
        scores(spark, data_dir)
        .filter(is_finite("ts"))
        .withColumn("event_day", event_day())
    )
    keys = ["model_name", "event_day"]
    return metrics.evaluate(ranking.rank_by_score(daily_scores_df, keys), keys).drop(
        "lift_over_baseline"
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate transactions in equal-width score bins."""
    return curves.score_histogram(scores(spark, data_dir))


def budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision as a function of the alert budget."""
    return curves.budget_curve(_ranked_scores(spark, data_dir, curves.MAX_BUDGET))


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative gain curve: percentage of fraud caught vs. percentage of transactions reviewed."""
    return curves.gain_curve(_ranked_scores(spark, data_dir))


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision and ROC AUC with bounded error, for routine monitoring."""
    return approximate.approx_ranking_quality(scores(spark, data_dir))


def approx_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve using approximate deciles."""
    return approximate.approx_calibration(scores(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's later scores using a saved mapping fitted on its earlier labelled rows."""
    return recalibrate_scores(
        spark,
        get_table_path(data_dir, SCORE_LOG),
        new_temp_path(spark, "recalibration"),
    )
