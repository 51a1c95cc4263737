"""Evaluate scored tables and save the results for reporting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation import curves
from tillwatch.evaluation.metrics import METRICS_SCHEMA, evaluate
from tillwatch.evaluation.ranking import ALERT_BUDGET, rank_by_score, score_distribution
from tillwatch.functions.validity import is_usable_score
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import DOUBLE, FLOAT, INT, LONG, STRING, layout
from tillwatch.sources import files
from tillwatch.sources.logs import read_score_log, filter_labelled_scores
from tillwatch.sources.tables import (
    read_json_summary,
    write_and_read,
    write_json_summary,
    write_table,
)

logger = logging.getLogger(__name__)

MODEL_METRICS_SCHEMA = layout(layout(model_name=STRING), METRICS_SCHEMA)
PR_CURVE_SCHEMA = layout(
    model_name=STRING, point_no=LONG, threshold=FLOAT, recall=DOUBLE, precision=DOUBLE
)
CALIBRATION_SCHEMA = layout(
    model_name=STRING, bin_no=INT, n_rows=LONG, mean_pred=DOUBLE, frac_pos=DOUBLE
)


def read_metrics(spark: SparkSession, artifacts_dir: str) -> DataFrame:
    """Read the saved metrics, one row per model."""
    return read_json_summary(
        spark, f"{artifacts_dir}/metrics.json", MODEL_METRICS_SCHEMA
    )


def save_evaluation(
    scores: DataFrame, output: str, alert_budget: float = ALERT_BUDGET
) -> DataFrame:
    """Write `metrics.json`, `pr_curve`, `calibration` and the deduplicated `scores`, and return those scores.

    The rows are shuffled once, to deduplicate and rank them. All other outputs are derived from the ranked rows and
    shuffle only counts per distinct score.
    """
    spark = scores.sparkSession
    ranked_df = materialize(rank_by_score(scores, keep=["ts"]))

    def save_curves() -> None:
        distribution_df = materialize(score_distribution(ranked_df, has_copies=False))
        run_concurrently(
            spark,
            lambda: write_table(curves.pr_curve(distribution_df), f"{output}/pr_curve"),
            lambda: write_table(
                curves.calibration(distribution_df), f"{output}/calibration"
            ),
        )

    saved_scores_df, *_ = run_concurrently(
        spark,
        lambda: write_and_read(ranked_df.select(scores.columns), f"{output}/scores"),
        lambda: write_json_summary(
            evaluate(ranked_df, budget=alert_budget), f"{output}/metrics.json"
        ),
        save_curves,
    )
    return saved_scores_df


def evaluate_score_log(
    spark: SparkSession, scores: str, output: str, alert_budget: float = ALERT_BUDGET
) -> DataFrame:
    """Evaluate each model in a score log and return the saved metrics.

    Writes the outputs of `save_evaluation`, plus `rows.json` with counts of read, used, invalid and duplicate rows.
    """
    score_log_df = read_score_log(spark, scores)
    n_used, (n_read, n_usable) = run_concurrently(
        spark,
        lambda: save_evaluation(
            filter_labelled_scores(score_log_df), output, alert_budget
        ).count(),
        lambda: score_log_df.agg(F.count("*"), F.count_if(is_usable_score())).first(),
    )
    row_counts = {
        "read": n_read,
        "used": n_used,
        "unusable": n_read - n_usable,
        "repeated": n_usable - n_used,
    }
    files.write_metadata(spark, f"{output}/rows.json", row_counts)
    logger.info(
        "evaluated %s, leaving out %d rows: %s", scores, n_read - n_used, row_counts
    )
    return read_metrics(spark, output)
