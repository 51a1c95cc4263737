"""Build dashboard data from saved artifacts only: headline metrics and one table per chart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation import curves
from tillwatch.evaluation.ranking import MODEL_KEYS, rank_by_score
from tillwatch.functions.arithmetic import safe_divide
from tillwatch.jobs.evaluation import CALIBRATION_SCHEMA, PR_CURVE_SCHEMA, read_metrics
from tillwatch.jobs.results import read_results, update_results
from tillwatch.jobs.training import chart_top_features
from tillwatch.monitoring.latency import PERCENTILE_COLUMNS, latency_report
from tillwatch.monitoring.traffic import ingest_stats
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import DOUBLE, INT, SCORE_LOG_SCHEMA, STRING, layout
from tillwatch.sources.logs import read_latency_log, filter_valid_calls
from tillwatch.sources.payments import read_transactions
from tillwatch.sources.tables import read_table, create_summary_df, write_and_read

_BREAKDOWN_SCHEMA = layout(stage=STRING, percentile=INT, ms=DOUBLE)


def record_operations(
    spark: SparkSession, transactions: str, latency_log: str, output: str
) -> None:
    """Summarize logged traffic and call latencies in the `scale` and `latency` sections of `results.json`."""
    scale, latency = run_concurrently(
        spark,
        lambda: ingest_stats(read_transactions(spark, transactions)).first(),
        lambda: latency_report(
            filter_valid_calls(read_latency_log(spark, latency_log))
        ).first(),
    )
    update_results(spark, output, scale=scale.asDict(), latency=latency.asDict())


def build_dashboard(spark: SparkSession, artifacts: str, output: str) -> DataFrame:
    """Write chart tables from saved artifacts, and return the headline metrics for each model.

    The artifacts come from either a full run, or a score log evaluation combined with `record_operations`.
    """
    metrics = read_metrics(spark, artifacts)
    results = read_results(spark, artifacts).first()
    schemas = {
        "scores": SCORE_LOG_SCHEMA,
        "pr_curve": PR_CURVE_SCHEMA,
        "calibration": CALIBRATION_SCHEMA,
    }
    scores, pr_curve, calibration = (
        read_table(spark, f"{artifacts}/{name}", schemas[name]) for name in schemas
    )

    latency = results["latency"]
    headline = metrics.select(
        "model_name",
        F.lit(results["scale"]["n_events"]).cast("long").alias("n_events"),
        *[
            F.lit(latency[name]).cast("double").alias(name)
            for name in ("e2e_p50_ms", "e2e_p99_ms", "throughput_eps")
        ],
        "pr_auc",
        "lift_over_baseline",
        "roc_auc",
        (100 * F.col("alert_precision")).alias("alert_precision_pct"),
        safe_divide(100 * F.col("fraud_caught"), "fraud_total").alias("caught_pct"),
    )
    reference_points = metrics.select(
        "model_name", "baseline_pr_auc", "alert_recall", "alert_precision"
    )
    latency_rows = [
        (*stage_and_percentile, latency[name])
        for name, stage_and_percentile in PERCENTILE_COLUMNS.items()
    ]
    ranked_scores = materialize(rank_by_score(scores))
    chart_builders = {
        "headline": lambda: headline,
        "pr_series": lambda: skew_safe_left_join(
            pr_curve, reference_points, MODEL_KEYS, spread_by="point_no"
        ),
        "score_histogram": lambda: curves.score_histogram(scores),
        "precision_budget_curve": lambda: curves.budget_curve(ranked_scores),
        "gain_curve": lambda: curves.gain_curve(ranked_scores),
        "calibration_curve": lambda: calibration,
        "latency_breakdown": lambda: create_summary_df(
            spark, latency_rows, _BREAKDOWN_SCHEMA
        ),
    }

    def write_chart(name: str, build_chart: Callable[[], DataFrame]) -> DataFrame:
        return write_and_read(build_chart(), f"{output}/{name}")

    return run_concurrently(
        spark,
        *[
            partial(write_chart, *named_builder)
            for named_builder in chart_builders.items()
        ],
    )[0]


def report_run(spark: SparkSession, artifacts: str, output: str) -> DataFrame:
    """Write the report for a full run from its artifacts only: the dashboard, `top_features` and `run_headline`.

    Returns `run_headline`, a single row with the run's data volume, model quality and serving latency.
    """
    _, top_features = run_concurrently(
        spark,
        lambda: build_dashboard(spark, artifacts, output),
        lambda: chart_top_features(spark, artifacts, output),
    )
    pct_numerator = 100 * F.col("metrics.fraud_caught")
    quality_metrics = (
        "alert_k",
        "baseline_pr_auc",
        "pr_auc",
        "roc_auc",
        "lift_over_baseline",
        "fraud_caught",
    )
    headline = read_results(spark, artifacts).select(
        "scale.n_events",
        F.col("latency.n_calls").alias("n_served"),
        "train.test_rows",
        "train.test_fraud",
        *[f"metrics.{name}" for name in quality_metrics],
        (pct_numerator / F.col("metrics.alert_k")).alias("alert_precision_pct"),
        safe_divide(pct_numerator, "train.test_fraud").alias("caught_pct"),
        F.lit(top_features.filter("rank = 1").first()["feature"]).alias("top_feature"),
        F.col("scale.elapsed_sec").alias("build_sec"),
        "train.fit_sec",
        "scale.events_per_sec",
        *[f"latency.{name}" for name in (*PERCENTILE_COLUMNS, "throughput_eps")],
    )
    return write_and_read(headline, f"{output}/run_headline")
