"""End-to-end pipeline, from raw transactions to saved artifacts."""

import time
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation.ranking import ALERT_BUDGET
from tillwatch.jobs.dashboard import report_run
from tillwatch.jobs.evaluation import read_metrics, save_evaluation
from tillwatch.jobs.offline_table import build_offline_table, table_path
from tillwatch.jobs.results import read_results, write_results
from tillwatch.jobs.serving import warm_state
from tillwatch.jobs.training import TrainingResult, measure_importance, train_model
from tillwatch.model.boosting import DEFAULT_BOOSTING, Boosting
from tillwatch.model.split import TEST_FRACTION, split_counts
from tillwatch.runtime import new_temp_path, run_concurrently
from tillwatch.schema import SCORE_LOG_SCHEMA
from tillwatch.sources.payments import read_requests, rejected
from tillwatch.sources.tables import write_table
from tillwatch.streaming.replay import replay
from tillwatch.streaming.serving import (
    TIMED_BATCHES,
    get_serving_tables,
    stream_serving,
)

MODEL_NAME = "boosted_trees"


def run_everything(
    spark: SparkSession,
    transactions: str,
    requests: str,
    output: str,
    test_share: float = TEST_FRACTION,
    alert_budget: float = ALERT_BUDGET,
    settings: Boosting = DEFAULT_BOOSTING,
    serving_batches: int = TIMED_BATCHES,
) -> DataFrame:
    """Build features, train, evaluate and serve the model, and return the run results.

    Writes each stage's artifacts, the warmed-up `state` and `results.json`, overwriting existing output.
    Requests are served in at least `serving_batches` micro-batches, and their latencies are written to `timings`.
    """
    build_stats = build_offline_table(spark, transactions, output)
    training_result, warm_sec = run_concurrently(
        spark,
        lambda: train_model(
            spark, table_path(output), output, test_share, settings, without_copies=True
        ),
        lambda: _warm_up_state(spark, transactions, output),
    )
    split_stats, metrics, _ = run_concurrently(
        spark,
        lambda: split_counts(training_result.table, training_result.ts_split)
        .first()
        .asDict(),
        lambda: _evaluate(training_result, output, alert_budget),
        lambda: measure_importance(training_result, output),
    )
    write_results(
        spark,
        output,
        scale=asdict(build_stats),
        train=split_stats | {"fit_sec": training_result.fit_sec},
        metrics=metrics,
        latency=_serve(spark, requests, training_result, output, serving_batches)
        | {"warm_sec": warm_sec},
        config=dict(
            test_share=test_share,
            alert_budget=alert_budget,
            chunk_rows=build_stats.chunk_rows,
            seed=settings.seed,
        ),
    )
    return read_results(spark, output)


def _evaluate(
    training_result: TrainingResult, output: str, alert_budget: float
) -> dict:
    scores_df = (
        training_result.test_scores()
        .withColumn("model_name", F.lit(MODEL_NAME))
        .to(SCORE_LOG_SCHEMA)
    )
    save_evaluation(scores_df, output, alert_budget)
    metrics = read_metrics(scores_df.sparkSession, output).first()
    return metrics.asDict() if metrics else {}


def _warm_up_state(spark: SparkSession, transactions: str, output: str) -> float:
    start_time = time.perf_counter()
    warm_state(spark, transactions, f"{output}/state")
    return time.perf_counter() - start_time


def _serve(
    spark: SparkSession,
    requests: str,
    training_result: TrainingResult,
    output: str,
    min_batches: int,
) -> dict:
    """Serve the requests as a stream and measure latency. Runs in isolation so other jobs do not affect the timings."""
    start_time = time.perf_counter()
    requests_df = read_requests(spark, requests)
    temp_dir = new_temp_path(spark, "serving")
    pacing = replay(requests_df, "event_id", f"{temp_dir}/source", min_batches)
    paths = (
        f"{temp_dir}/source",
        f"{output}/state",
        training_result.model_path,
        temp_dir,
        f"{temp_dir}/checkpoint",
    )
    latency_df = stream_serving(spark, *paths, pacing)
    serve_sec = time.perf_counter() - start_time
    served_table, timings_table = get_serving_tables(spark, temp_dir)
    latency_stats, *_ = run_concurrently(
        spark,
        lambda: latency_df.first().asDict(),
        lambda: write_table(served_table.read(), f"{output}/served"),
        lambda: write_table(timings_table.read(), f"{output}/timings"),
        lambda: write_table(rejected(requests_df), f"{output}/rejected_requests"),
    )
    totals = {
        "n_calls": latency_stats["n_requests"],
        "throughput_eps": latency_stats["requests_per_sec"],
        "serve_sec": serve_sec,
    }
    return latency_stats | totals


def run_and_report(
    spark: SparkSession,
    transactions: str,
    requests: str,
    artifacts: str,
    report: str,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run the full pipeline, write its outputs to `artifacts` and a report to `report`, and return the key metrics."""
    run_everything(spark, transactions, requests, artifacts, settings=settings)
    return report_run(spark, artifacts, report)
