"""Queries for time-based train/test splits, model training and evaluation on the stored transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import training as jobs
from tillwatch.jobs.drift import measure_drift
from tillwatch.jobs.feed import extend_offline_table
from tillwatch.jobs.full_run import run_and_report, run_everything
from tillwatch.jobs.offline_table import table_path
from tillwatch.jobs.promotion import retrain_and_promote
from tillwatch.jobs.serving import serve_requests
from tillwatch.model import importance, split
from tillwatch.operators.chance import with_permuted_columns
from tillwatch.plans.inputs import REQUESTS, TRANSACTIONS, events, get_table_path
from tillwatch.plans.prerequisites import (
    prepare_offline_table,
    prepare_feed_events,
    prepare_serving_artifacts,
    prepare_model,
)
from tillwatch.runtime import new_temp_path

SAMPLE_SIZES = (importance.SAMPLE_ROWS, 1000)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled transaction to the earlier training set or the later test set."""
    labels_df = split.labels(events(spark, data_dir))
    return labels_df.distinct().select(
        "*", split.split_name(split.split_time(labels_df))
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split timestamp and the row and fraud counts of the training and test sets."""
    labels_df = split.labels(events(spark, data_dir))
    return split.split_counts(labels_df.distinct(), split.split_time(labels_df))


def approx_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate split timestamp, computed without a sort, and the exact counts for that split."""
    labels_df = split.labels(events(spark, data_dir)).distinct()
    return split.split_counts(labels_df, split.approx_split_time(labels_df)).select(
        (F.col("train_rows") + F.col("test_rows")).alias("n_events"),
        (F.col("train_fraud") + F.col("test_fraud")).alias("n_fraud"),
        "*",
    )


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact split timestamp at each integer percentile, for choosing the test set size."""
    percentiles_df = split.time_quantiles(events(spark, data_dir), 100)
    return percentiles_df.select(
        F.col("step").alias("percent"),
        F.col("quantile").alias("ts_quantile"),
        "n_at_or_below",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training row so that both classes have the same total weight."""
    labels_df = split.labels(events(spark, data_dir))
    train_df = (
        labels_df.filter(split.is_train(split.split_time(labels_df)))
        .drop("ts")
        .distinct()
    )
    return train_df.select("*", split.balanced_weight(*split.class_counts(train_df)))


def importance_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible samples of the test set for quick feature importance estimates."""
    labels_df = split.labels(events(spark, data_dir))
    return importance.draw_samples(
        labels_df.filter(split.is_test(split.split_time(labels_df))), SAMPLE_SIZES
    )


def shuffled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three permutations of the `amount` column across all test rows."""
    events_df = events(spark, data_dir)
    test_df = (
        events_df.filter(split.is_test(split.split_time(events_df)))
        .select("event_id", "amount")
        .distinct()
    )
    return with_permuted_columns(
        test_df, test_df.columns, test_df.count(), importance.REPEATS
    ).select(
        "repeat_no",
        "event_id",
        "amount",
        F.col("donor.event_id").alias("donor_event_id"),
        F.col("donor.amount").alias("shuffled_amount"),
    )


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree ensemble on the earlier transactions and score the later, held-out ones."""
    return prepare_model(
        spark, data_dir, new_temp_path(spark, "training")
    ).test_scores()


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss after each tree, stopping early once validation loss has not improved for twenty trees."""
    return prepare_model(spark, data_dir, new_temp_path(spark, "training")).losses


def rescored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full offline table with the model before saving and after reloading it."""
    output_dir = new_temp_path(spark, "rescoring")
    return jobs.check_saved_model(
        prepare_model(spark, data_dir, output_dir), output_dir
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's importance as the drop in average precision when it is permuted across all test rows."""
    output_dir = new_temp_path(spark, "importance")
    return jobs.measure_importance(
        prepare_model(spark, data_dir, output_dir), output_dir
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve features by permutation importance."""
    output_dir = new_temp_path(spark, "importance")
    jobs.measure_importance(prepare_model(spark, data_dir, output_dir), output_dir)
    return jobs.chart_top_features(spark, output_dir, output_dir)


def model_vs_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the rule-based score on the same test set and alert budget."""
    output_dir = new_temp_path(spark, "comparison")
    return jobs.compare_with_rules(
        prepare_model(spark, data_dir, output_dir),
        get_table_path(data_dir, TRANSACTIONS),
        output_dir,
    )


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate models retrained at three points in time."""
    output_dir = new_temp_path(spark, "backtest")
    return jobs.backtest(
        spark,
        prepare_offline_table(spark, data_dir, output_dir),
        output_dir,
        without_copies=True,
    )


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with and without user and merchant history features."""
    output_dir = new_temp_path(spark, "ablation")
    return jobs.ablate(
        spark,
        prepare_offline_table(spark, data_dir, output_dir),
        output_dir,
        without_copies=True,
    )


def served_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features and score from the state snapshot and the saved model."""
    output_dir = new_temp_path(spark, "serving")
    state_path, model_path = prepare_serving_artifacts(spark, data_dir, output_dir)
    return serve_requests(
        spark, get_table_path(data_dir, REQUESTS), state_path, model_path, output_dir
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return one row of key metrics from its results document."""
    input_paths = get_table_path(data_dir, TRANSACTIONS), get_table_path(
        data_dir, REQUESTS
    )
    metrics_by_section = {
        "scale": ("n_events", "n_fraud", "n_tracked_users"),
        "train": ("ts_split", "train_rows", "test_rows", "train_fraud", "test_fraud"),
        "metrics": (
            *("pr_auc", "roc_auc", "baseline_pr_auc", "lift_over_baseline"),
            *(
                "alert_k",
                "alert_precision",
                "alert_recall",
                "alert_threshold",
                "fraud_caught",
            ),
        ),
    }
    return run_everything(spark, *input_paths, new_temp_path(spark, "run")).select(
        *[
            f"{section}.{name}"
            for section, names in metrics_by_section.items()
            for name in names
        ],
        F.col("latency.n_calls").alias("n_served"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, generate its report and return the key metrics, including measured serving latency."""
    input_paths = (
        get_table_path(data_dir, TRANSACTIONS),
        get_table_path(data_dir, REQUESTS),
    )
    output_dir = new_temp_path(spark, "run")
    return run_and_report(
        spark, *input_paths, f"{output_dir}/artifacts", f"{output_dir}/report"
    )


def promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model with a challenger retrained after ingesting the feed, and select which one to serve."""
    output_dir = new_temp_path(spark, "promotion")
    prepare_feed_events(
        spark,
        data_dir,
        output_dir,
        lambda: prepare_serving_artifacts(spark, data_dir, output_dir),
    )
    extend_offline_table(
        spark, f"{output_dir}/events", f"{output_dir}/state", table_path(output_dir)
    )
    return retrain_and_promote(
        spark, table_path(output_dir), f"{output_dir}/model", f"{output_dir}/retraining"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from its training distribution for each day after the split."""
    output_dir = new_temp_path(spark, "drift")
    return measure_drift(
        spark,
        prepare_offline_table(spark, data_dir, output_dir),
        f"{output_dir}/profile",
        output_dir,
    )
