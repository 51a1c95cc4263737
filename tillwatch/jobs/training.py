"""Train models on the offline table and run scoring, comparison, backtest and ablation jobs."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation.metrics import evaluate
from tillwatch.evaluation.ranking import ALERT_BUDGET, alerts, rank_by_score
from tillwatch.evaluation.rules import flagged
from tillwatch.functions.rules import risk_score
from tillwatch.jobs.offline_table import read_offline_table
from tillwatch.model import boosting, importance, registry, split
from tillwatch.model.boosting import DEFAULT_BOOSTING, Boosting
from tillwatch.model.split import TEST_FRACTION
from tillwatch.operators.lookback import build_timeline
from tillwatch.runtime import run_concurrently
from tillwatch.schema import (
    BOOLEAN,
    BYTE,
    DOUBLE,
    FEATURE_NAMES,
    FLOAT,
    INT,
    LONG,
    STRING,
    layout,
)
from tillwatch.sources.payments import filter_valid_payments, read_transactions
from tillwatch.sources.tables import read_table, create_summary_df, write_and_read

TEST_SCORE_SCHEMA = layout(event_id=LONG, ts=DOUBLE, is_fraud=BYTE, score=FLOAT)

# FEATURE_NAMES lists the stateless event features first and the merchant features last.
FEATURE_SETS: Mapping[str, Sequence[str]] = {
    "event": FEATURE_NAMES[:3],
    "event_user": FEATURE_NAMES[:-2],
    "event_merchant": FEATURE_NAMES[:3] + FEATURE_NAMES[-2:],
    "all": FEATURE_NAMES,
}

_QUALITY = layout(pr_auc=DOUBLE, roc_auc=DOUBLE, alert_precision=DOUBLE)
_CURVE = layout(
    round_no=INT,
    n_fit=LONG,
    n_validation=LONG,
    fit_loss=DOUBLE,
    validation_loss=DOUBLE,
    is_best=BOOLEAN,
)
_FOLD = layout(
    fold=INT,
    ts_split=DOUBLE,
    train_rows=LONG,
    train_fraud=LONG,
    test_rows=LONG,
    test_fraud=LONG,
)
_ABLATION = layout(feature_set=STRING, n_features=INT, test_rows=LONG, test_fraud=LONG)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its saved path, per-round losses, source table and train/test split time."""

    model_path: str
    ts_split: float
    fit_sec: float
    model: PipelineModel = field(repr=False)
    table: DataFrame = field(repr=False)
    losses: DataFrame = field(repr=False)

    @property
    def test(self) -> DataFrame:
        """The held-out test set: rows after the split time."""
        return self.table.filter(split.is_test(self.ts_split))

    def test_scores(self) -> DataFrame:
        """Return labels and model scores for the test set."""
        return _score_rows(self.test, self.model)


def _score_rows(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return boosting.with_score(rows, model).select(*TEST_SCORE_SCHEMA.names)


def _prepare_training_data(
    spark: SparkSession,
    table: str,
    test_share: float,
    settings: Boosting,
    has_copies: bool,
) -> tuple[DataFrame, float, boosting.TrainingSet]:
    offline_df = read_offline_table(spark, table)
    ts_split = split.split_time(offline_df, test_share, has_copies)
    return (
        offline_df,
        ts_split,
        boosting.training_set(
            offline_df.filter(split.is_train(ts_split)), settings, has_copies
        ),
    )


def train_model(
    spark: SparkSession,
    table: str,
    output: str,
    test_share: float = TEST_FRACTION,
    settings: Boosting = DEFAULT_BOOSTING,
    without_copies: bool = False,
) -> TrainingResult:
    """Fit class-balanced boosted trees on the offline table, using a time-based train/test split.

    Uses early stopping on the validation loss. Writes `model`. Set `without_copies` if the table is known to have
    no duplicate rows (e.g. it was just built), so that the split needs almost no shuffle.
    """
    offline_df, ts_split, training_set = _prepare_training_data(
        spark, table, test_share, settings, not without_copies
    )
    start_time = time.perf_counter()
    model, loss_curve = boosting.fit(training_set, settings=settings)
    fit_sec = time.perf_counter() - start_time
    model_path = f"{output}/model"
    n_rows = training_set.n_fit + training_set.n_validation
    record = registry.TrainingRecord(
        ts_split, n_rows, training_set.n_fraud, loss_curve.validation
    )
    registry.save_model(spark, model, record, model_path)
    loss_rows = [
        (
            n_trees,
            training_set.n_fit,
            training_set.n_validation,
            *losses,
            n_trees == loss_curve.best_size,
        )
        for n_trees, losses in enumerate(zip(*loss_curve), start=1)
    ]
    return TrainingResult(
        model_path,
        ts_split,
        fit_sec,
        model,
        offline_df,
        create_summary_df(spark, loss_rows, _CURVE),
    )


def score_table(spark: SparkSession, table: str, model: str, output: str) -> DataFrame:
    """Score every row of an offline table with a saved model. Writes `scores`."""
    scores_df = _score_rows(
        read_offline_table(spark, table), registry.load_model(spark, model)
    )
    return write_and_read(scores_df, f"{output}/scores")


def check_saved_model(training_result: TrainingResult, output: str) -> DataFrame:
    """Score the full table with both the in-memory model and the model reloaded from storage. Writes `rescored`."""
    fitted_scores_df = boosting.with_score(
        training_result.table, training_result.model, "fitted_score"
    )
    comparison_df = boosting.with_score(
        fitted_scores_df,
        registry.load_model(
            training_result.table.sparkSession, training_result.model_path
        ),
    )
    rescored_df = comparison_df.select(
        "event_id",
        "is_fraud",
        split.split_name(training_result.ts_split),
        "fitted_score",
        "score",
    )
    return write_and_read(rescored_df, f"{output}/rescored")


def measure_importance(training_result: TrainingResult, output: str) -> DataFrame:
    """Compute permutation importance on the full test set. Writes `importance`."""
    return write_and_read(
        importance.permutation_importance(training_result.test, training_result.model),
        f"{output}/importance",
    )


def chart_top_features(spark: SparkSession, artifacts: str, output: str) -> DataFrame:
    """Return the top twelve features from the `importance` table in `artifacts`. Writes `top_features`."""
    importance_df = read_table(
        spark, f"{artifacts}/importance", importance.IMPORTANCE_SCHEMA
    )
    return write_and_read(
        importance.top_features(importance_df), f"{output}/top_features"
    )


def compare_with_rules(
    training_result: TrainingResult,
    transactions: str,
    output: str,
    budget: float = ALERT_BUDGET,
) -> DataFrame:
    """Return a one-row comparison of the model and the rule-based score on the same test set. Writes `comparison`."""
    events_df = filter_valid_payments(
        read_transactions(training_result.table.sparkSession, transactions)
    )
    # Events up to the split time only provide lookback history, so they are neither scored nor joined.
    flagged_df = flagged(
        build_timeline(events_df, answered=F.col("ts") > training_result.ts_split)
    )
    rule_scores_df = flagged_df.select("event_id", risk_score().alias("rule_score"))
    model_scores_df = training_result.test_scores().withColumnRenamed(
        "score", "model_score"
    )
    comparison_df = write_and_read(
        model_scores_df.join(rule_scores_df, "event_id"), f"{output}/comparison"
    )

    scorers = ("rule", "model")
    scores_df = comparison_df.unpivot(
        ["event_id", "is_fraud"],
        [F.col(f"{s}_score").alias(s) for s in scorers],
        "scorer",
        "score",
    )
    ranked_df = rank_by_score(scores_df, ["scorer"])
    shared_alerts_df = (
        alerts(ranked_df, ["scorer"], budget)
        .groupBy("event_id")
        .count()
        .filter(F.col("count") == len(scorers))
    )
    summary_df = evaluate(ranked_df, ["scorer"], budget).agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.max("fraud_total"), F.lit(0)).alias("test_fraud"),
        F.coalesce(F.max("alert_k"), F.lit(1)).alias("alert_k"),
        *[
            F.max(F.when(F.col("scorer") == scorer, F.col(metric))).alias(
                f"{scorer}_{metric}"
            )
            for scorer in scorers
            for metric in ("pr_auc", "roc_auc", "fraud_caught")
        ],
    )
    return summary_df.withColumn(
        "n_shared_alerts", shared_alerts_df.agg(F.count("*")).scalar()
    )


def _score_and_evaluate(test: DataFrame, model: PipelineModel, path: str) -> tuple:
    """Write the model's test scores and compute metrics from the saved output."""
    ranked_df = rank_by_score(write_and_read(_score_rows(test, model), path), keys=[])
    metrics = evaluate(ranked_df, keys=[]).select(*_QUALITY.names).first()
    return tuple(metrics or [None] * len(_QUALITY))


def backtest(
    spark: SparkSession,
    table: str,
    output: str,
    folds: int = 3,
    settings: Boosting = DEFAULT_BOOSTING,
    without_copies: bool = False,
) -> DataFrame:
    """Run a walk-forward backtest: train on all rows up to each of `folds` splits and test on rows up to the next.

    Writes `backtest/fold=N` with each fold's test scores. A fold that cannot be trained has null metrics.
    """
    offline_df = read_offline_table(spark, table)
    has_duplicates = not without_copies
    quantiles_df = split.time_quantiles(
        offline_df,
        folds + 1,
        None if has_duplicates else list(range(1, folds + 2)),
        has_duplicates,
    )
    split_times = dict(quantiles_df.select("step", "quantile").collect())

    def run_fold(fold: int) -> tuple:
        ts_split = split_times.get(fold)
        path = f"{output}/backtest/fold={fold}"
        train_df = offline_df.filter(split.is_train(ts_split))
        test_df = offline_df.filter(
            split.is_test(ts_split) & split.is_train(split_times.get(fold + 1))
        )
        try:
            model, _ = boosting.fit(
                boosting.training_set(train_df, settings, has_duplicates),
                settings=settings,
            )
            metrics = _score_and_evaluate(test_df, model, path)
        except boosting.MissingClass:
            unscored_df = test_df.withColumn("score", F.lit(None).cast("float")).select(
                *TEST_SCORE_SCHEMA.names
            )
            write_and_read(unscored_df, path)
            metrics = (None,) * len(_QUALITY)
        return (
            fold,
            ts_split,
            *split.class_counts(train_df),
            *split.class_counts(test_df),
            *metrics,
        )

    results = run_concurrently(
        spark, *[partial(run_fold, fold) for fold in range(1, folds + 1)]
    )
    return create_summary_df(spark, results, layout(_FOLD, _QUALITY))


def ablate(
    spark: SparkSession,
    table: str,
    output: str,
    test_share: float = TEST_FRACTION,
    settings: Boosting = DEFAULT_BOOSTING,
    without_copies: bool = False,
) -> DataFrame:
    """Train with and without user and merchant history features to measure each group's contribution.

    Writes `ablation/feature_set=NAME` with each model's test scores.
    """
    offline_df, ts_split, training_set = _prepare_training_data(
        spark, table, test_share, settings, not without_copies
    )
    test_df = offline_df.filter(split.is_test(ts_split))
    test_counts = split.class_counts(test_df)

    def run_feature_set(name: str, features: Sequence[str]) -> tuple:
        model, _ = boosting.fit(training_set, features, settings)
        return (
            name,
            len(features),
            *test_counts,
            *_score_and_evaluate(
                test_df, model, f"{output}/ablation/feature_set={name}"
            ),
        )

    results = run_concurrently(
        spark,
        *[
            partial(run_feature_set, *feature_set)
            for feature_set in FEATURE_SETS.items()
        ],
    )
    return create_summary_df(spark, results, layout(_ABLATION, _QUALITY))
