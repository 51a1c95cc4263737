"""Retrain on the updated offline table and promote the candidate only if it outperforms the serving model."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.evaluation.metrics import evaluate, evaluate_quality_gate
from tillwatch.evaluation.ranking import rank_by_score
from tillwatch.jobs.training import train_model
from tillwatch.model import registry, split
from tillwatch.model.boosting import (
    DEFAULT_BOOSTING,
    Boosting,
    last_improvement,
    with_score,
)
from tillwatch.runtime import materialize
from tillwatch.schema import BOOLEAN, DOUBLE, INT, LONG, STRING, layout
from tillwatch.sources.tables import create_summary_df, write_and_read, write_table

INCUMBENT, CANDIDATE = ROLES = ("incumbent", "candidate")

_QUALITY = layout(pr_auc=DOUBLE, roc_auc=DOUBLE, alert_precision=DOUBLE, passed=BOOLEAN)
_TRAINING = layout(
    role=STRING,
    ts_split=DOUBLE,
    train_rows=LONG,
    train_fraud=LONG,
    test_rows=LONG,
    test_fraud=LONG,
)
DECISION_SCHEMA = layout(
    layout(_TRAINING, last_improving_round=INT, n_trees=INT),
    _QUALITY,
    is_served=BOOLEAN,
)
LOSS_SCHEMA = layout(role=STRING, round_no=INT, validation_loss=DOUBLE)


def retrain_and_promote(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    test_share: float = split.TEST_FRACTION,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a candidate on the offline table and promote it if it outperforms the serving `model`.

    Both models are loaded from storage and evaluated on the candidate's test set. The candidate must pass the quality
    gate and have strictly higher average precision. Writes `candidate/model`, `validation_losses`,
    `comparison` with both scores for every test row, and the `decision`, which is returned.
    """
    models = {INCUMBENT: registry.load_model(spark, model)}
    records = {INCUMBENT: registry.load_record(spark, model)}
    training_result = train_model(
        spark, table, f"{output}/{CANDIDATE}", test_share, settings
    )
    models[CANDIDATE] = registry.load_model(spark, training_result.model_path)
    records[CANDIDATE] = registry.load_record(spark, training_result.model_path)
    loss_rows = [
        (role, *round_loss)
        for role in ROLES
        for round_loss in enumerate(records[role].validation_losses, start=1)
    ]
    write_table(
        create_summary_df(spark, loss_rows, LOSS_SCHEMA), f"{output}/validation_losses"
    )

    scored_df = with_score(
        with_score(training_result.test, models[INCUMBENT], INCUMBENT),
        models[CANDIDATE],
        CANDIDATE,
    )
    comparison_df = write_and_read(
        scored_df.select("event_id", "is_fraud", *ROLES), f"{output}/comparison"
    )
    metrics = _evaluate_roles(comparison_df)
    test_counts = split.class_counts(comparison_df)
    should_promote = (
        metrics[CANDIDATE]["passed"]
        and metrics[CANDIDATE]["pr_auc"] > metrics[INCUMBENT]["pr_auc"]
    )
    serving_role = CANDIDATE if should_promote else INCUMBENT

    def build_decision_row(role: str) -> tuple:
        *training_stats, losses = records[role]
        boosting_stats = (
            last_improvement(losses, settings),
            models[role].stages[-1].getNumTrees,
        )
        return (
            role,
            *training_stats,
            *test_counts,
            *boosting_stats,
            *map(metrics[role].get, _QUALITY.names),
            role == serving_role,
        )

    decision_df = write_and_read(
        create_summary_df(spark, [*map(build_decision_row, ROLES)], DECISION_SCHEMA),
        f"{output}/decision",
    )
    if should_promote:
        registry.promote_model(spark, models[CANDIDATE], records[CANDIDATE], model)
    return decision_df


def _evaluate_roles(comparison_df: DataFrame) -> dict[str, dict]:
    """Return each role's metrics and whether it `passed` the quality gate. Both fail if the test set is empty."""
    ranked_df = materialize(
        rank_by_score(
            comparison_df.unpivot(
                ["event_id", "is_fraud"], list(ROLES), "role", "score"
            ),
            ["role"],
        )
    )
    metric_rows = (
        evaluate(ranked_df, ["role"])
        .join(evaluate_quality_gate(ranked_df, ["role"]), "role")
        .collect()
    )
    return dict.fromkeys(ROLES, {"passed": False}) | {
        row["role"]: row.asDict() for row in metric_rows
    }
