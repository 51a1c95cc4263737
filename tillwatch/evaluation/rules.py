"""Apply the fraud detection rules to transactions and evaluate them against the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.definitions import select_features
from tillwatch.features.state import TIME_ORDER
from tillwatch.features.vector import featurize
from tillwatch.functions.arithmetic import safe_divide
from tillwatch.functions.clock import MINUTE
from tillwatch.functions.rules import (
    DEFAULT_RULES,
    PATTERNS,
    RULE_FEATURES,
    RuleThresholds,
    flag_count,
)
from tillwatch.functions.validity import is_fraud, is_labelled
from tillwatch.operators.lookback import build_timeline
from tillwatch.operators.running import with_running_aggregates
from tillwatch.operators.slicing import plan_slices
from tillwatch.runtime import materialize

EPISODE_GAP_SEC = 5 * MINUTE


def flagged(
    payments_df: DataFrame,
    keep: Sequence[str] = ("event_id",),
    rules: RuleThresholds = DEFAULT_RULES,
) -> DataFrame:
    """Return the columns in `keep` and one flag per fraud pattern, evaluated on unrounded features."""
    features_df = featurize(payments_df, select_features(*RULE_FEATURES), keep=keep)
    return features_df.withColumns(rules.flags()).select(*keep, *PATTERNS)


def rule_performance(
    events_df: DataFrame, rules: RuleThresholds = DEFAULT_RULES
) -> DataFrame:
    """Compute alert counts, precision and recall on labelled events, for each rule and for 'any' rule."""
    labelled_df = flagged(events_df, ["is_fraud"], rules).filter(is_labelled())
    has_single_flag = flag_count() == 1
    rule_metrics = []
    for name, is_flagged in (
        {name: F.col(name) for name in PATTERNS} | {"any": flag_count() > 0}
    ).items():
        n_flagged = F.count_if(is_flagged)
        true_positives = F.count_if(is_flagged & is_fraud())
        rule_metrics.append(
            F.struct(
                F.lit(name).alias("rule"),
                n_flagged.alias("n_flagged"),
                true_positives.alias("n_fraud_caught"),
                F.count_if(is_flagged & is_fraud() & has_single_flag).alias(
                    "n_fraud_alone"
                ),
                safe_divide(true_positives, n_flagged).alias("precision"),
                safe_divide(true_positives, F.count_if(is_fraud())).alias("recall"),
            )
        )
    return labelled_df.agg(F.array(*rule_metrics).alias("lines")).select(
        F.inline("lines")
    )


def fraud_episodes(
    events_df: DataFrame,
    gap_sec: float = EPISODE_GAP_SEC,
    rules: RuleThresholds = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize fraud per user, reporting each episode's first flagged position and the amount lost before it."""
    timeline_df = build_timeline(events_df, answered=is_fraud().eqNullSafe(True))
    fraud_df = materialize(
        flagged(timeline_df, ["event_id", "ts", "user_id", "amount"], rules)
    )

    slice_plan = plan_slices(fraud_df, ["user_id"], TIME_ORDER)
    numbered_df = with_running_aggregates(
        slice_plan.assign(fraud_df),
        slice_plan,
        sums={"no": F.lit(1)},
        earlier_maxima={"last_ts": F.col("ts")},
    )
    row_number = F.col("no")
    episode_start = F.col("start")
    markers = {
        "start": F.when(
            F.isnull("last_ts") | (F.col("ts") - F.col("last_ts") > gap_sec), row_number
        ),
        "last_flag": F.when(flag_count() > 0, row_number),
    }
    sessionized_df = with_running_aggregates(
        numbered_df, slice_plan, earlier_maxima=markers
    )
    sessionized_df = sessionized_df.withColumns(
        {name: F.greatest(name, marker) for name, marker in markers.items()}
    )

    is_undetected = F.isnull("last_flag") | (F.col("last_flag") < episode_start)
    episodes_df = sessionized_df.groupBy("user_id", episode_start).agg(
        F.min_by("event_id", row_number).alias("first_event_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_events"),
        F.sum("amount").alias("amount_sum"),
        F.min(F.when(~is_undetected, row_number - episode_start + 1)).alias(
            "first_flagged_no"
        ),
        F.sum(F.when(is_undetected, F.col("amount")).otherwise(0.0)).alias(
            "amount_before_flag"
        ),
    )
    return episodes_df.select("first_event_id", "user_id", *episodes_df.columns[3:])
