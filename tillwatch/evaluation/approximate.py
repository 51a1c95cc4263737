"""Approximate metrics with bounded error that avoid sorting the scored rows. Both require at least one key column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.curves import CALIBRATION_BINS, count_edges_at_most
from tillwatch.evaluation.metrics import compute_auc_metrics
from tillwatch.evaluation.ranking import MODEL_KEYS, select_evaluation_columns
from tillwatch.functions.validity import is_fraud
from tillwatch.operators.joins import skew_safe_left_join

BUCKETS_PER_OCTAVE = 4096
MAX_FRAUD_SHARE = 1 / 4000
DECILE_ACCURACY = 2000

# Sentinel bucket for a score of 0, whose logarithm is undefined. All other scores map to buckets <= 0.
_ZERO_SCORE_BUCKET = 1


def approx_ranking_quality(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Estimate average precision within 0.01 and ROC AUC within 0.002 from a bounded-size histogram.

    Scores are grouped into logarithmic buckets and treated as tied within each bucket. Only buckets with
    fraud rows introduce error, and fewer fraud rows mean less error: with a share s of all fraud per bucket,
    it is at most s / 2 for ROC AUC and about 2 s ln(1 / s) for average precision. The few buckets above
    `MAX_FRAUD_SHARE` therefore keep their exact scores.
    """
    bucket = F.coalesce(
        F.floor(F.log2("score") * BUCKETS_PER_OCTAVE), F.lit(_ZERO_SCORE_BUCKET)
    )
    bucketed_df = select_evaluation_columns(scores_df, keys).withColumn("cell", bucket)
    fraud_counts_df = (
        bucketed_df.filter(is_fraud()).distinct().groupBy(*keys, "cell").count()
    )
    is_heavy = F.col("count") > MAX_FRAUD_SHARE * F.sum("count").over(
        Window.partitionBy(*keys)
    )
    heavy_buckets_df = fraud_counts_df.select(
        *keys, "cell", is_heavy.alias("heavy")
    ).filter("heavy")

    histogram_df = (
        skew_safe_left_join(
            bucketed_df.distinct(),
            heavy_buckets_df,
            [*keys, "cell"],
            spread_by="event_id",
        )
        .groupBy(
            *keys, "cell", F.when(F.col("heavy"), F.col("score")).alias("exact_score")
        )
        .agg(
            F.max("score").alias("top"),
            F.count("*").alias("n_rows"),
            F.sum("is_fraud").alias("n_fraud"),
        )
    )
    score_desc_window = Window.partitionBy(*keys).orderBy(F.desc("top"))
    cumulative_df = histogram_df.withColumns(
        {
            "tp": F.sum("n_fraud").over(score_desc_window),
            "fp": F.sum(F.col("n_rows") - F.col("n_fraud")).over(score_desc_window),
        }
    )
    return compute_auc_metrics(cumulative_df, keys).select(
        *keys, "n_rows", F.col("fraud_total").alias("n_fraud"), "pr_auc", "roc_auc"
    )


def approx_calibration(
    scores_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    n_bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Compute calibration using approximate quantiles as bin edges. Each bin's statistics are exact for its rows."""
    deduplicated_df = select_evaluation_columns(scores_df, keys).distinct()
    quantile_levels = [i / n_bins for i in range(1, n_bins)]
    edges_df = deduplicated_df.groupBy(*keys).agg(
        F.percentile_approx("score", quantile_levels, DECILE_ACCURACY).alias("edges")
    )
    binned_df = (
        skew_safe_left_join(deduplicated_df, edges_df, keys, spread_by="event_id")
        .groupBy(
            *keys, count_edges_at_most(F.col("score"), n_bins - 1).alias("n_edges")
        )
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count("*").alias("n_rows"),
            F.avg(F.col("score").cast("double")).alias("mean_pred"),
            F.avg("is_fraud").alias("frac_pos"),
        )
    )
    key_window = Window.partitionBy(*keys)
    return binned_df.select(
        *keys,
        (F.row_number().over(key_window.orderBy("n_edges")) - 1).alias("bin_no"),
        *binned_df.columns[len(keys) + 1 :],
        F.sum("n_rows").over(key_window).alias("model_rows"),
    )
