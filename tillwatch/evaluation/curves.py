"""Data for evaluation charts. `ranked_df` comes from `rank_by_score`, `distribution_df` from `score_distribution`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.evaluation.ranking import (
    MODEL_KEYS,
    select_evaluation_columns,
    thresholds,
)
from tillwatch.functions.arithmetic import safe_divide, integer_divide
from tillwatch.functions.validity import is_fraud
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.operators.quantiles import quantiles

CALIBRATION_BINS = 10
HISTOGRAM_BINS = 59
BUDGET_POINTS = 40
MAX_BUDGET = 20_000


def pr_curve(distribution_df: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return recall and precision at each distinct score, plus endpoint 0 with recall 0 and precision 1."""
    true_positives = F.col("tp")
    point = F.struct(
        "point_no",
        "threshold",
        safe_divide(true_positives, true_positives + F.col("fn")).alias("recall"),
        (true_positives / (true_positives + F.col("fp"))).alias("precision"),
    )
    end_point = F.struct(
        F.lit(0).alias("point_no"),
        F.lit(None).alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"),
    )
    points = F.when(F.col("point_no") == 1, F.array(end_point, point)).otherwise(
        F.array(point)
    )
    return thresholds(distribution_df, keys).select(*keys, F.inline(points))


def gain_curve(ranked_df: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the cumulative percentage of rows reviewed and of fraud caught at each rank."""
    return ranked_df.select(
        *keys,
        "rank",
        "event_id",
        "n_fraud_caught",
        (100 * F.col("rank") / F.col("n_rows")).alias("reviewed_pct"),
        safe_divide(100 * F.col("n_fraud_caught"), "fraud_total").alias("caught_pct"),
    )


def precision_at(
    ranked_df: DataFrame, k_values: Sequence[int], keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the threshold, precision and recall of the top k rows, for each `requested_k` in `k_values`."""
    rank, k = F.col("rank"), F.col("k")
    # Also keep the first row to handle k = 0, and the last row to handle any k above the row count.
    candidates_df = ranked_df.filter(
        rank.isin(1, *k_values) | (rank == F.col("n_rows"))
    )
    points_df = (
        candidates_df.withColumn("requested_k", F.explode(F.lit(list(k_values))))
        .withColumn("k", F.least("requested_k", "n_rows"))
        .filter(rank == F.greatest(k, F.lit(1)))
    )
    true_positives = F.when(k > 0, F.col("n_fraud_caught")).otherwise(0)
    return points_df.select(
        *keys,
        "requested_k",
        k,
        F.when(k > 0, F.col("score"))
        .otherwise(F.lit(1).cast("float"))
        .alias("threshold"),
        safe_divide(true_positives, k).alias("precision"),
        safe_divide(true_positives, "fraud_total").alias("recall"),
        true_positives.alias("n_fraud_caught"),
        F.col("fraud_total").alias("n_fraud_total"),
    )


def budget_curve(
    ranked_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    n_points: int = BUDGET_POINTS,
    max_k: int = MAX_BUDGET,
) -> DataFrame:
    """Return alert precision at up to `n_points` evenly spaced budgets from 1 to `max_k` alerts."""
    rank = F.col("rank")
    max_budget = F.least("n_rows", F.lit(max_k))
    steps = F.sequence(F.lit(0), F.lit(n_points - 1))
    is_budget_point = F.exists(
        steps,
        lambda step: rank == 1 + integer_divide(step * (max_budget - 1), n_points - 1),
    )
    budgets_df = ranked_df.filter((rank <= max_k) & is_budget_point)
    return budgets_df.select(
        *keys,
        rank.alias("k"),
        "n_fraud_caught",
        (F.col("n_fraud_caught") / rank).alias("precision"),
        (100 * rank / F.col("n_rows")).alias("budget_pct"),
    )


def score_histogram(
    scores_df: DataFrame, keys: Sequence[str] = MODEL_KEYS, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows per class in equal-width bins over [0, 1], including empty bins. The last bin is right-inclusive."""
    score_bin = (
        F.least(F.floor(F.col("score").cast("double") * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("bin_no")
    )
    counts = F.struct(
        F.count_if(~is_fraud()).alias("n_legit"),
        F.count_if(is_fraud()).alias("n_fraud"),
    )
    counts_df = (
        select_evaluation_columns(scores_df, keys)
        .distinct()
        .groupBy(*keys, score_bin)
        .agg(counts.alias("counts"))
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin_no", "counts")))
    per_key_df = counts_df.groupBy(*keys).agg(counts_by_bin.alias("bins"))

    bin_no = F.col("bin_no")
    bin_counts = F.try_element_at("bins", bin_no)
    return per_key_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    ).select(
        *keys,
        bin_no,
        (bin_no / n_bins).alias("bin_low"),
        ((bin_no + 1) / n_bins).alias("bin_high"),
        *[
            F.coalesce(bin_counts[name], F.lit(0)).alias(name)
            for name in ("n_legit", "n_fraud")
        ],
    )


def count_edges_at_most(score: Column, max_edges: int) -> Column:
    """Count the elements of the `edges` column that are less than or equal to `score`."""
    return sum(
        F.when(F.get("edges", index) <= score, 1).otherwise(0)
        for index in range(max_edges)
    )


def calibration(
    distribution_df: DataFrame,
    keys: Sequence[str] = MODEL_KEYS,
    n_bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Return the mean score and fraud rate per exact quantile bin. Requires at least one key column.

    Bins with duplicate edges are merged. If fewer than two bins remain, equal-width bins are used instead.
    `distribution_df` is read twice, so pass a materialized DataFrame.
    """
    all_edges = F.sort_array(F.collect_set("quantile")).alias("cuts")
    edges_df = (
        quantiles(distribution_df, "score", n_bins, keys).groupBy(*keys).agg(all_edges)
    )

    min_edge = F.array_min("cuts")
    bin_width = (F.array_max("cuts") + 1e-9 - F.array_min("cuts")) / n_bins
    uniform_edges = F.transform(
        F.sequence(F.lit(1), F.lit(n_bins - 1)),
        lambda step: min_edge + step * bin_width,
    )
    inner_edges = F.when(
        F.size("cuts") >= 3, F.slice("cuts", 2, F.size("cuts") - 2)
    ).otherwise(uniform_edges)

    score = F.col("score").cast("double")
    binned_df = skew_safe_left_join(
        distribution_df,
        edges_df.select(*keys, inner_edges.alias("edges")),
        keys,
        spread_by="score",
    )
    return binned_df.groupBy(
        *keys, count_edges_at_most(score, n_bins - 1).alias("bin_no")
    ).agg(
        F.sum("rows_at").alias("n_rows"),
        (F.sum(score * F.col("rows_at")) / F.sum("rows_at")).alias("mean_pred"),
        (F.sum("fraud_at") / F.sum("rows_at")).alias("frac_pos"),
    )
