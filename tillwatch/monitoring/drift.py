"""Feature drift from the training distribution, measured by the population stability index (PSI)."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.functions.arithmetic import integer_divide
from tillwatch.functions.clock import event_day
from tillwatch.operators.quantiles import distribution
from tillwatch.schema import DOUBLE, FEATURE_NAMES, LONG, STRING, layout

PROFILE_BINS = 10
# Keeps the logarithm finite for an empty bin.
MIN_SHARE = 1e-6

PROFILE_SCHEMA = layout(
    feature=STRING, n_train=LONG, edges=ArrayType(DOUBLE), bin_rows=ArrayType(LONG)
)


def build_feature_profile(baseline: DataFrame, n_bins: int = PROFILE_BINS) -> DataFrame:
    """Return one row per feature in `PROFILE_SCHEMA`: its distinct exact quantiles as `edges`, and row counts per bin.

    Bins exclude their lower edge and include their upper edge, so the counts come from the same cumulative distribution.
    """
    unpivoted_df = baseline.unpivot([], list(FEATURE_NAMES), "feature", "value")
    value_counts = distribution(unpivoted_df, "value", ["feature"], has_copies=False)
    first_rank = F.col("rows_through") - F.col("rows_at")
    last_rank = F.col("rows_through") - 1
    quantile_ranks = [
        integer_divide(step * (F.col("rows_total") - 1), n_bins)
        for step in range(1, n_bins)
    ]
    edges = value_counts.filter(
        reduce(or_, [rank.between(first_rank, last_rank) for rank in quantile_ranks])
    )
    feature_edges = edges.groupBy("feature", F.col("rows_total").alias("n_train")).agg(
        F.sort_array(F.collect_list("value")).alias("edges"),
        F.sort_array(F.collect_list("rows_through")).alias("ends"),
    )
    starts = F.array_prepend("ends", 0)
    ends = F.array_append("ends", F.col("n_train"))
    return feature_edges.withColumn(
        "bin_rows", F.zip_with(starts, ends, lambda start, end: end - start)
    ).to(PROFILE_SCHEMA)


def daily_bin_counts(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Return `n_rows` per feature, day and non-empty `bin_no`. The profile's few edges are inlined as plan literals."""
    edges = dict(profile.select("feature", "edges").collect())

    def assign_bin(name: str) -> Column:
        exceeds_edge = [
            (F.col(name) > edge).cast("int") for edge in edges.get(name, [])
        ]
        return F.struct(
            F.lit(name).alias("feature"), sum(exceeds_edge, F.lit(0)).alias("bin_no")
        )

    binned_df = df.select(
        event_day(), F.inline(F.array(*map(assign_bin, FEATURE_NAMES)))
    )
    return binned_df.groupBy("feature", "event_day", "bin_no").agg(
        F.count("*").alias("n_rows")
    )


def population_stability_index(bin_counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute `psi` per feature and day from `daily_bin_counts`. It is 0 at the baseline and increases with drift."""
    daily_histograms = bin_counts.groupBy("feature", "event_day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.map_from_entries(F.collect_list(F.struct("bin_no", "n_rows"))).alias("seen"),
    )

    def compute_bin_psi(baseline_count: Column, bin_no: Column) -> Column:
        expected = F.greatest(baseline_count / F.col("n_train"), F.lit(MIN_SHARE))
        actual = F.greatest(
            F.try_element_at("seen", bin_no) / F.col("n_rows"), F.lit(MIN_SHARE)
        )
        return (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.transform("bin_rows", compute_bin_psi), F.lit(0.0), lambda acc, x: acc + x
    )
    return daily_histograms.join(F.broadcast(profile), "feature").select(
        "feature",
        "event_day",
        "n_train",
        F.size("bin_rows").alias("n_bins"),
        "n_rows",
        psi.alias("psi"),
    )
