"""Serving latency metrics, computed from call logs with `call_id`, `feat_ms`, `score_ms` and `e2e_ms`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import safe_divide
from tillwatch.functions.clock import hour_start
from tillwatch.functions.validity import is_finite
from tillwatch.operators.quantiles import exact_quantiles

STAGES = ("feat", "score", "e2e")
PERCENTS = (50, 99)
PERCENTILE_COLUMNS = {
    f"{stage}_p{percent}_ms": (stage, percent)
    for stage in STAGES
    for percent in PERCENTS
}

BUDGET_MS = 25.0
MIN_THROUGHPUT_EPS = 1000.0
SKETCH_ACCURACY = 10_000


def _unpivot_stages(calls: DataFrame, *id_columns: str) -> DataFrame:
    return calls.unpivot(
        list(id_columns),
        [F.col(f"{stage}_ms").alias(stage) for stage in STAGES],
        "stage",
        "ms",
    )


def _throughput() -> Column:
    """Return the calls per second of a single, fully utilized scorer."""
    return safe_divide(1000 * F.count("*"), F.sum("e2e_ms"), float("nan")).alias(
        "throughput_eps"
    )


def stage_percentiles(calls: DataFrame, has_copies: bool = True) -> DataFrame:
    """Return one row with the exact `PERCENTILE_COLUMNS`, which are null if there are no calls.

    If the input has no duplicates, pass `has_copies=False` to pre-aggregate by latency before any shuffle.
    """
    return exact_quantiles(
        _unpivot_stages(calls, "call_id"), "ms", 100, ["stage"], PERCENTS, has_copies
    ).agg(
        *[
            F.max(
                F.when(
                    (F.col("stage") == stage) & (F.col("step") == percent),
                    F.col("quantile"),
                )
            ).alias(name)
            for name, (stage, percent) in PERCENTILE_COLUMNS.items()
        ]
    )


def latency_report(calls: DataFrame, budget_ms: float = BUDGET_MS) -> DataFrame:
    """Return one row with the call count, exact percentiles, throughput and a `within_budget` flag."""
    totals = (
        calls.select("call_id", "e2e_ms")
        .distinct()
        .agg(F.count("*").alias("n_calls"), _throughput())
    )
    percentiles = (
        stage_percentiles(calls).select(F.struct(*PERCENTILE_COLUMNS)).scalar()
    )
    report = totals.withColumn("percentiles", percentiles).select(
        "n_calls", "percentiles.*", "throughput_eps"
    )
    meets_throughput = is_finite("throughput_eps") & (
        F.col("throughput_eps") > MIN_THROUGHPUT_EPS
    )
    return report.withColumn(
        "within_budget",
        (meets_throughput & (F.col("e2e_p99_ms") < budget_ms)).eqNullSafe(True),
    )


def approx_percentiles_by_shard(calls: DataFrame) -> DataFrame:
    """Return the approximate p50 and p99 (rank error at most 0.001) and the exact maximum per shard and stage."""
    timings = _unpivot_stages(calls.drop("ts").distinct(), "shard")
    percentiles = F.percentile_approx(
        "ms", [percent / 100 for percent in PERCENTS], SKETCH_ACCURACY
    )
    return timings.groupBy("shard", "stage").agg(
        F.count("*").alias("n_calls"),
        *[percentiles[i].alias(f"p{percent}_ms") for i, percent in enumerate(PERCENTS)],
        F.max("ms").alias("max_ms"),
    )


def hourly_budget_breaches(calls: DataFrame, budget_ms: float = BUDGET_MS) -> DataFrame:
    """Flag each shard and hour in which over 1% of calls took at least `budget_ms`. Supports streaming input."""
    hourly_stats = (
        calls.filter(is_finite("ts"))
        .dropDuplicates(["call_id"])
        .groupBy("shard", hour_start())
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("e2e_ms") >= budget_ms).alias("n_slow"),
            F.max("e2e_ms").alias("max_e2e_ms"),
            _throughput(),
        )
    )
    return hourly_stats.withColumn("breached", 100 * F.col("n_slow") > F.col("n_calls"))
