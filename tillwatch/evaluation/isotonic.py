"""Exact isotonic regression of the label on the score, fitted for all models at once.

The fit is a step function over blocks of adjacent scores. The pool adjacent violators algorithm (PAVA) gives the same
blocks in any merge order, so each slice of a model's scores is pooled independently and the results are then pooled
together. The blocks' fraud rates are distinct fractions, so `n` rows produce at most about `n ** (2 / 3)` blocks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.evaluation.ranking import MODEL_KEYS
from tillwatch.functions.arithmetic import integer_divide
from tillwatch.operators.running import with_running_aggregates
from tillwatch.operators.slicing import SLICE_COLUMN, plan_slices

_SLICES_PER_MERGE = 256


def pool_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks (low, high, n_rows, n_fraud) until their fraud rates are strictly increasing."""
    blocks = blocks.sort_by("low")
    # A block without fraud cannot exceed the previous block's rate, so only blocks with fraud can start a new pool.
    starts = np.union1d([0], np.flatnonzero(blocks["n_fraud"]))
    sums = [
        np.add.reduceat(blocks[name].to_numpy(), starts).tolist()
        for name in ("n_rows", "n_fraud")
    ]
    pools: list[tuple[int, int, int]] = []
    for start, n_rows, n_fraud in zip(starts.tolist(), *sums):
        while pools and pools[-1][2] * n_rows >= n_fraud * pools[-1][1]:
            start, prev_n_rows, prev_n_fraud = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_fraud = n_fraud + prev_n_fraud
        pools.append((start, n_rows, n_fraud))

    starts, n_rows, n_fraud = np.array(pools).T
    pooled = {
        "high": blocks["high"].take(np.append(starts[1:], len(blocks)) - 1),
        "n_rows": n_rows,
        "n_fraud": n_fraud,
    }
    return pa.table(
        {name: blocks[name].take(starts) for name in blocks.column_names} | pooled
    )


def fit_isotonic_blocks(
    labelled_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Fit a non-decreasing least-squares mapping per key and return its blocks (low, high, n_rows, n_fraud).

    `labelled_df` must hold distinct rows with `score` and `is_fraud`. Scores in a block map to its fraud rate.
    """
    slice_plan = plan_slices(labelled_df, keys, ["score"])
    score = F.col("score").cast("double")
    score_groups = slice_plan.assign(labelled_df).groupBy(
        *keys, SLICE_COLUMN, score.alias("low"), score.alias("high")
    )
    blocks = score_groups.agg(
        F.count("*").alias("n_rows"), F.sum("is_fraud").alias("n_fraud")
    )
    for slices_per_group in (1, _SLICES_PER_MERGE, _SLICES_PER_MERGE**3):
        slice_groups = blocks.groupBy(
            *keys, integer_divide(F.col(SLICE_COLUMN), slices_per_group)
        )
        blocks = slice_groups.applyInArrow(pool_violators, blocks.schema.toNullable())
        if slices_per_group > len(slice_plan.cuts):
            break
    return blocks.drop(SLICE_COLUMN)


def with_calibrated_score(
    scores_df: DataFrame, blocks: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Add `calibrated_score` from each key's fit, interpolating linearly between blocks and clamping outside them.

    Blocks and rows are unioned and sorted so that each row picks up the nearest preceding block, as in an as-of join.
    The fitted blocks are therefore never broadcast, regardless of their size.
    """
    window = Window.partitionBy(*keys).orderBy("low")
    fraud_rate = F.col("n_fraud") / F.col("n_rows")
    lead_columns = [
        F.lead(value).over(window).alias(name)
        for name, value in (("next_low", "low"), ("next_share", fraud_rate))
    ]
    segments_df = blocks.select(
        *keys,
        F.when(F.row_number().over(window) > 1, F.col("low"))
        .otherwise(-1.0)
        .alias("_at"),
        F.lit(0).alias("_is_row"),
        F.lit(0).cast("long").alias("event_id"),
        F.struct("high", fraud_rate.alias("share"), *lead_columns).alias("_own"),
    )
    tagged_df = scores_df.withColumns(
        {"_at": F.col("score").cast("double"), "_is_row": F.lit(1)}
    )
    slice_plan = plan_slices(tagged_df, keys, ["_at", "_is_row", "event_id"])
    combined_df = slice_plan.gather(
        tagged_df.unionByName(segments_df, allowMissingColumns=True)
    )
    matched_df = with_running_aggregates(
        combined_df, slice_plan, earlier_maxima={"_block": F.col("_own")}
    ).filter("_is_row = 1")

    block = F.col("_block")
    weight = F.try_divide(
        F.col("_at") - block["high"], block["next_low"] - block["high"]
    )
    interpolated = F.least(
        block["share"] + weight * (block["next_share"] - block["share"]),
        block["next_share"],
    )
    return matched_df.select(
        *scores_df.columns,
        F.when(weight > 0, interpolated)
        .otherwise(block["share"])
        .alias("calibrated_score"),
    )
