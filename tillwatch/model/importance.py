"""Permutation importance: the drop in average precision when one feature's values are shuffled."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.evaluation.metrics import compute_auc_metrics
from tillwatch.functions.validity import is_fraud
from tillwatch.model.boosting import with_score
from tillwatch.model.leaves import Leaves, leaves_of
from tillwatch.operators.chance import draw, with_permuted_columns
from tillwatch.operators.joins import MAX_BROADCAST_ROWS
from tillwatch.operators.running import with_running_aggregates
from tillwatch.operators.slicing import plan_slices
from tillwatch.runtime import cached, materialize
from tillwatch.schema import (
    DOUBLE,
    FEATURE_NAMES,
    FLOAT,
    INT,
    LONG,
    SEED,
    STRING,
    layout,
)
from tillwatch.sources.tables import create_summary_df

REPEATS = 3
SAMPLE_ROWS = 60_000
TOP_FEATURES = 12

IMPORTANCE_SCHEMA = layout(
    feature=STRING,
    feature_no=INT,
    n_rows=LONG,
    base_pr_auc=DOUBLE,
    shuffled_pr_auc=ArrayType(DOUBLE),
    importance=DOUBLE,
)

_TRIAL_KEYS = ("feature_no", "repeat_no")
_FEATURE_NUMBERS = {name: number for number, name in enumerate(FEATURE_NAMES, start=1)}
# Row and fraud count deltas per trial and score. `doubt` is the negated score, so ascending order is rank order.
_DELTA_SCHEMA = layout(
    feature_no=INT, repeat_no=INT, doubt=FLOAT, rows=LONG, frauds=LONG
)
# A fraud score takes four bytes in an array, so this many use as much memory as one row of a broadcast join.
_THRESHOLDS_PER_ROW = 16


def draw_samples(
    df: DataFrame, sizes: Sequence[int] = (SAMPLE_ROWS,), seed: int = SEED
) -> DataFrame:
    """Draw a uniform sample of exactly `max_rows` rows for each of `sizes`, or all rows if there are fewer."""
    sampled_df = draw(df, max(sizes), seed).withColumn(
        "max_rows", F.explode(F.lit(list(sizes)))
    )
    return sampled_df.where(F.col("position") <= F.col("max_rows")).select(
        "max_rows", *df.columns
    )


def permutation_importance(
    test_df: DataFrame, model: PipelineModel, repeats: int = REPEATS, seed: int = SEED
) -> DataFrame:
    """Compute permutation importance, returning one row per feature in `IMPORTANCE_SCHEMA`.

    A trial is a (feature, repeat) pair. Rows are not replicated per feature: one pass finds the trees in which each
    trial changes a row's leaf, and only changed scores are counted. All trials share one ranking of the baseline scores.
    Feature number 0 is the unpermuted baseline trial, whose result also applies to features the model never uses.
    """
    leaves, n_rows = leaves_of(model), test_df.count()
    used_features = list(leaves.thresholds)
    trials = (
        [
            (0, 1),
            *product(
                [_FEATURE_NUMBERS[name] for name in used_features],
                range(1, repeats + 1),
            ),
        ]
        if n_rows
        else []
    )
    trials_df = create_summary_df(
        test_df.sparkSession, trials, layout(**dict.fromkeys(_TRIAL_KEYS, INT))
    )
    permuted_df = with_permuted_columns(
        with_score(test_df, model, "own_score"),
        used_features or FEATURE_NAMES,
        n_rows,
        repeats,
        seed,
    )
    permuted_cols = [
        F.col(f"donor.{name}").alias(f"donated_{name}") for name in used_features
    ]
    with cached(
        permuted_df.select(
            "repeat_no", "is_fraud", "own_score", *used_features, *permuted_cols
        )
    ) as paired_df:
        baseline_counts = materialize(_count_by_score(paired_df.where("repeat_no = 1")))
        deltas = materialize(_steps(paired_df, baseline_counts, trials_df, leaves))
    trial_metrics = trials_df.join(
        _compute_trial_pr_auc(baseline_counts, deltas), list(_TRIAL_KEYS), "left"
    ).fillna(0.0, ["pr_auc"])
    results = trial_metrics.agg(
        F.lit(n_rows).cast(LONG).alias("n_rows"),
        F.map_from_entries(
            F.collect_list(F.struct(F.array(*_TRIAL_KEYS), "pr_auc"))
        ).alias("by_trial"),
    )
    base_pr_auc = F.try_element_at("by_trial", F.lit([0, 1]))
    shuffled_pr_aucs = [
        F.coalesce(
            F.try_element_at("by_trial", F.array("feature_no", F.lit(repeat_no))),
            base_pr_auc,
        )
        for repeat_no in range(1, repeats + 1)
    ]
    per_feature_df = results.select(
        "*", F.posexplode(F.lit(list(FEATURE_NAMES))).alias("place", "feature")
    )
    return per_feature_df.withColumn("feature_no", F.col("place") + 1).select(
        "feature",
        "feature_no",
        "n_rows",
        base_pr_auc.alias("base_pr_auc"),
        F.array(*shuffled_pr_aucs).alias("shuffled_pr_auc"),
        (sum(base_pr_auc - value for value in shuffled_pr_aucs) / repeats).alias(
            "importance"
        ),
    )


def _count_by_score(scored_df: DataFrame) -> DataFrame:
    counts = scored_df.groupBy((-F.col("own_score")).alias("doubt")).agg(
        F.count("*"), F.sum("is_fraud")
    )
    return counts.toDF("doubt", "rows", "frauds")


def _steps(
    paired_df: DataFrame,
    baseline_counts: DataFrame,
    trials_df: DataFrame,
    leaves: Leaves,
) -> DataFrame:
    """Return the total fraud count and the net change in row count per trial and score.

    Precision is only needed at fraud scores, so those thresholds are computed first. If they are few enough to
    broadcast, each task pre-aggregates its non-fraud rows by threshold and shuffles only the sums. The result is the
    same either way.
    """

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return (
            deltas.groupBy(*_TRIAL_KEYS, "doubt")
            .sum("rows", "frauds")
            .toDF(*_DELTA_SCHEMA.names)
        )

    exploded_trials = F.inline(
        trials_df.agg(F.collect_list(F.struct(*_TRIAL_KEYS))).scalar()
    )
    baseline_frauds = baseline_counts.where("frauds > 0").select(
        exploded_trials, "doubt", F.lit(0).alias("rows"), "frauds"
    )
    fraud_deltas = paired_df.where(is_fraud()).mapInArrow(
        partial(_score_deltas, leaves), _DELTA_SCHEMA
    )
    fraud_counts = materialize(sum_deltas(baseline_frauds.union(fraud_deltas)))

    thresholds_df = fraud_counts.where("frauds > 0")
    delta_fn = partial(_score_deltas, leaves)
    if thresholds_df.count() <= _THRESHOLDS_PER_ROW * MAX_BROADCAST_ROWS:
        thresholds_pdf = (
            thresholds_df.groupBy(*_TRIAL_KEYS)
            .agg(F.collect_list("doubt"))
            .toArrow()
            .to_pandas()
        )
        thresholds = {
            tuple(trial): np.sort(neg_scores)
            for *trial, neg_scores in thresholds_pdf.itertuples(index=False)
        }
        delta_fn = partial(_aggregate_score_deltas, leaves, thresholds)
    return sum_deltas(
        fraud_counts.union(
            paired_df.where(~is_fraud()).mapInArrow(delta_fn, _DELTA_SCHEMA)
        )
    )


def _score_deltas(
    leaves: Leaves, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a delta of -1 at the old score and +1 at the new score whenever a trial changes a row's score."""
    signs = np.array([[-1], [1]])
    for trial, neg_scores, labels in _iter_score_changes(leaves, batches):
        yield _build_delta_batch(trial, neg_scores, signs, signs * labels)


def _aggregate_score_deltas(
    leaves: Leaves,
    marks: Mapping[tuple[int, int], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum non-fraud `_score_deltas` at their trial's next threshold in `marks`, dropping any past the last one."""
    deltas_by_trial = {
        trial: np.zeros(len(thresholds) + 1, np.int64)
        for trial, thresholds in marks.items()
    }
    for trial, neg_scores, _ in _iter_score_changes(leaves, batches):
        if trial in marks:
            old_bins, new_bins = np.searchsorted(marks[trial], neg_scores)
            np.subtract.at(deltas_by_trial[trial], old_bins, 1)
            np.add.at(deltas_by_trial[trial], new_bins, 1)
    for trial, deltas in deltas_by_trial.items():
        changed_bins = np.flatnonzero(deltas[:-1])
        yield _build_delta_batch(
            trial, marks[trial][changed_bins], deltas[changed_bins], np.int64(0)
        )


def _build_delta_batch(trial: tuple[int, int], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [column.ravel() for column in np.broadcast_arrays(*np.int32(trial), *columns)],
        _DELTA_SCHEMA.names,
    )


def _iter_score_changes(
    leaves: Leaves, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield (trial, old and new negated scores, labels) for each chunk of rows whose scores the trial changes."""
    for repeat_no, chunk in _iter_repeat_chunks(batches):
        permuted_values = {name: chunk[f"donated_{name}"] for name in leaves.thresholds}
        for name, row_indices, scores in leaves.rescored(chunk, permuted_values):
            neg_scores = -np.stack([chunk["own_score"][row_indices], scores])
            is_changed = neg_scores[0] != neg_scores[1]
            yield (_FEATURE_NUMBERS[name], repeat_no), neg_scores[:, is_changed], chunk[
                "is_fraud"
            ][row_indices[is_changed]]


def _iter_repeat_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Split each batch by repeat and yield (repeat_no, columns as NumPy arrays). Null features become NaN."""
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        for repeat_no in np.unique(columns["repeat_no"]).tolist():
            row_indices = np.flatnonzero(columns["repeat_no"] == repeat_no)
            yield repeat_no, {
                name: values[row_indices] for name, values in columns.items()
            }


def _compute_trial_pr_auc(baseline_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute the exact `pr_auc` of each trial that has fraud rows.

    The row count at or above a fraud score is the running sum of `baseline_counts` plus that of the trial's deltas.
    """
    slicing = plan_slices(deltas, _TRIAL_KEYS, ["doubt"])
    deltas = with_running_aggregates(
        slicing.assign(deltas),
        slicing,
        sums={"moved": F.col("rows"), "tp": F.col("frauds")},
    )
    thresholds_df = materialize(
        deltas.where("frauds > 0").selectExpr(
            *_TRIAL_KEYS, "doubt", "0 AS rows", "frauds", "moved", "tp"
        )
    )
    combined_df = thresholds_df.unionByName(
        baseline_counts.withColumn("repeat_no", F.lit(0)), allowMissingColumns=True
    )
    slicing = plan_slices(combined_df, [], ["doubt", "repeat_no"])
    cumulative_df = with_running_aggregates(
        slicing.assign(combined_df), slicing, sums={"above": F.col("rows")}
    ).where("repeat_no > 0")
    curve_points = cumulative_df.selectExpr(
        *_TRIAL_KEYS,
        "frauds AS n_rows",
        "frauds AS n_fraud",
        "tp",
        "above + moved - tp AS fp",
    )
    return compute_auc_metrics(curve_points, _TRIAL_KEYS)


def top_features(importances: DataFrame, count: int = TOP_FEATURES) -> DataFrame:
    """Return the `count` most important features with their `rank`, breaking ties by ascending `feature_no`."""
    entry = F.struct(-F.col("importance"), "feature_no", "feature", "importance")
    top_df = importances.agg(
        F.slice(F.sort_array(F.collect_list(entry)), 1, count).alias("leaders")
    )
    return top_df.select(F.posexplode("leaders").alias("place", "entry")).select(
        (F.col("place") + 1).alias("rank"),
        "entry.feature",
        "entry.feature_no",
        "entry.importance",
    )
