"""Running sums and maxima over groups of any size, including a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.slicing import SLICE_COLUMN, Slicing, plan_slices
from tillwatch.runtime import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Pruning slices before sorting costs an extra scan, so it only pays off with many slices. Results are unaffected.
_MIN_CUTS_FOR_PRUNING = 12


def with_running_aggregates(
    sliced: DataFrame,
    slicing: Slicing,
    *,
    sums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    earlier_maxima: Mapping[str, Column] | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Add per-key running aggregates to rows that have been assigned a slice number by `slicing`.

    `sums` accumulate non-null values through the current row, and `totals` over all rows of the key.
    `earlier_maxima` are maxima over the preceding rows, or null if there are none.

    Each slice is a separate window partition. Contributions from other slices come from a summary with one
    row per slice of a split key: at most two per cut, so it is safe to broadcast.

    If `needed` is given, only matching rows are returned, and slices with no matches can be pruned before
    sorting. The first entries of `sums` and `totals` must then count positions, and `needed` is a predicate on the
    `first` and `last` position covered by a row or slice, and on the key's `n_rows`.
    """
    rows = _compute_running_aggregates(
        sliced, slicing, sums or {}, totals or {}, earlier_maxima or {}, needed
    )
    if needed is None:
        return rows
    (position_column, size), total_column = next(iter(sums.items())), next(iter(totals))
    bounds = {
        "first": F.col(position_column) - size + 1,
        "last": F.col(position_column),
        "n_rows": F.col(total_column),
    }
    return rows.withColumns(bounds).filter(needed).select(rows.columns)


def _compute_running_aggregates(
    sliced: DataFrame,
    slicing: Slicing,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column],
    earlier_maxima: Mapping[str, Column],
    needed: Column | None,
) -> DataFrame:
    sum_exprs = {name: F.sum(value) for name, value in {**sums, **totals}.items()}
    max_exprs = {name: F.max(value) for name, value in earlier_maxima.items()}

    slice_window = slicing.window
    local_aggregates = (
        {
            name: sum_exprs[name].over(slice_window.rowsBetween(*_CUMULATIVE_FRAME))
            for name in sums
        }
        | {
            name: sum_exprs[name].over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
            for name in totals
        }
        | {
            name: max_exprs[name].over(slice_window.rowsBetween(*_PRECEDING_FRAME))
            for name in max_exprs
        }
    )
    if not slicing.cuts:
        return sliced.withColumns(local_aggregates)

    # Filtering on an aggregate prevents pushdown below the input's shuffle, so both branches reuse that shuffle.
    aggregates = {"_split": F.bool_or(slicing.is_split()), **sum_exprs, **max_exprs}
    per_slice = sliced.groupBy(*slicing.keys, SLICE_COLUMN).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    summary = per_slice.filter("_split")

    key_window = Window.partitionBy("_split", *slicing.keys).orderBy(SLICE_COLUMN)
    preceding_slices = key_window.rowsBetween(*_PRECEDING_FRAME)
    all_slices = key_window.rowsBetween(*_UNBOUNDED_FRAME)
    cross_slice_aggregates = F.struct(
        *[F.sum(name).over(preceding_slices).alias(name) for name in sums],
        *[(F.sum(name).over(all_slices) - F.col(name)).alias(name) for name in totals],
        *[F.max(name).over(preceding_slices).alias(name) for name in max_exprs],
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*slicing.keys, SLICE_COLUMN)
    if needed is not None and len(slicing.cuts) >= _MIN_CUTS_FOR_PRUNING:
        summary = materialize(summary)
        count_column = next(iter(sums))
        last = F.sum(count_column).over(key_window.rowsBetween(*_CUMULATIVE_FRAME))
        bounds = {
            "first": last - F.col(count_column) + 1,
            "last": last,
            "n_rows": F.sum(count_column).over(all_slices),
        }
        pruned_slices = (
            summary.withColumns(bounds).filter(~needed).select(join_key.alias("_place"))
        )
        sliced = sliced.join(
            F.broadcast(pruned_slices), join_key == F.col("_place"), "left_anti"
        )

    adjustments = summary.select(
        join_key.alias("_place"), cross_slice_aggregates.alias("_carried")
    )
    return (
        sliced.withColumns(local_aggregates)
        .join(F.broadcast(adjustments), join_key == F.col("_place"), "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carried.{name}, 0)")
                for name in sum_exprs
            }
            | {name: F.expr(f"greatest({name}, _carried.{name})") for name in max_exprs}
        )
        .drop("_place", "_carried")
    )


def numbered(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    between: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Deduplicate rows and add `position`, the one-based row number by `order`, and `n_rows`, both per key.

    `between` keeps only the positions within its inclusive bounds, which may depend on `n_rows`.
    """
    slicing = plan_slices(rows, keys, order)
    numbered_rows = with_running_aggregates(
        slicing.gather(rows).distinct(),
        slicing,
        sums={"position": F.lit(1)},
        totals={"n_rows": F.lit(1)},
        needed=overlaps(*between) if between else None,
    ).drop(SLICE_COLUMN)
    return (
        numbered_rows.filter(F.col("position").between(*between))
        if between
        else numbered_rows
    )


def overlaps(low: Column, high: Column) -> Column:
    """Build a `needed` predicate that is true where a slice's positions overlap `low` to `high`, inclusive."""
    return (F.col("first") <= high) & (F.col("last") >= low)
