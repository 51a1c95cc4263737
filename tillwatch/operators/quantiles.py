"""Exact interpolated quantiles without collecting a group's values into a single partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import integer_divide
from tillwatch.operators.running import overlaps, with_running_aggregates
from tillwatch.operators.slicing import SLICE_COLUMN, plan_slices
from tillwatch.runtime import materialize

# A bracket extends twice the sketch's maximum rank error on each side of its target quantile.
_SKETCH_ACCURACY = 2000
_BRACKET_SHARE = 2 / _SKETCH_ACCURACY


def distribution(
    rows: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
    has_copies: bool = True,
    needed: Column | None = None,
) -> DataFrame:
    """Build a cumulative frequency table of the deduplicated `rows`, with one row per key and distinct `value`.

    `rows_at` counts the rows with that value, `rows_through` those at or below it and `rows_total`
    all rows of the key. `extra_counts` are additional named aggregates per value, accumulated in the same way.

    If the input has no duplicates, pass `has_copies=False` to evaluate it once and pre-aggregate before any shuffle.
    `needed` filters the values by their positions in sort order; see `with_running_aggregates`.
    """
    counts = {"rows": F.count("*"), **(extra_counts or {})}
    count_exprs = [count.alias(f"{name}_at") for name, count in counts.items()]
    if has_copies:
        slicing = plan_slices(rows, keys, [value])
        value_counts = (
            slicing.gather(rows)
            .distinct()
            .groupBy(*keys, SLICE_COLUMN, value)
            .agg(*count_exprs)
        )
    else:
        value_counts = materialize(rows.groupBy(*keys, value).agg(*count_exprs))
        slicing = plan_slices(value_counts, keys, [value])
        value_counts = slicing.assign(value_counts)
    return with_running_aggregates(
        value_counts,
        slicing,
        sums={f"{name}_through": F.col(f"{name}_at") for name in counts},
        totals={f"{name}_total": F.col(f"{name}_at") for name in counts},
        needed=needed,
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    parts: int,
    keys: Sequence[str] = (),
    steps: Sequence[int] | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Compute `quantiles` over the distinct rows. All are counted, but only the slices around `steps` are sorted."""

    def overlaps_step(step: int) -> Column:
        position = integer_divide(step * (F.col("n_rows") - 1), parts) + 1
        return overlaps(position, position + 1)

    needed = None if steps is None else reduce(or_, map(overlaps_step, steps))
    return quantiles(
        distribution(rows, value, keys, has_copies=has_copies, needed=needed),
        value,
        parts,
        keys,
        steps,
    )


def bracketed_quantiles(
    distinct_rows: DataFrame, value: str, parts: int, steps: Sequence[int]
) -> DataFrame:
    """Compute `exact_quantiles` for a few `steps` of deduplicated rows, shuffling only the values near each.

    Approximate percentiles give a bracket around each step, and an exact count determines its rank. If a bracket
    misses its step, as can happen in a small table, the bound on that side is dropped.
    """
    values = distinct_rows.select(value)
    column = F.col(value)
    fractions = [
        min(max(step / parts + sign * _BRACKET_SHARE, 0.0), 1.0)
        for step in steps
        for sign in (-1, 1)
    ]
    n_rows, bounds = values.agg(
        F.count("*"), F.percentile_approx(value, fractions, _SKETCH_ACCURACY)
    ).first()
    if not bounds:
        return exact_quantiles(distinct_rows, value, parts, steps=steps)
    brackets = list(batched(bounds, 2))
    counts = values.agg(
        *[
            F.array(F.count_if(column < low), F.count_if(column <= high))
            for low, high in brackets
        ]
    )

    results = []
    for step, (low, high), (n_below, n_through) in zip(steps, brackets, counts.first()):
        position = Fraction(step * (n_rows - 1), parts)
        candidates, n_below = (
            (values.filter(column >= low), n_below)
            if n_below <= position
            else (values, 0)
        )
        candidates = (
            candidates.filter(column <= high)
            if position <= n_through - 1
            else candidates
        )
        global_counts = {
            "rows_through": F.col("rows_through") + n_below,
            "rows_total": F.lit(n_rows).cast("long"),
        }
        value_counts = distribution(candidates, value, has_copies=False).withColumns(
            global_counts
        )
        results.append(quantiles(value_counts, value, parts, steps=[step]))
    return reduce(DataFrame.union, results)


def quantiles(
    values: DataFrame,
    value: str,
    parts: int,
    keys: Sequence[str] = (),
    steps: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the `step / parts` quantiles of a `distribution` for `steps`, by default all from 0 to `parts`.

    `quantile` is linearly interpolated at the zero-based position step * (n - 1) / parts, computed with
    integer arithmetic. `n_at_or_below` counts the rows at or below it, and `n_rows` all rows of the key.
    """
    steps = range(parts + 1) if steps is None else steps
    first_rank = F.col("rows_through") - F.col("rows_at")
    last_rank = F.col("rows_through") - 1
    max_rank = F.col("rows_total") - 1
    step = F.col("step")

    # A value only affects positions less than one rank from its own, so few values pass this filter.
    min_step = F.greatest(
        integer_divide((first_rank - 1) * parts, F.nullif(max_rank, F.lit(0))),
        F.lit(min(steps)),
    )
    max_step = F.least(
        integer_divide((last_rank + 1) * parts, F.nullif(max_rank, F.lit(0))),
        F.lit(max(steps)),
    )
    candidates = values.filter(min_step <= max_step).select(
        "*", F.explode(F.sequence(min_step, max_step)).alias("step")
    )

    floor_rank = integer_divide(step * max_rank, parts)
    ceil_rank = integer_divide(step * max_rank + parts - 1, parts)
    bounds = (
        candidates.filter(
            step.isin(*steps) & (ceil_rank >= first_rank) & (floor_rank <= last_rank)
        )
        .groupBy(*keys, step.cast("int").alias("step"), "rows_total")
        .agg(
            F.min(value).cast("double").alias("low"),
            F.max(value).cast("double").alias("high"),
            F.min("rows_through").alias("through_low"),
            F.max("rows_through").alias("through_high"),
        )
    )
    low, high = F.col("low"), F.col("high")
    quantile = low + (high - low) * (step * max_rank % parts / parts)
    return bounds.select(
        *keys,
        "step",
        quantile.alias("quantile"),
        F.when(quantile < high, F.col("through_low"))
        .otherwise(F.col("through_high"))
        .alias("n_at_or_below"),
        F.col("rows_total").alias("n_rows"),
    )
