"""Lookback aggregates over the preceding rows of each key, computed in one shuffle with hot keys split.

The input is a timeline: rows flagged as history (`REMEMBERED`, visible to later rows), output (`ANSWERED`)
or both. A transaction is both, a read-only request is output only, and a key's saved state is
history only. Rows are deduplicated on their key and ordering columns.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.frames import (
    ANSWERED,
    ENTRIES,
    OPENS_GROUP,
    REMEMBERED,
    WindowFrame,
    reduce_frames,
)
from tillwatch.operators.slicing import SLICE_COLUMN, Slicing
from tillwatch.schema import DOUBLE, layout


def build_timeline(
    rows: DataFrame, *, remembered: Column | bool = True, answered: Column | bool = True
) -> DataFrame:
    """Flag rows as history for later rows (`remembered`) and as output (`answered`)."""
    return rows.withColumns({REMEMBERED: F.lit(remembered), ANSWERED: F.lit(answered)})


def with_lookback(
    rows: DataFrame,
    slicing: Slicing,
    depth: int,
    *,
    previous: Sequence[str] = (),
    maxima: Sequence[str] = (),
    frames: Mapping[str, WindowFrame] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the output rows of a timeline with aggregates over their preceding history rows.

    * `previous`: for each column, `last_<column>` is its value in the latest preceding history row.
    * `maxima`: each column is replaced by its maximum over all preceding history rows.
    * `frames`: named aggregates over the latest `depth` preceding history rows, bounded by age in `ts`. A row with
      `ENTRIES` is expanded into those entries.

    The first two are null if the key has no preceding row. Slices of a hot key get their initial
    history from a second scan of the history rows; pass `source` to read them from a cheaper DataFrame.
    """
    frames = frames or {}
    sliced = slicing.assign(slicing.thin_copies(rows))
    if slicing.cuts:
        history_columns = [
            *previous,
            *maxima,
            *(name for frame in frames.values() for name in ("ts", frame.column)),
        ]
        history_columns += [ENTRIES] if ENTRIES in rows.columns else []
        history = _preceding_slice_history(
            rows if source is None else source, slicing, depth, history_columns, maxima
        )
        sliced = sliced.unionByName(history, allowMissingColumns=True)

    window = slicing.window
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    history_values = {
        name: F.expr(f"if({REMEMBERED}, {name}, null)") for name in (*previous, *maxima)
    }
    enriched = sliced.withColumns(
        {
            f"last_{name}": F.last(history_values[name], ignorenulls=True).over(
                preceding_window
            )
            for name in previous
        }
        | {name: F.max(history_values[name]).over(preceding_window) for name in maxima}
        | {
            "_copy": repeats_previous_row(slicing.order, window),
            OPENS_GROUP: F.row_number().over(window) == 1,
        }
    )
    enriched = enriched.filter("NOT _copy").drop("_copy")
    if not frames:
        return enriched.filter(ANSWERED).drop(SLICE_COLUMN, OPENS_GROUP)

    # The window has already sorted the rows in this order, so this sort adds no cost.
    ordered = enriched.sortWithinPartitions(
        *slicing.keys, SLICE_COLUMN, *slicing.order
    ).drop(SLICE_COLUMN)
    schema = layout(
        ordered.drop(ENTRIES).schema, **dict.fromkeys(frames, DOUBLE)
    ).toNullable()
    return ordered.mapInArrow(
        partial(reduce_frames, depth=depth, frames=dict(frames)), schema
    ).drop(OPENS_GROUP)


def repeats_previous_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return true where all `columns` match the previous row, using null-safe equality."""
    return reduce(
        and_, [F.lag(name).over(window).eqNullSafe(F.col(name)) for name in columns]
    )


def _preceding_slice_history(
    source: DataFrame,
    slicing: Slicing,
    depth: int,
    history_columns: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Return the last `depth` history rows preceding each slice of a split key.

    The rows of split keys are read once. Without `maxima`, Spark applies the rank limit on the map side and
    shuffles only the tail of each slice; with them, the required columns of each slice are shuffled and fully scanned.
    A tail row is replicated to every later slice until `depth` newer rows supersede it, so history propagates
    across slices with few or no history rows.
    """
    columns = dict.fromkeys([*slicing.keys, *slicing.order, *history_columns])
    hot_key_rows = source.filter(F.col(REMEMBERED) & slicing.is_split()).select(
        *columns
    )
    hot_key_rows = slicing.assign(slicing.thin_copies(hot_key_rows))

    newest_first = Window.partitionBy(*slicing.keys, SLICE_COLUMN).orderBy(
        *map(F.desc, slicing.order)
    )
    slice_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hot_key_rows.withColumns(
        {"_recency": F.dense_rank().over(newest_first)}
        | {name: F.max(name).over(slice_window) for name in maxima}
    )
    # At most `depth` distinct rows remain per slice, so a key's tails fit in one task.
    tails = ranked.filter(F.col("_recency") <= depth).distinct()

    key_window = Window.partitionBy(*slicing.keys).orderBy(*slicing.order)
    tails = slicing.with_last_slice(tails, "_last").withColumns(
        {"_until": F.coalesce(F.lead(SLICE_COLUMN, depth).over(key_window), "_last")}
        | {name: F.max(name).over(key_window) for name in maxima}
    )
    replicated = tails.filter(F.col("_until") > F.col(SLICE_COLUMN)).select(
        *columns,
        F.explode(F.sequence(F.col(SLICE_COLUMN) + 1, "_until")).alias(SLICE_COLUMN),
    )
    return build_timeline(replicated, answered=False)
