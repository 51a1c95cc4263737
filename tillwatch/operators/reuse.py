"""Reuse distance: the number of distinct other entities seen since an entity's previous arrival.

An LRU cache of capacity M has evicted an entity if and only if this distance is at least M,
so all capacities can be evaluated at once without replaying the stream through a cache.

There are `position - last_position - 1` arrivals between an arrival and its predecessor. The duplicate
entities in that interval are its nested visits: those with an earlier position and a later predecessor. They are
counted on a grid of blocks over (position, predecessor): individually within the visit's own block column
and block row, and from per-cell counts elsewhere. The block size grows with the square root of the number of
arrivals, which bounds both the group size and the grid size.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import integer_divide
from tillwatch.operators.slicing import min_slice_rows
from tillwatch.schema import LONG, layout


def with_reuse_distance(
    visits: DataFrame, keys: Sequence[str], n_arrivals: int
) -> DataFrame:
    """Add `reuse_distance` to the repeat visits of streams with at most `n_arrivals` arrivals each.

    `position` is a gapless row number over all arrivals in the stream identified by `keys`. `last_position` is the
    position of the same entity's previous arrival; first arrivals have no distance and must be excluded.
    """
    block_size = max(min_slice_rows(visits.sparkSession), 4 * math.isqrt(n_arrivals))
    bucketed = visits.withColumns(
        {
            "_row": integer_divide(F.col("position"), block_size),
            "_column": integer_divide(F.col("last_position"), block_size),
        }
    )
    schema = layout(bucketed.schema, _nested=LONG).toNullable()
    counted = bucketed.groupBy(*keys, "_column").applyInArrow(
        _count_nested_in_column, schema
    )
    # Cogroup the cell counts with the visits by block row to avoid a join and its shuffle.
    cells = _count_cross_cell_visits(bucketed, keys, n_arrivals // block_size).groupBy(
        *keys, "_row"
    )
    counted = (
        counted.groupBy(*keys, "_row")
        .cogroup(cells)
        .applyInArrow(_count_nested_in_later_columns, schema)
    )

    n_between = F.col("position") - F.col("last_position") - 1
    return counted.select(
        *visits.columns, (n_between - F.col("_nested")).alias("reuse_distance")
    )


def _count_cross_cell_visits(
    bucketed: DataFrame, keys: Sequence[str], last_row: int
) -> DataFrame:
    """For each non-empty cell, count the visits in cells with an earlier row and a later column."""
    cells = bucketed.groupBy(*keys, "_row", "_column").agg(F.count("*").alias("visits"))
    column_window = Window.partitionBy(*keys, "_column").orderBy("_row")
    row_ranges = cells.withColumns(
        {
            "through": F.sum("visits").over(column_window),
            "until": F.lead("_row", 1, last_row + 1).over(column_window) - 1,
        }
    )
    forward_filled = row_ranges.select(
        "*", F.explode(F.sequence("_row", "until")).alias("at_row")
    )
    is_occupied = F.col("at_row") == F.col("_row")
    n_in_earlier_rows = F.col("through") - F.when(
        is_occupied, F.col("visits")
    ).otherwise(0)
    row_window = Window.partitionBy(*keys, "at_row").orderBy(F.desc("_column"))
    total = F.sum(n_in_earlier_rows).over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        forward_filled.withColumn("_in_cells", F.coalesce(total, F.lit(0)))
        .filter(is_occupied)
        .select(*keys, "_row", "_column", "_in_cells")
    )


def _count_nested_in_column(column: pa.Table) -> pa.Table:
    """Add `_nested`, the number of visits in the same block column that are nested in each visit."""
    ordered = column.sort_by("position")
    return ordered.append_column(
        "_nested",
        pa.array(count_preceding_greater(ordered["last_position"].to_numpy())),
    )


def _count_nested_in_later_columns(row: pa.Table, cells: pa.Table) -> pa.Table:
    """Add nested visits in later columns to `_nested`, from this block row and, via `cells`, from earlier rows."""
    ordered = row.sort_by("position")
    cells = cells.sort_by("_column")
    column_ids = ordered["_column"].to_numpy()
    cross_cell_counts = cells["_in_cells"].to_numpy()[
        np.searchsorted(cells["_column"].to_numpy(), column_ids)
    ]
    nested_counts = (
        ordered["_nested"].to_numpy()
        + count_preceding_greater(column_ids)
        + cross_cell_counts
    )
    return ordered.drop_columns("_nested").append_column(
        "_nested", pa.array(nested_counts)
    )


def count_preceding_greater(values: np.ndarray) -> np.ndarray:
    """Count the greater elements preceding each element (inversions), one rank bit at a time as in a radix sort.

    Elements with equal higher bits stay contiguous and in input order. Within such a group, a 1 bit outranks a 0 bit.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    indices = np.arange(len(values))
    counts = np.zeros(len(values), np.int64)
    for bit in reversed(range((len(unique_values) - 1).bit_length())):
        ones = ranks >> bit & 1
        high_bits = ranks >> bit + 1
        preceding_ones = np.cumsum(ones) - ones
        is_group_start = np.append(True, high_bits[1:] != high_bits[:-1])
        counts += (1 - ones) * (
            preceding_ones - np.maximum.accumulate(preceding_ones * is_group_start)
        )
        order = np.argsort(ones.astype(bool), kind="stable")
        ranks = ranks[order]
        indices = indices[order]
        counts = counts[order]
    result = np.empty_like(counts)
    result[indices] = counts
    return result
