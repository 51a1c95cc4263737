"""Range-partition skewed keys into slices so that no window partition holds an entire hot key.

A window over `PARTITION BY key ORDER BY position` sends each key to a single task, and adaptive query
execution cannot split it. A `Slicing` adds a slice index that increases with position within hot keys
and is constant for all other keys. Windows then run over (key, slice), and downstream operators carry
the small amount of state each slice needs over from the preceding slices.

Split points are sampled and only affect load balancing, never the results. They are embedded in the
query plan as literals, so slice assignment is deterministic across task retries.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillwatch.schema import LONG, SEED

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.tillwatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768

SLICES_PER_PARTITION = 16
POINTS_PER_SLICE = 16
MAX_SLICES = 65_536


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _global_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that sorts rows by key hash, then by the `order` columns."""
    return F.struct(_key_hash(keys).alias("_key"), *order)


@dataclass(frozen=True)
class Slicing:
    """Split points that divide the groups of `keys` into ranges of `order`.

    The `order` columns are sorted ascending and must be numeric, with no nulls or NaNs.

    `cuts` holds at most `MAX_SLICES` split points. `crowded` is true when at least a slice's worth of
    rows share the same key and order values; these cannot be split and must be combined before the shuffle.
    `split_values` holds the values of the first key column for the keys that are split.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    point_type: StructType
    cuts: tuple[tuple, ...]
    crowded: bool
    split_values: tuple

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by key and slice, and ordered by `order`."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def is_split(self) -> Column:
        """Return a predicate matching rows of split keys. The filter on the first key column supports pushdown."""
        if not self.keys:
            return F.lit(True)
        first_key = F.col(self.keys[0])
        in_split_values = first_key.isin(
            [value for value in self.split_values if value is not None]
        )
        has_cuts = _key_hash(self.keys).isin(sorted({cut[0] for cut in self.cuts}))
        return (
            in_split_values | first_key.isNull()
            if None in self.split_values
            else in_split_values
        ) & has_cuts

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice index: the number of split points at or before the row's sort key."""
        cuts = [dict(zip(self.point_type.names, cut)) for cut in self.cuts]
        return _with_bucket_index(
            rows,
            SLICE_COLUMN,
            _global_sort_key(self.keys, self.order),
            cuts,
            self.point_type.toNullable(),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add the slice index and repartition by key and slice.

        Deduplication, aggregations and windows within slices then reuse this shuffle. If `crowded` is
        set, the repartition is skipped so that an aggregation can combine rows on the map side.
        """
        sliced_df = self.assign(rows)
        if self.crowded:
            return sliced_df
        # Spark folds a constant slice index out of later steps, so it must not be a partition key.
        return (
            sliced_df.repartition(*self.keys, SLICE_COLUMN)
            if self.cuts
            else sliced_df.repartition(*self.keys)
        )

    def thin_copies(self, rows: DataFrame) -> DataFrame:
        """Drop duplicates early if `crowded`, to avoid skew in callers that deduplicate after the shuffle."""
        return rows.distinct() if self.crowded else rows

    def with_last_slice(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the index of the last slice for each row's key."""
        return _with_bucket_index(
            rows, output_col, _key_hash(self.keys), [cut[0] for cut in self.cuts], LONG
        )


def _with_bucket_index(
    rows: DataFrame,
    output_col: str,
    value: Column,
    boundaries: list,
    data_type: DataType,
) -> DataFrame:
    """Add the number of `boundaries` (sorted ascending) that are less than or equal to `value`.

    Uses a binary search with one projection per level, which stays within whole-stage codegen.
    """
    if not boundaries:
        return rows.withColumn(output_col, F.lit(0))
    rows = rows.withColumns({"_sought": value.cast(data_type), output_col: F.lit(0)})
    node = F.col(output_col)
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        level = F.from_json(
            F.lit(json.dumps(boundaries[stride - 1 :: 2 * stride])),
            ArrayType(data_type),
        )
        rows = rows.withColumn(
            output_col,
            node * 2 + F.when(F.get(level, node) <= F.col("_sought"), 1).otherwise(0),
        )
    return rows.drop("_sought")


def plan_slices(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Slicing:
    """Choose split points in a single pass over `rows`.

    The result is valid for any DataFrame with these columns, so pass the cheapest one with a similar
    distribution, such as the scan before deduplication.
    """
    return plan_slices_for_each(rows, [keys], order)[0]


def plan_slices_for_each(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], order: Sequence[str]
) -> list[Slicing]:
    """Like `plan_slices`, but for several sets of grouping keys in a single pass."""
    points_df = rows.select(
        *[
            _global_sort_key(keys, order).alias(f"point_{i}")
            for i, keys in enumerate(key_sets)
        ],
        *[
            F.col(keys[0]).alias(f"value_{i}")
            for i, keys in enumerate(key_sets)
            if keys
        ],
    )
    sample = _bounded_sample(points_df)
    slicings = []
    for i, keys in enumerate(key_sets):
        sorted_points = sorted(tuple(row[i]) for row in sample)
        has_heavy_ties = (
            max(Counter(sorted_points).values(), default=0) >= POINTS_PER_SLICE
        )
        cuts = _choose_split_points(sorted_points)
        if not keys and not cuts:
            # Spark drops a constant partition key; one split point keeps the plan the same for any input size.
            cuts = (
                (
                    sorted_points[len(sorted_points) // 2]
                    if sorted_points
                    else (0,) * (1 + len(order))
                ),
            )
        split_key_hashes = {cut[0] for cut in cuts} if keys else set()
        split_values = tuple(
            dict.fromkeys(
                row[f"value_{i}"] for row in sample if row[i][0] in split_key_hashes
            )
        )
        slicings.append(
            Slicing(
                tuple(keys),
                tuple(order),
                points_df.schema[i].dataType,
                cuts,
                has_heavy_ties,
                split_values,
            )
        )
    return slicings


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a group costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def _bounded_sample(points_df: DataFrame) -> list[tuple]:
    """Collect a uniform sample of at most `MAX_SLICES * POINTS_PER_SLICE` rows without counting the input.

    Sampled rows are randomly assigned to a fixed number of slots, and one row is kept per slot. A small
    input leaves most slots empty and yields minimum-size slices; a large input fills every slot and
    yields slices proportional to its size.
    """
    spark = points_df.sparkSession
    n_slices = min(
        MAX_SLICES,
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    candidates_df = points_df.sample(
        min(1.0, POINTS_PER_SLICE / min_slice_rows(spark)), SEED
    ).select(
        F.floor(F.rand(SEED << 24) * (n_slices * POINTS_PER_SLICE)).alias("slot"),
        F.rand(SEED << 25).alias("ticket"),
        F.struct("*").alias("points"),
    )
    return [
        row[1]
        for row in candidates_df.groupBy("slot")
        .agg(F.min_by("points", "ticket"))
        .collect()
    ]


def _choose_split_points(sorted_points: list[tuple]) -> tuple[tuple, ...]:
    """Return split points dividing each key's sample into equal ranges of at least `POINTS_PER_SLICE` points."""
    cuts = set()
    for _, group in groupby(sorted_points, key=itemgetter(0)):
        points = list(group)
        n_slices = len(points) // POINTS_PER_SLICE
        cuts.update(points[i * len(points) // n_slices] for i in range(1, n_slices))
    return tuple(sorted(cuts))
