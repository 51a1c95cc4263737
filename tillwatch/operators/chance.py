"""Deterministic sampling and permutation. Randomness comes from hashing `event_id`, regardless of order or retries."""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import floor_fraction_of
from tillwatch.operators.running import numbered
from tillwatch.schema import SEED

_ROWS_PER_RING = 2048
# Number of leading hash bits used to bucket rows for counting.
_RANGE_BITS = 10


def _ticket(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns, "event_id")


def uniform(seed: int = SEED) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1) for each event."""
    return F.shiftrightunsigned(_ticket(seed), 11) / float(1 << 53)


def _number_in_random_order(
    rows: DataFrame, keys: Sequence[str], between: tuple[Column, Column], seed: int
) -> DataFrame:
    return numbered(
        rows.withColumn("_ticket", _ticket(seed)),
        ["_ticket", "event_id"],
        keys,
        between,
    ).drop("_ticket")


def draw(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Uniformly sample exactly `size` distinct rows (all if there are fewer), adding their `position` in the sample."""
    return _number_in_random_order(rows, [], (F.lit(1), F.lit(size)), seed).drop(
        "n_rows"
    )


def stratified_sample_condition(
    rows: DataFrame,
    stratum: str,
    fraction: Fraction,
    seed: int = SEED,
    has_copies: bool = True,
) -> Column:
    """Build a predicate that selects exactly `fraction` of each stratum, rounded up. Assumes few strata.

    Only IDs are shuffled to find each stratum's cutoff, never full rows. If the input has no duplicates,
    pass `has_copies=False` to shuffle only the few IDs near the cutoff.
    """
    ids = rows.select(stratum, "event_id")
    size = F.col("n_rows") - floor_fraction_of(F.col("n_rows"), 1 - fraction)
    if not has_copies:
        ids, size = _find_cutoff_candidates(ids, stratum, fraction, seed)
    cutoff_rows = _number_in_random_order(ids, [stratum], (size, size), seed)
    sort_key = F.array(_ticket(seed), "event_id")
    cutoffs = cutoff_rows.select(stratum, sort_key).collect()
    return reduce(
        or_,
        [
            (F.col(stratum) == value) & (sort_key <= F.lit(cutoff))
            for value, cutoff in cutoffs
        ],
        F.lit(False),
    )


def _find_cutoff_candidates(
    ids: DataFrame, stratum: str, fraction: Fraction, seed: int
) -> tuple[DataFrame, Column]:
    """Return the IDs in the hash bucket containing each stratum's cutoff, and how many of them to sample."""
    hash_bucket = F.shiftright(_ticket(seed), 64 - _RANGE_BITS)
    histograms = defaultdict(dict)
    for value, bucket, count in ids.groupBy(stratum, hash_bucket).count().collect():
        histograms[value][bucket] = count

    is_candidate, size = F.lit(False), F.lit(0)
    for value, counts in histograms.items():
        n_remaining = math.ceil(fraction * sum(counts.values()))
        in_stratum = F.col(stratum).eqNullSafe(value)
        for bucket in sorted(counts):
            if n_remaining <= counts[bucket]:
                break
            n_remaining -= counts[bucket]
        is_candidate = is_candidate | (in_stratum & (hash_bucket == bucket))
        size = F.when(in_stratum, n_remaining).otherwise(size)
    return ids.filter(is_candidate), size


def with_permuted_columns(
    rows: DataFrame, columns: Sequence[str], n_rows: int, repeats: int, seed: int = SEED
) -> DataFrame:
    """Replicate each row once per `repeat_no` and add a `donor` struct with the `columns` of a random row.

    Each repeat is a permutation: every row is a donor exactly once. Rows are hashed into buckets of a few
    thousand and their values are circularly shifted within each bucket, so any other row is equally likely
    to be the donor. This takes one shuffle and no global sort.
    """
    repeated = rows.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat_no")
    )
    row_hash = _ticket(seed, "repeat_no")
    bucketed = repeated.withColumns(
        {
            "_ticket": row_hash,
            "_ring": F.pmod(row_hash, F.lit(max(1, n_rows // _ROWS_PER_RING))),
        }
    )
    window = Window.partitionBy("repeat_no", "_ring").orderBy("_ticket", "event_id")
    values = F.struct(*columns)
    return bucketed.withColumn(
        "donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    ).drop("_ticket", "_ring")
