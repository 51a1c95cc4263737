"""Size-aware joins that broadcast a side only when it is known to be small, and otherwise use a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime import materialize

MAX_BROADCAST_ROWS = 1_000_000
SALTS = 256


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows`, an upper bound on the row count, is within the broadcast limit."""
    return F.broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def semi_join(table: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Return the rows of `table` with a match in `keys`, which has at most `max_keys` rows, including duplicates.

    A small set of distinct keys is broadcast, so the table is scanned but not shuffled. Larger sets use a regular join.
    """
    if max_keys > MAX_BROADCAST_ROWS:
        keys = materialize(keys.distinct())
        max_keys = keys.count()
    return table.join(broadcast_if_small(keys, max_keys), keys.columns, "left_semi")


def filter_new_events(candidates: DataFrame, table: DataFrame) -> DataFrame:
    """Return the candidates whose `event_id` is not in `table`.

    The candidates' ID range is pushed down to the table scan so that it skips older data.
    `candidates` is read more than once, so pass a cached or stored DataFrame.
    """
    return candidates.join(
        _matching_event_ids(candidates, table), "event_id", "left_anti"
    )


def exclude_events(table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Anti-join `table` with the stored `candidates` on `event_id`. The table is shuffled only if many IDs match."""
    matching_ids = materialize(_matching_event_ids(candidates, table))
    return table.join(
        broadcast_if_small(matching_ids, matching_ids.count()), "event_id", "left_anti"
    )


def _matching_event_ids(candidates: DataFrame, table: DataFrame) -> DataFrame:
    n_candidates, min_id, max_id = candidates.agg(
        F.count("*"), F.min("event_id"), F.max("event_id")
    ).first()
    ids_in_range = table.select("event_id").filter(
        F.col("event_id").between(min_id, max_id)
    )
    return semi_join(ids_in_range, candidates.select("event_id"), n_candidates)


def skew_safe_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `rows`, whose join keys may be heavily skewed, to `lookup`, which has one row per key.

    A small lookup is broadcast. Otherwise each key is salted into `SALTS` buckets by hashing `spread_by`.
    """
    lookup = materialize(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")
