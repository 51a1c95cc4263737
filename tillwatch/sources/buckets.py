"""A Parquet table with one row per key, partitioned by a hash of the key.

A lookup reads only the buckets of its keys, and an upsert rewrites only those. Each bucket is double-buffered: writes
alternate between two directories, and a metadata file records which is current. An interrupted job therefore leaves
the table unchanged, the previous version stays readable, and no bucket is ever stored more than twice.

Once buckets exceed twice their target size, the next upsert redistributes all rows into more buckets. This keeps
lookup cost roughly constant as the table grows, and all resizes together cost about twice as much as the last one.

Tables keyed by time period use range bucketing instead of hashing, so that writing new periods avoids rewriting old ones.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.arithmetic import integer_divide
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.runtime import new_temp_path
from tillwatch.sources import files
from tillwatch.sources.tables import create_summary_df, write_and_read, write_table

DEFAULT_BUCKETS = 32
ROWS_PER_BUCKET = 4096
MAX_BUCKETS = 65_536


class _TableVersion(NamedTuple):
    """Table metadata as of a batch. `turns` maps each non-empty bucket to its active directory slot, 0 or 1.

    `fill` is the mean number of distinct bucketing key values in the most recently written buckets. Hashing makes
    those buckets a representative sample.
    """

    batch: int
    n_buckets: int
    turns: Mapping[int, int]
    fill: float = 0.0
    span: int | None = None

    def bucket(self, key: str) -> Column:
        """Return the bucket ID expression for the bucketing column `key`."""
        partition_value = (
            F.coalesce(integer_divide(F.col(key), self.span), F.lit(0))
            if self.span
            else F.xxhash64(key)
        )
        return F.pmod(partition_value, F.lit(self.n_buckets)).alias("_bucket")

    @property
    def due_buckets(self) -> int:
        """The target bucket count for the next upsert."""
        needs_resize = self.fill > 2 * ROWS_PER_BUCKET
        return (
            max(self.n_buckets, _compute_bucket_count(self.fill * self.n_buckets))
            if needs_resize
            else self.n_buckets
        )


def _compute_bucket_count(n_rows: float) -> int:
    return min(math.ceil(n_rows / ROWS_PER_BUCKET), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by the first of its `keys` and updated in batches numbered from 0.

    `n_buckets` is the initial bucket count when upserting into an empty table; `replace` derives it from the row count.
    With `span`, the first key must be an integer, and ranges of `span` values are assigned to buckets round-robin. An
    existing table keeps the span it was written with.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    keys: Sequence[str]
    n_buckets: int = DEFAULT_BUCKETS
    span: int | None = None

    def batches(self) -> list[int]:
        """Return the batch IDs of the readable versions (at most two) in ascending order."""
        return [version.batch for version in self._versions()]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the version immediately preceding batch `before`."""
        version = self._version(before)
        return self._rows(version, version.turns)

    def read_near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but pruned to the buckets of `keys`. Only the bucket IDs are collected to the driver."""
        version = self._version(before)
        return self._rows(version, self._buckets_of(keys, version))

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Insert or replace rows by key. The latest batch can safely be replayed.

        The updates are staged first, so that any upstream stateful operator runs only once.
        """
        version, staging_path = self._base_of(batch), new_temp_path(
            self.spark, "changes"
        )
        staged_df = write_and_read(updates_df.to(self.schema), staging_path)
        if affected_buckets := self._buckets_of(staged_df, version):
            buckets_to_rewrite = set(
                affected_buckets
                if version.due_buckets == version.n_buckets
                else version.turns
            )
            # Wrap the keys in a struct to make the join null-safe.
            existing_df = self._rows(version, sorted(buckets_to_rewrite))
            join_key = F.struct(*self.keys)
            updated_keys_df = broadcast_if_small(
                staged_df.select(join_key.alias("_key")), staged_df.count()
            )
            unchanged_df = existing_df.join(
                updated_keys_df, join_key == F.col("_key"), "left_anti"
            )
            new_version = self._write(
                unchanged_df.union(staged_df),
                version._replace(batch=batch, n_buckets=version.due_buckets),
            )
            unchanged_slots = {
                bucket_id: slot
                for bucket_id, slot in version.turns.items()
                if bucket_id not in buckets_to_rewrite
            }
            version = new_version._replace(turns=unchanged_slots | new_version.turns)
        self._publish(version._replace(batch=batch))
        files.delete_dir(self.spark, staging_path)

    def replace(self, rows: DataFrame, batch: int, n_rows: int) -> None:
        """Overwrite the table with `rows`. `n_rows` may be an estimate, but may be 0 only if `rows` is empty."""
        target_version = self._base_of(batch)._replace(
            batch=batch, n_buckets=_compute_bucket_count(n_rows)
        )
        self._publish(
            self._write(rows.to(self.schema), target_version)
            if n_rows
            else self._empty(batch)
        )

    def _empty(self, batch: int) -> _TableVersion:
        return _TableVersion(batch, self.n_buckets, {}, span=self.span)

    def _buckets_of(self, keys: DataFrame, version: _TableVersion) -> list[int]:
        return keys.agg(F.collect_set(version.bucket(self.keys[0]))).first()[0]

    def _rows(self, version: _TableVersion, bucket_ids: Iterable[int]) -> DataFrame:
        paths = [
            f"{self.path}/turn={version.turns[bucket_id]}/bucket={bucket_id}"
            for bucket_id in bucket_ids
            if bucket_id in version.turns
        ]
        if not paths:
            return create_summary_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, target_version: _TableVersion) -> _TableVersion:
        """Write each bucket of `rows` to its inactive slot, and return `target_version` with only those buckets."""
        # Invalidate the version whose metadata this batch replaces, since some of the inactive slots hold its data.
        files.write_metadata(self.spark, self._note(target_version.batch), {})
        observation = Observation()
        bucket_col = target_version.bucket(self.keys[0])
        n_keys = F.approx_count_distinct(self.keys[0])
        slot_col = bucket_col.isin(
            [bucket_id for bucket_id, slot in target_version.turns.items() if slot == 0]
        ).cast("int")
        bucketed_df = rows.withColumns({"turn": slot_col, "bucket": bucket_col}).hint(
            "rebalance", "bucket"
        )
        bucketed_df = bucketed_df.observe(
            observation,
            F.collect_set("bucket").alias("buckets"),
            n_keys.alias("n_keys"),
        )
        write_table(
            bucketed_df,
            self.path,
            partition_by=["turn", "bucket"],
            options={"partitionOverwriteMode": "dynamic"},
        )
        slots = {
            bucket_id: int(target_version.turns.get(bucket_id) == 0)
            for bucket_id in observation.get["buckets"]
        }
        return target_version._replace(
            turns=slots, fill=observation.get["n_keys"] / max(1, len(slots))
        )

    def _note(self, batch: int) -> str:
        return f"{self.path}/_versions/{batch % 2}.json"

    def _publish(self, version: _TableVersion) -> None:
        files.write_metadata(self.spark, self._note(version.batch), version._asdict())

    def _versions(self) -> list[_TableVersion]:
        manifests = filter(
            None,
            (
                files.try_read_metadata(self.spark, self._note(slot))
                for slot in range(2)
            ),
        )
        return sorted(
            _TableVersion(
                **manifest
                | {
                    "turns": {
                        int(bucket_id): slot
                        for bucket_id, slot in manifest["turns"].items()
                    }
                }
            )
            for manifest in manifests
        )

    def _base_of(self, batch: int) -> _TableVersion:
        if any(committed_batch > batch for committed_batch in self.batches()):
            raise FileExistsError(
                f"{self.path} has moved on from batch {batch}; use a new folder"
            )
        return self._version(batch)

    def _version(self, before: int | None) -> _TableVersion:
        versions = [self._empty(-1), *self._versions()]
        for version in reversed(versions):
            if before in (None, version.batch + 1):
                return version
        raise FileNotFoundError(
            f"{self.path} holds no version from just before batch {before}"
        )
