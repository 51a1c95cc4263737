"""History state stored in key groups, for streams with high user and merchant cardinality per batch.

When slices follow arrival order, a key's full history is shuffled to every slice that contains the key, and each key
costs several state store calls. Here a batch is range-partitioned by (group, key, order) instead, where the group is a
hash of the key. Except at partition boundaries, each key then falls in one slice and fetches its history once per
batch, while a hot key still spans as many slices as it fills. Each group uses one message and one Spark state value.
"""

import math
from collections import namedtuple
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessorHandle

from tillwatch.schema import BINARY, LONG, layout
from tillwatch.streaming.histories import ExpiringHistoryStep, HistoryStep
from tillwatch.streaming.keyed import (
    N_TRACKED,
    StatefulOperator,
    StatefulStep,
    apply_stateful_operators,
    serialize_chunk,
    get_slice_number,
    deserialize_chunks,
)

# A history has at most one entry per input row of its key, so this bounds the average state size per group.
ROWS_PER_GROUP = 32_768

GROUP = "_group"


def compute_group_count(n_rows: int) -> int:
    """Return the number of key groups needed to keep `n_rows` rows in state."""
    return max(1, math.ceil(n_rows / ROWS_PER_GROUP))


class KeyGroupStep(StatefulStep):
    """Runs `history_step` on rows sorted by `GROUP`, storing the states of all keys in a group as one value.

    Spark's state metrics would count groups rather than keys, so the first slice queries every group for its key count.
    """

    message = layout(**{N_TRACKED: LONG})
    has_timers = False

    def __init__(self, history_step: HistoryStep, n_groups: int):
        self.name = history_step.name
        self.facts = history_step.facts
        self._histories = history_step
        self._n_groups = n_groups

    def carry(
        self,
        rows: DataFrame,
        order: Sequence[str],
        n_slices: int,
        saved_state_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add the `facts` columns to a deduplicated stream, computed from each key's preceding rows in `order`.

        Range partitioning samples its input, so a shuffle must separate `rows` from any upstream stateful operator.
        The groups are initialized from `saved_state_df`, as returned by `build_initial_state`.
        """
        sort_columns = self.line(order)
        partitioned_df = self.with_group(rows).repartitionByRange(
            n_slices, *sort_columns
        )
        initial_state_df = (
            None if saved_state_df is None else self._saved_groups(saved_state_df)
        )
        enriched_df = apply_stateful_operators(
            partitioned_df,
            sort_columns,
            n_slices,
            [StatefulOperator(self)],
            has_timers=self.has_timers,
            initial=initial_state_df,
        )
        return enriched_df.drop(GROUP)

    def with_group(self, rows: DataFrame) -> DataFrame:
        """Add the `GROUP` column by hashing each row's key."""
        return rows.withColumn(GROUP, self._group_of(self._histories.key))

    def line(self, order: Sequence[str]) -> tuple[str, ...]:
        """Return the columns used to range-partition and sort this step's input."""
        return (GROUP, self._histories.key, *order)

    def _saved_groups(self, saved_state_df: DataFrame) -> DataFrame:
        def serialize_group(group_rows: pa.Table) -> pa.Table:
            key_states = dict(
                zip(
                    group_rows["key"].to_pylist(),
                    self._histories.saved_memories(group_rows),
                )
            )
            return pa.table(
                {
                    "key": group_rows[GROUP][:1],
                    "memories": [_serialize_key_states(key_states)],
                    "n_keys": [len(key_states)],
                }
            )

        step_state_df = saved_state_df.where(F.col("step") == self.name).withColumn(
            GROUP, self._group_of("key")
        )
        group_state_df = step_state_df.groupBy(GROUP).applyInArrow(
            serialize_group, layout(key=LONG, memories=BINARY, n_keys=LONG)
        )
        return group_state_df.withColumns(
            {"parcel_no": F.lit(None).cast(LONG), "step": F.lit(self.name)}
        )

    def _group_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._n_groups))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(
            f"{self.name}_memories", layout(memories=BINARY)
        )
        self._census = handle.getValueState(f"{self.name}_census", layout(n_keys=LONG))

    def start_from(self, saved_row: Row) -> None:
        self._state.update((saved_row.memories,))
        self._census.update((saved_row.n_keys,))

    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        payloads = {} if get_slice_number() else dict.fromkeys(range(self._n_groups))
        payloads |= {
            group: serialize_chunk(pa.table(self._histories.summarize(group_rows)))
            for group, group_rows in _split_by_group(rows)
        }
        return {"key": list(payloads), "payload": list(payloads.values())}

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        responses = [{} for _ in summaries]
        if any(summary.payload for summary in summaries):
            key_states = self._load()
            responses = [
                {
                    "payload": summary.payload
                    and self._take_in(summary.payload, key_states)
                }
                for summary in summaries
            ]
            self._store(key_states)
        return [responses[0] | self._report(), *responses[1:]]

    def _take_in(self, payload: bytes, memories: dict[int, bytes]) -> bytes:
        """Merge one slice's summaries into the per-key states in place and return their serialized prior values."""
        columns = deserialize_chunks([payload]).to_pydict()
        prior_states = {}
        for summary in map(namedtuple("Summary", columns), *columns.values()):
            prior_states[summary.key] = memories.get(
                summary.key, self._histories.nothing
            )
            if summary.payload:
                memories[summary.key] = self._histories.advanced(
                    prior_states[summary.key], summary
                )
        return _serialize_key_states(prior_states)

    def _load(self) -> dict[int, bytes]:
        stored_state = self._state.get()
        return (
            dict(zip(*deserialize_chunks(stored_state).to_pydict().values()))
            if stored_state
            else {}
        )

    def _store(self, memories: Mapping[int, bytes]) -> None:
        self._state.update((_serialize_key_states(memories),))
        self._census.update((len(memories),))

    def _report(self) -> dict[str, int]:
        (n_keys,) = self._census.get() or [0]
        return {N_TRACKED: n_keys}

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Add the `facts` columns, deserializing only one group's histories at a time."""
        if not len(rows):
            return pa.schema([*rows.schema, *to_arrow_schema(self.facts)]).empty_table()
        states_by_group = dict(zip(responses["key"].to_pylist(), responses["payload"]))
        return pa.concat_tables(
            self._histories.finish(
                group_rows, deserialize_chunks([states_by_group[group].as_py()])
            )
            for group, group_rows in _split_by_group(rows)
        ).combine_chunks()


class ExpiringKeyGroupStep(KeyGroupStep):
    """A `KeyGroupStep` that evicts idle keys and clears a group's state once it is empty.

    Eviction runs once per group in each batch that has rows or advances the watermark: when the group is queried, or
    otherwise when its timer fires.
    """

    has_timers = True

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._handle = handle
        self._first_due = handle.getValueState(
            f"{self.name}_first_due", layout(due_ms=LONG)
        )
        self._timer = handle.getValueState(f"{self.name}_timer", layout(due_ms=LONG))

    def _store(self, memories: Mapping[int, bytes]) -> None:
        expiry_ms_by_key = {
            key: self._histories.due_ms(key_state)
            for key, key_state in memories.items()
        }
        if active_states := {
            key: key_state
            for key, key_state in memories.items()
            if expiry_ms_by_key[key] > self.watermark_ms
        }:
            super()._store(active_states)
            self._first_due.update((min(map(expiry_ms_by_key.get, active_states)),))
        else:
            for state in (self._state, self._census, self._first_due):
                state.clear()

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        if timer := self._timer.get():
            self._handle.deleteTimer(*timer)
        return super().fold(summaries)

    def on_timer(self, watermark_ms: int) -> Mapping[str, Any]:
        self.watermark_ms = watermark_ms
        return self._report()

    def _report(self) -> dict[str, int]:
        if (earliest_expiry := self._first_due.get()) and earliest_expiry[
            0
        ] <= self.watermark_ms:
            self._store(self._load())
        metrics = super()._report()
        if metrics[N_TRACKED]:
            self._handle.registerTimer(self.watermark_ms + 1)
            self._timer.update((self.watermark_ms + 1,))
        else:
            self._timer.clear()
        return metrics


def build_key_group_step(history_step: HistoryStep, n_groups: int) -> KeyGroupStep:
    """Wrap `history_step` in a step that stores its state in `n_groups` key groups."""
    return (
        ExpiringKeyGroupStep
        if isinstance(history_step, ExpiringHistoryStep)
        else KeyGroupStep
    )(history_step, n_groups)


def _split_by_group(rows: pa.Table) -> list[tuple[int, pa.Table]]:
    runs = np.column_stack(
        np.unique(rows[GROUP], return_index=True, return_counts=True)
    )
    return [(group, rows.slice(start, size)) for group, start, size in runs.tolist()]


def _serialize_key_states(memories: Mapping[int, bytes]) -> bytes:
    keys = pa.array(list(memories), pa.int64())
    payloads = pa.array(list(memories.values()), pa.binary())
    return serialize_chunk(pa.table({"key": keys, "payload": payloads}))
