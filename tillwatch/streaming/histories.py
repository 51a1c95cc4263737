"""Bounded user and merchant histories stored as Spark keyed state, and the features computed from them.

Each key's state is one binary value: a header with its lifetime maxima and last arrival, followed by its history
entries. List state would need a Python round trip per entry and is several times slower. Summaries use the same
format, so the stateful operator only concatenates and truncates bytes. The feature definitions determine which fields
are stored, and window frames are aggregated by the same code as in batch mode.
"""

import struct
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

from tillwatch.features.definitions import ENTITIES, Feature, HistoryLimits
from tillwatch.functions.clock import watermark_ms_after
from tillwatch.operators.frames import ANSWERED, OPENS_GROUP, REMEMBERED, reduce_frames
from tillwatch.schema import BINARY, DOUBLE, LONG, TXN_SCHEMA, layout
from tillwatch.streaming.keyed import StatefulStep


class HistoryStep(StatefulStep):
    """Enriches each payment with feature inputs computed from earlier arrivals for the same user or merchant."""

    def __init__(
        self, entity: str, features: Mapping[str, Feature], limits: HistoryLimits
    ):
        entity_features = [
            feature for feature in features.values() if feature.entity == entity
        ]
        self.name = entity
        self.key = f"{entity}_id"
        self._depth = limits.of(entity)
        self._previous = {
            f"last_{column}": column
            for feature in entity_features
            for column in feature.previous
        }
        self._maxima = {
            name: column
            for feature in entity_features
            for name, column in feature.maxima.items()
        }
        self._frames = {
            name: frame
            for feature in entity_features
            for name, frame in feature.frames.items()
        }
        last_arrival_types = {
            name: TXN_SCHEMA[column].dataType for name, column in self._previous.items()
        }
        self.facts = layout(
            **last_arrival_types,
            **dict.fromkeys([*self._maxima, *self._frames], DOUBLE),
        )

        self._peaks = {"latest_ts": "ts"} | self._maxima
        self._peak_format = f"<{len(self._peaks)}d"
        self._head = _build_record_dtype(self._peaks | self._previous)
        self._entry = _build_record_dtype(
            {"ts": "ts"}
            | {frame.column: frame.column for frame in self._frames.values()}
        )
        self.nothing = np.array(
            (-np.inf,) * len(self._peaks) + (0,) * len(self._previous), self._head
        ).tobytes()

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState(
            f"{self.name}_memory", layout(memory=BINARY)
        )

    def start_from(self, saved_row: Row) -> None:
        header = np.array(
            tuple(saved_row[name] for name in self._head.names), self._head
        )
        entries = [
            tuple(entry[name] for name in self._entry.names)
            for entry in saved_row.history
        ]
        self._store(
            header.tobytes() + np.array(entries, self._entry).tobytes(), is_new=True
        )

    def saved_memories(self, saved_rows: pa.Table) -> list[bytes]:
        """Serialize saved rows in bulk to the same format as `start_from`, without a Python object per entry."""
        history = saved_rows["history"].combine_chunks()
        header_records = np.rec.fromarrays(
            [saved_rows[name] for name in self._head.names], self._head
        )
        entries = np.rec.fromarrays(
            list(map(history.flatten().field, self._entry.names)), self._entry
        ).tobytes()
        byte_offsets = (
            history.offsets.to_numpy().astype(np.int64) - history.offsets[0].as_py()
        ) * self._entry.itemsize
        headers = header_records.view(f"V{self._head.itemsize}").tolist()
        return [
            header + entries[start:stop]
            for header, (start, stop) in zip(headers, pairwise(byte_offsets.tolist()))
        ]

    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        keys = np.unique(rows[self.key])
        updates = rows.filter(rows[REMEMBERED]).sort_by(self.key)
        row_keys = updates[self.key].to_numpy()
        run_ends = np.flatnonzero(np.roll(_run_start_mask(row_keys), -1))
        # A key with only request rows sends nulls, which reads its state without updating it.
        summary_indices = pa.array(
            np.searchsorted(row_keys[run_ends], keys),
            mask=~np.isin(keys, row_keys[run_ends]),
        )
        return {"key": keys} | {
            name: values.take(summary_indices)
            for name, values in self._told(updates, row_keys, run_ends).items()
        }

    def _told(
        self, updates: pa.Table, row_keys: np.ndarray, run_ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Build the summary columns for rows sorted by key. `run_ends` holds the index of each key's last row."""
        return {
            "payload": self._memories(
                updates, _run_start_indices(_run_start_mask(row_keys)), run_ends
            )
        }

    def _memories(
        self, updates: pa.Table, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> pa.Array:
        """Serialize the state of each run ending at `run_ends`. `run_starts` holds the start index of each row's run."""
        maxima = [
            _running_max(updates[column].to_numpy(), run_starts)[run_ends]
            for column in self._peaks.values()
        ]
        last_arrivals = [
            updates[column].to_numpy()[run_ends] for column in self._previous.values()
        ]
        headers = (
            np.rec.fromarrays(maxima + last_arrivals, self._head)
            .view(f"V{self._head.itemsize}")
            .tolist()
        )
        entries = np.rec.fromarrays(
            [updates[name] for name in self._entry.names], self._entry
        ).tobytes()
        byte_ranges = self._entry.itemsize * np.column_stack(
            [np.maximum(run_starts[run_ends], run_ends + 1 - self._depth), run_ends + 1]
        )
        return pa.array(
            [
                header + entries[start:stop]
                for header, (start, stop) in zip(headers, byte_ranges.tolist())
            ],
            pa.binary(),
        )

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, bytes]]:
        states = list(self._state.get() or [self.nothing])
        for summary in summaries:
            states.append(
                self.advanced(states[-1], summary) if summary.payload else states[-1]
            )
        if states[-1] is not states[0]:
            self._store(states[-1], is_new=states[0] is self.nothing)
        return [{"payload": state} for state in states[:-1]]

    def advanced(self, state: bytes, summary: Row) -> bytes:
        """Return `state` merged with `summary`, with the history truncated to its limit."""
        update = summary.payload
        header_size = self._head.itemsize
        maxima = struct.pack(
            self._peak_format, *map(max, self._peaks_of(state), self._peaks_of(update))
        )
        history = state[header_size:] + update[header_size:]
        return (
            maxima
            + update[len(maxima) : header_size]
            + history[-self._depth * self._entry.itemsize :]
        )

    def _peaks_of(self, state: bytes) -> tuple[float, ...]:
        """Unpack the latest timestamp, followed by the other lifetime maxima."""
        return struct.unpack_from(self._peak_format, state)

    def _store(self, state: bytes, is_new: bool) -> None:
        self._state.update((state,))

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        states = responses["payload"].to_pylist()
        header_size = self._head.itemsize
        histories = [state[header_size:] for state in states]
        sort_indices = np.argsort(rows[self.key].to_numpy(), kind="stable")
        sorted_rows = rows.take(sort_indices)
        key_indices = np.searchsorted(responses["key"], sorted_rows[self.key])
        updates_state = sorted_rows[REMEMBERED].to_numpy()
        headers = np.frombuffer(
            b"".join(state[:header_size] for state in states), self._head
        )[key_indices]

        # A session is a run of one key's rows with no expiry in between. The first session may continue the prior state.
        is_expired = self._forgets(sorted_rows, key_indices, headers["latest_ts"])
        session_starts = _run_start_indices(_run_start_mask(key_indices) | is_expired)
        has_prior_state = ~is_expired[session_starts] & (headers["latest_ts"] > -np.inf)
        previous_indices = np.append(
            -1,
            np.maximum.accumulate(
                np.where(updates_state, np.arange(len(sorted_rows)), -1)
            ),
        )[:-1]
        has_previous = previous_indices >= session_starts

        feature_inputs = {}
        for name, column in self._previous.items():
            values = np.where(
                has_previous,
                sorted_rows[column].to_numpy()[previous_indices],
                headers[name],
            )
            feature_inputs[name] = pa.array(
                values, mask=~has_previous & ~has_prior_state
            )
        for name, column in self._maxima.items():
            session_max = _exclusive_running_max(
                np.where(updates_state, sorted_rows[column], -np.inf), session_starts
            )
            feature_inputs[name] = np.maximum(
                session_max, np.where(has_prior_state, headers[name], -np.inf)
            )
        results = pa.table(
            feature_inputs
            | self._reduced_frames(sorted_rows, key_indices, is_expired, histories)
        ).take(np.argsort(sort_indices))
        return pa.table(
            rows.columns + results.columns, rows.column_names + results.column_names
        )

    def _forgets(
        self,
        sorted_rows: pa.Table,
        row_keys: np.ndarray,
        prior_latest_ts: np.ndarray | float,
    ) -> np.ndarray:
        """Return a mask of the rows whose key's state has expired. The rows must be sorted by key."""
        return np.zeros(len(sorted_rows), bool)

    def _reduced_frames(
        self,
        sorted_rows: pa.Table,
        key_indices: np.ndarray,
        is_expired: np.ndarray,
        histories: Sequence[bytes],
    ) -> dict[str, pa.ChunkedArray]:
        """Compute window aggregates for rows sorted by key, prepending each key's history entries to its rows."""
        entries = np.frombuffer(b"".join(histories), self._entry)
        n_entries = np.fromiter(map(len, histories), int) // self._entry.itemsize
        is_input_row = np.zeros(len(sorted_rows) + len(entries), bool)
        is_input_row[
            np.arange(len(sorted_rows)) + np.cumsum(n_entries)[key_indices]
        ] = True

        def interleave(
            row_values: np.ndarray, history_values: np.ndarray | bool
        ) -> np.ndarray:
            values = np.empty(len(is_input_row), row_values.dtype)
            values[is_input_row], values[~is_input_row] = row_values, history_values
            return values

        is_group_start = _run_start_mask(
            interleave(key_indices, np.repeat(np.arange(len(n_entries)), n_entries))
        ) | interleave(is_expired, False)
        timeline = {
            REMEMBERED: interleave(sorted_rows[REMEMBERED].to_numpy(), True),
            ANSWERED: is_input_row,
            OPENS_GROUP: is_group_start,
        }
        timeline |= {
            name: interleave(sorted_rows[name].to_numpy(), entries[name])
            for name in self._entry.names
        }
        aggregated_batches = list(
            reduce_frames([pa.record_batch(timeline)], self._depth, self._frames)
        )
        return {
            name: pa.chunked_array(
                [batch[name] for batch in aggregated_batches], pa.float64()
            )
            for name in self._frames
        }


class ExpiringHistoryStep(HistoryStep):
    """Expires a key's state once the rows' `clock` is more than `idle_limit_sec` past the key's latest timestamp.

    Expiry is evaluated per row, so results do not depend on batch boundaries. Timers only evict the state of inactive
    keys; each is registered once and rescheduled if its key is still active when it fires.
    """

    message = layout(since_gap=BINARY, gap_clock=DOUBLE)

    def __init__(
        self,
        entity: str,
        features: Mapping[str, Feature],
        limits: HistoryLimits,
        idle_limit_sec: float,
    ):
        super().__init__(entity, features, limits)
        self._idle_limit_sec = idle_limit_sec

    def _told(
        self, updates: pa.Table, row_keys: np.ndarray, run_ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Also summarize each key's rows since the last idle gap detected within the slice.

        `clock` never decreases. If the stored latest timestamp does not close that gap, only those rows are retained.
        If it does, it closes all earlier gaps too.
        """
        session_starts = _run_start_indices(
            _run_start_mask(row_keys) | self._forgets(updates, row_keys, -np.inf)
        )
        gap_columns = {
            "since_gap": self._memories(updates, session_starts, run_ends),
            "gap_clock": updates["clock"].take(session_starts[run_ends]),
        }
        return super()._told(updates, row_keys, run_ends) | gap_columns

    def advanced(self, state: bytes, summary: Row) -> bytes:
        is_expired = summary.gap_clock - self._peaks_of(state)[0] > self._idle_limit_sec
        return summary.since_gap if is_expired else super().advanced(state, summary)

    def _forgets(
        self,
        sorted_rows: pa.Table,
        row_keys: np.ndarray,
        prior_latest_ts: np.ndarray | float,
    ) -> np.ndarray:
        latest_ts = np.maximum(
            _exclusive_running_max(sorted_rows["ts"].to_numpy(), row_keys),
            prior_latest_ts,
        )
        return sorted_rows["clock"].to_numpy() - latest_ts > self._idle_limit_sec

    def _store(self, state: bytes, is_new: bool) -> None:
        super()._store(state, is_new)
        if is_new:
            self._handle.registerTimer(self.due_ms(state))

    def due_ms(self, state: bytes) -> int:
        """Return the watermark at which no row can use this state any more, so it is safe to evict."""
        return watermark_ms_after(self._peaks_of(state)[0] + self._idle_limit_sec)

    def on_timer(self, watermark_ms: int) -> None:
        expiry_ms = self.due_ms(*self._state.get())
        if expiry_ms <= watermark_ms:
            self._state.clear()
        else:
            self._handle.registerTimer(expiry_ms)


def build_history_steps(
    features: Mapping[str, Feature],
    limits: HistoryLimits,
    idle_limit_sec: float | None = None,
) -> list[HistoryStep]:
    """Build one history step for each entity type that the features use."""
    entities = [
        entity
        for entity in ENTITIES
        if any(feature.entity == entity for feature in features.values())
    ]
    if idle_limit_sec is None:
        return [HistoryStep(entity, features, limits) for entity in entities]
    return [
        ExpiringHistoryStep(entity, features, limits, idle_limit_sec)
        for entity in entities
    ]


def build_initial_state(saved_state_df: DataFrame) -> DataFrame:
    """Convert saved state to the initial state rows of the user and merchant steps."""
    renamed_df = saved_state_df.withColumnsRenamed(
        {"entity": "step", "entity_id": "key", "last_device": "last_device_id"}
    )
    return renamed_df.withColumns(
        {"parcel_no": F.lit(None).cast(LONG), "latest_ts": F.array_max("history.ts")}
    )


def _build_record_dtype(columns: Mapping[str, str]) -> np.dtype:
    """Build a structured dtype in which each field has the type of its source payment column."""
    return np.dtype(
        [
            (name, "<i8" if TXN_SCHEMA[source_column].dataType == LONG else "<f8")
            for name, source_column in columns.items()
        ]
    )


def _run_start_mask(groups: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row of each run of equal values."""
    return np.append(True, groups[1:] != groups[:-1])[: len(groups)]


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _running_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the running maximum within ascending `groups`. Relies on NumPy ordering complex numbers by real part first."""
    pairs = np.empty(len(values), complex)
    pairs.real, pairs.imag = groups, values
    return np.maximum.accumulate(pairs).imag


def _exclusive_running_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the maximum of the preceding values in each row's group, or negative infinity for a group's first row."""
    return np.where(
        _run_start_mask(groups), -np.inf, np.roll(_running_max(values, groups), 1)
    )
