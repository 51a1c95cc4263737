"""Deduplication, late-event filtering and buffering steps that run before the history steps."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import ArrayType

from tillwatch.schema import BINARY, BOOLEAN, DOUBLE, LONG, TXN_SCHEMA, layout
from tillwatch.streaming.arrivals import highest
from tillwatch.streaming.keyed import (
    StatefulStep,
    serialize_chunks,
    get_slice_number,
    deserialize_chunks,
)

_END_OF_INPUT_POSITION = {"event_id": 2**63 - 1, "ts": float("inf")}
_HIGH_WATER_MARK_KEY = b"reached"
_BUFFER_SHARDS = 64


class StreamEnded(RuntimeError):
    """Raised when a stream receives more input after its end-of-input marker."""


class Deduplicator(StatefulStep):
    """Deduplicates payments and adds `clock`, the running maximum event time.

    Each source delivers in `event_id` order and only duplicates arrive out of order, so tracking its maximum ID avoids
    an unbounded set of seen IDs. The optional `source` column identifies two sources as 0 and 1. If `max_lateness_sec`
    is set, payments at least that far behind `clock` are dropped. A row with a null ID marks the end of the input.

    Each output slice has high-water marks in its schema metadata: the `event_id` and `ts` up to which input is complete.
    """

    name = "gate"
    facts = layout(clock=DOUBLE)

    def __init__(
        self, source: str | None = None, max_lateness_sec: float | None = None
    ):
        self._source = source
        self._n_sources = 2 if source else 1
        self._max_lateness_sec = max_lateness_sec
        self._position = layout(
            last_ids=ArrayType(LONG), clock=DOUBLE, has_ended=BOOLEAN
        )
        self.message = layout(self._position, reached=layout(event_id=LONG, ts=DOUBLE))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("position", self._position)

    def _sources(self, rows: pa.Table) -> np.ndarray:
        return (
            rows[self._source].fill_null(0).to_numpy()
            if self._source
            else np.zeros(len(rows), int)
        )

    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        ids = rows["event_id"]
        sources = self._sources(rows)
        last_ids = [
            pc.max(ids.filter(sources == source)).as_py()
            for source in range(self._n_sources)
        ]
        return {
            "key": [0],
            "last_ids": [last_ids],
            "clock": [pc.max(rows["ts"])],
            "has_ended": [ids.null_count > 0],
        }

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        last_ids, max_event_time, has_ended = self._state.get() or (
            [None] * self._n_sources,
            -np.inf,
            False,
        )
        if has_ended:
            raise StreamEnded(
                "this checkpoint has seen the end of its input; start a new stream"
            )
        responses = []
        for summary in summaries:
            responses.append({"last_ids": last_ids, "clock": max_event_time})
            last_ids = list(map(highest, last_ids, summary.last_ids))
            max_event_time = highest(max_event_time, summary.clock)
            has_ended |= summary.has_ended
        self._state.update((last_ids, max_event_time, has_ended))

        high_water_marks = {
            "event_id": None if None in last_ids else min(last_ids),
            "ts": (
                None
                if self._max_lateness_sec is None
                else max_event_time - self._max_lateness_sec
            ),
        }
        return [
            response
            | {"reached": _END_OF_INPUT_POSITION if has_ended else high_water_marks}
            for response in responses
        ]

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        (prior_state,) = responses.to_pylist()
        rows = rows.filter(rows["event_id"].is_valid())
        ids = rows["event_id"].to_numpy()
        sources = self._sources(rows)
        keep_mask = np.array(
            pc.greater(
                ids, pa.array(prior_state["last_ids"], pa.int64()).take(sources)
            ).fill_null(True)
        )
        keep_mask[1:] &= (ids[1:] != ids[:-1]) | (sources[1:] != sources[:-1])

        event_times = rows["ts"].to_numpy()
        max_event_times = np.maximum.accumulate(
            np.maximum(event_times, prior_state["clock"])
        )
        if self._max_lateness_sec is not None:
            keep_mask &= max_event_times - event_times < self._max_lateness_sec
        accepted_rows = rows.append_column("clock", [max_event_times]).filter(keep_mask)
        return accepted_rows.replace_schema_metadata(
            {_HIGH_WATER_MARK_KEY: json.dumps(prior_state["reached"])}
        )


class KeyOrderedDeduplicator(Deduplicator):
    """A `Deduplicator` for slices range-partitioned by a payment key and then `event_id`. Does not add `clock`.

    Duplicates are still adjacent, so a slice only needs the maximum ID from earlier batches and `edge_id`, the last ID
    of the preceding slice.
    """

    facts = layout()

    def __init__(self):
        super().__init__()
        self.message = layout(self.message, edge_id=LONG)

    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        return super().summarize(rows) | {"edge_id": rows["event_id"][-1:]}

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        pre_batch_state, *_ = super().fold(summaries)
        return [
            pre_batch_state,
            *(
                pre_batch_state | {"edge_id": summary.edge_id}
                for summary in summaries[:-1]
            ),
        ]

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        differs_from_edge_id = pc.not_equal(
            rows["event_id"], responses["edge_id"][0]
        ).fill_null(True)
        return (
            super()
            .finish(rows.filter(differs_from_edge_id), responses)
            .drop_columns(Deduplicator.facts.names)
        )


class ReorderBuffer(StatefulStep):
    """Buffers rows until the high-water mark reaches their `position` column, either `event_id` or `ts`.

    Must directly follow a `Deduplicator`, which provides the high-water mark. Each batch appends its pending rows as
    serialized chunks to the list state of a few shards. The first slice queries every shard, and each shard releases
    its ready rows to the last slice that queried it. Output order is not guaranteed.
    """

    name = "waiting"

    def __init__(self, position: str):
        self._position = position
        self.message = layout(
            parcels=ArrayType(BINARY), reached=TXN_SCHEMA[position].dataType
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._parcels = handle.getListState("parcels", layout(parcel=BINARY))

    def _reached(self, rows: pa.Table) -> float | None:
        return json.loads(rows.schema.metadata[_HIGH_WATER_MARK_KEY])[self._position]

    def _is_ripe(self, rows: pa.Table, high_water_mark: float | None) -> np.ndarray:
        return (
            np.zeros(len(rows), bool)
            if high_water_mark is None
            else rows[self._position].to_numpy() <= high_water_mark
        )

    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        high_water_mark = self._reached(rows)
        target_shard = get_slice_number() % _BUFFER_SHARDS
        shards = [target_shard] if get_slice_number() else range(_BUFFER_SHARDS)
        pending_rows = rows.filter(~self._is_ripe(rows, high_water_mark))
        chunks = [
            (
                serialize_chunks(pending_rows)
                if shard == target_shard and len(pending_rows)
                else []
            )
            for shard in shards
        ]
        return {
            "key": shards,
            "parcels": chunks,
            "reached": [high_water_mark] * len(shards),
        }

    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        released_chunks = []
        if buffered_chunks := [chunk for (chunk,) in self._parcels.get()]:
            rows = deserialize_chunks(buffered_chunks)
            if (is_ready := self._is_ripe(rows, summaries[0].reached)).any():
                released_chunks = serialize_chunks(rows.filter(is_ready))
                self._parcels.clear()
                self._admit(
                    [] if is_ready.all() else serialize_chunks(rows.filter(~is_ready))
                )
        self._admit([chunk for summary in summaries for chunk in summary.parcels])
        return [
            {"parcels": released_chunks if summary is summaries[-1] else []}
            for summary in summaries
        ]

    def _admit(self, chunks: Sequence[bytes]) -> None:
        for chunk in chunks:
            self._parcels.appendValue((chunk,))

    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        released_tables = [
            deserialize_chunks([chunk])
            for chunk in pc.list_flatten(responses["parcels"]).to_pylist()
        ]
        return pa.concat_tables(
            [rows.filter(self._is_ripe(rows, self._reached(rows))), *released_tables]
        )
