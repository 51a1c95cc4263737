"""Skew-resistant keyed state for ordered streams, backed by Spark's state store.

Grouping a stream by user or merchant would send all rows of a hot key to one task. Instead, each micro-batch is split
into equally sized range partitions, called slices, regardless of key. Each slice pre-aggregates its rows into one
bounded summary per key, and only the summaries are grouped by key. `transformWithState` merges a key's summaries into
its state in slice order and responds to each with the prior state. The slices then use the responses to compute their
output in parallel.

A stateful operator that feeds two branches of a plan is executed and stored twice. The rows therefore pass through the
operators instead of bypassing them, as serialized Arrow chunks with their own grouping keys, and are never converted
to Python objects. This costs two shuffles per operator, so independent steps may share an operator.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import zip_longest
from operator import attrgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from tillwatch.schema import BINARY, INT, LONG, STRING, layout

# Summaries set `step` (the step name) and `key`, while data chunks set `parcel_no`. Unused columns are null.
GROUPING_COLUMNS = ("parcel_no", "step", "key")
# Response column in which a step that stores several entities under one key reports the entity count.
N_TRACKED = "n_tracked"

_ENVELOPE_SCHEMA = layout(
    parcel_no=LONG, step=STRING, key=LONG, slice=INT, payload=BINARY
)
_MAX_ROWS_PER_CHUNK = 8192


class StatefulStep(ABC):
    """A keyed-state transformation that adds the `facts` columns. Summaries and responses use `payload` and the `message` fields."""

    name: str
    message: StructType = StructType()
    facts: StructType = StructType()
    # Watermark of the current batch, valid during `fold`.
    watermark_ms: int = 0

    @abstractmethod
    def init(self, handle: StatefulProcessorHandle) -> None:
        """Declare the state variables. Their names must be unique across steps."""

    @abstractmethod
    def summarize(self, rows: pa.Table) -> Mapping[str, Iterable]:
        """Return a slice's summary columns, with one summary for each `key` whose state the rows read or update."""

    @abstractmethod
    def fold(self, summaries: Sequence[Row]) -> list[Mapping[str, Any]]:
        """Merge a key's summaries into its state in slice order and return one response per summary."""

    @abstractmethod
    def finish(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Return a slice's output rows with the `facts` columns added. `responses` is sorted by `key`."""

    def start_from(self, saved_row: Row) -> None:
        """Initialize a key's state from its saved row before the first batch."""
        raise NotImplementedError(f"the step {self.name} has no saved form")

    def on_timer(self, watermark_ms: int) -> Mapping[str, Any] | None:
        """Handle a key's timer once the watermark has passed it. May return the `N_TRACKED` metric."""
        raise NotImplementedError(f"the step {self.name} sets no timers")


class StatefulOperator(StatefulProcessor):
    """A Spark stateful operator that holds the state of one or more steps.

    Steps that share an operator summarize the same rows, so they must not drop rows or depend on each other's output
    columns. Spark reports a combined key count for them.
    """

    def __init__(self, *steps: StatefulStep):
        self.steps = {step.name: step for step in steps}
        self.name = "_and_".join(self.steps)
        self.messages = layout(_ENVELOPE_SCHEMA, *(step.message for step in steps))
        self.facts = layout(*(step.facts for step in steps))

    def init(self, handle: StatefulProcessorHandle) -> None:
        for step in self.steps.values():
            step.init(handle)

    def handleInitialState(
        self, key: tuple, initialState: Row, timerValues: TimerValues
    ) -> None:
        _, step_name, _ = key
        self.steps[step_name].start_from(initialState)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        chunk_id, step_name, state_key = key
        if chunk_id is not None:
            yield from rows
            return
        self.steps[step_name].watermark_ms = timerValues.getCurrentWatermarkInMs()
        summaries = sorted(rows, key=attrgetter("slice"))
        for summary, response in zip(
            summaries, self.steps[step_name].fold(summaries), strict=True
        ):
            yield Row(step=step_name, key=state_key, slice=summary.slice, **response)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        _, step_name, _ = key
        metrics = self.steps[step_name].on_timer(timerValues.getCurrentWatermarkInMs())
        return iter([Row(**metrics)] if metrics else [])


def apply_stateful_operators(
    partitioned_df: DataFrame,
    order: Sequence[str],
    n_slices: int,
    operators: Sequence[StatefulOperator],
    *,
    has_timers: bool = False,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Apply a chain of stateful operators to a stream and return the emitted rows with all `facts` columns added.

    `partitioned_df` must have at most `n_slices` partitions covering consecutive ranges of `order`, as produced by
    `repartitionByRange`. Timers follow the stream's watermark, but rows behind the watermark are not dropped.
    `initial` holds the initial state rows, keyed by `GROUPING_COLUMNS`.
    """
    messages_df = partitioned_df.mapInArrow(
        partial(_open, order, operators[0]), operators[0].messages
    )
    output_schema = layout(
        partitioned_df.schema, *(operator.facts for operator in operators)
    ).toNullable()
    for operator, following in zip_longest(operators, operators[1:]):
        initial_state = (
            None
            if initial is None
            else initial.where(F.col("step").isin(*operator.steps)).groupBy(
                *GROUPING_COLUMNS
            )
        )
        responses_df = messages_df.groupBy(*GROUPING_COLUMNS).transformWithState(
            operator,
            operator.messages,
            "append",
            "eventTime" if has_timers else "none",
            initial_state,
        )
        if N_TRACKED in operator.messages.names:
            responses_df = responses_df.observe(
                operator.name, F.sum(N_TRACKED).alias(N_TRACKED)
            ).where(F.isnotnull("slice"))
        messages_df = responses_df.repartitionById(n_slices, "slice").mapInArrow(
            partial(_process_operator_output, operator, following),
            following.messages if following else output_schema,
        )
    return messages_df


def get_slice_number() -> int:
    """Return the current task's slice number, which is its partition ID."""
    return TaskContext.get().partitionId()


def serialize_chunk(rows: pa.Table) -> bytes:
    """Serialize the rows as one compressed Arrow IPC chunk."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def serialize_chunks(rows: pa.Table) -> list[bytes]:
    """Serialize the rows as chunks of bounded size. Always returns at least one chunk."""
    return [
        serialize_chunk(rows.slice(start, _MAX_ROWS_PER_CHUNK))
        for start in range(0, max(1, len(rows)), _MAX_ROWS_PER_CHUNK)
    ]


def deserialize_chunks(chunks: Iterable[bytes]) -> pa.Table:
    """Deserialize the output of `serialize_chunks` into a single table."""
    readers = (
        pa.ipc.open_stream(chunk, options=pa.ipc.IpcReadOptions(use_threads=False))
        for chunk in chunks
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def _emit_operator_input(
    operator: StatefulOperator, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(operator.messages)
    chunks = serialize_chunks(rows)
    chunk_ids = [(get_slice_number() << 32) + index for index in range(len(chunks))]
    summaries = {name: step.summarize(rows) for name, step in operator.steps.items()}
    for step_name, columns in (
        summaries | {None: {"parcel_no": chunk_ids, "payload": chunks}}
    ).items():
        n_rows = len(next(iter(columns.values())))
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        routing_columns = {
            "step": [step_name] * n_rows,
            "slice": [get_slice_number()] * n_rows,
        }
        yield from pa.table(
            null_columns | routing_columns | dict(columns), schema
        ).to_batches()


def _open(
    order: Sequence[str], operator: StatefulOperator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        rows = pa.Table.from_batches(input_batches).sort_by(
            [(name, "ascending") for name in order]
        )
        # Reset nullability: it varies with the sources that a batch reads, but stored chunks must share a schema.
        yield from _emit_operator_input(
            operator, pa.table(rows.columns, rows.column_names)
        )


def _process_operator_output(
    operator: StatefulOperator,
    following: StatefulOperator | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        messages = pa.Table.from_batches(input_batches).sort_by(
            [(name, "ascending") for name in GROUPING_COLUMNS]
        )
        rows = deserialize_chunks(
            messages["payload"][: messages["key"].null_count].to_pylist()
        )
        for name, step in operator.steps.items():
            rows = step.finish(rows, messages.filter(pc.equal(messages["step"], name)))
        yield from (
            _emit_operator_input(following, rows)
            if following
            else rows.to_batches(_MAX_ROWS_PER_CHUNK)
        )
