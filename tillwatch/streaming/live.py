"""Stateful streaming features: deduplication, user state and merchant state in a single query plan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    FEATURES,
    Feature,
    HistoryLimits,
)
from tillwatch.features.state import ARRIVAL_ORDER, TIME_ORDER
from tillwatch.features.vector import INTERLEAVED_ORDER
from tillwatch.functions.clock import watermark_time
from tillwatch.operators.frames import REMEMBERED
from tillwatch.schema import SEED
from tillwatch.sources import files
from tillwatch.streaming.arrivals import LEDGER
from tillwatch.streaming.gate import (
    Deduplicator,
    KeyOrderedDeduplicator,
    StreamEnded,
    ReorderBuffer,
)
from tillwatch.streaming.groups import GROUP, build_key_group_step
from tillwatch.streaming.histories import (
    HistoryStep,
    build_history_steps,
    build_initial_state,
)
from tillwatch.streaming.keyed import (
    StatefulOperator,
    StatefulStep,
    apply_stateful_operators,
)
from tillwatch.streaming.runner import (
    SHUFFLE_CLEANUP_SETTINGS,
    MAIN_QUERY_NAME,
    MicroBatchConfig,
    appending,
    run_queries,
)


class StatefulStream(NamedTuple):
    """A streaming DataFrame and the names of its stateful operators, in source-to-sink order."""

    rows: DataFrame
    operators: Sequence[str]

    def transform(self, change: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a stateless transformation to the stream."""
        return self._replace(rows=change(self.rows))

    def append_to(
        self,
        table: str,
        output: str,
        checkpoint: str,
        pace: MicroBatchConfig,
        ledger_writer: DataStreamWriter,
    ) -> DataFrame:
        """Append to `table` under `output` alongside the ledger query, report batch metrics, and return the table."""
        spark = self.rows.sparkSession
        path = f"{output}/{table}"
        observed_df = self.rows.observe("sink", F.count("*").alias("rows_written"))
        writers = {MAIN_QUERY_NAME: appending(observed_df, path), LEDGER: ledger_writer}
        run_queries(
            spark,
            writers,
            checkpoint,
            pace,
            output,
            self.operators,
            SHUFFLE_CLEANUP_SETTINGS,
        )
        return spark.read.schema(self.rows.schema).parquet(path)


@dataclass(frozen=True)
class EndOfInputSignal:
    """An extra file source in a stream's checkpoint directory that signals the end of input."""

    spark: SparkSession
    checkpoint: str

    def joined_to(self, payments: DataFrame) -> DataFrame:
        """Union the payments with a source that emits one all-null sentinel row when end of input is signalled."""
        files.write_metadata(self.spark, f"{self.checkpoint}/end/_watched.json", {})
        sentinel_df = self.spark.readStream.text(f"{self.checkpoint}/end").select()
        return payments.unionByName(sentinel_df, allowMissingColumns=True)

    def announce(self) -> bool:
        """Permanently mark the end of input. Return True if it was not already marked."""
        if is_first_signal := not files.exists(self.spark, self._note):
            files.write_metadata(self.spark, self._note, {})
        return is_first_signal

    def refuse_if_announced(self) -> None:
        """Raise `StreamEnded` if the input has ended, since more input could invalidate published results."""
        if files.exists(self.spark, self._note):
            raise StreamEnded(
                f"input came after the end noted in {self._note}; start a new stream"
            )

    @property
    def _note(self) -> str:
        return f"{self.checkpoint}/end/ended.json"


def _apply_dedup_chain(
    rows: DataFrame,
    order: Sequence[str],
    n_slices: int,
    operators: Sequence[StatefulOperator],
    **options: bool,
) -> DataFrame:
    """Apply an operator chain that starts with deduplication.

    A seeded random salt lets range partitioning split a large run of duplicates across slices.
    """
    partitioned_df = (
        rows.withColumn("_lot", F.rand(SEED))
        .repartitionByRange(n_slices, *order, "_lot")
        .drop("_lot")
    )
    return apply_stateful_operators(
        partitioned_df, order, n_slices, operators, **options
    )


def _build_feature_stream(
    facts_df: DataFrame,
    columns: Sequence[str],
    features: Mapping[str, Feature],
    operators: Sequence[StatefulOperator],
) -> StatefulStream:
    passthrough_cols = [name for name in columns if name not in features]
    rows = facts_df.select(
        *passthrough_cols,
        *[feature.value.alias(name) for name, feature in features.items()],
    )
    return StatefulStream(rows, [operator.name for operator in operators])


def _remembered(events: DataFrame) -> DataFrame:
    return events.withColumn(REMEMBERED, F.lit(True))


def _build_operator_per_step(*steps: StatefulStep) -> list[StatefulOperator]:
    return [StatefulOperator(step) for step in steps]


def _build_shared_operator(*steps: StatefulStep) -> list[StatefulOperator]:
    return [StatefulOperator(*steps)] if steps else []


def _apply_grouped_histories(
    rows: DataFrame,
    order: Sequence[str],
    n_slices: int,
    steps: Sequence[HistoryStep],
    key_groups: int,
    initial_state: DataFrame | None = None,
) -> tuple[DataFrame, list[StatefulOperator]]:
    """Add history facts to deduplicated rows using state stored per key group. Return the rows and the operators."""
    # Process merchants first: their two fact columns are cheaper to carry through the remaining shuffles.
    grouped_steps = [build_key_group_step(step, key_groups) for step in reversed(steps)]
    for step in grouped_steps:
        rows = step.carry(rows, order, n_slices, initial_state)
    return rows, _build_operator_per_step(*grouped_steps)


def _dedup_and_apply_grouped_histories(
    events: DataFrame, n_slices: int, steps: Sequence[HistoryStep], key_groups: int
) -> tuple[DataFrame, list[StatefulOperator]]:
    """Like `_apply_grouped_histories`, but deduplicate the payments first.

    Deduplication reuses the partitioning of the first step applied, which avoids a shuffle.
    """
    first_step = build_key_group_step(steps[-1], key_groups)
    upstream_ops = _build_operator_per_step(KeyOrderedDeduplicator(), first_step)
    rows = _apply_dedup_chain(
        first_step.with_group(events),
        first_step.line(ARRIVAL_ORDER),
        n_slices,
        upstream_ops,
    ).drop(GROUP)
    facts_df, downstream_ops = _apply_grouped_histories(
        rows, ARRIVAL_ORDER, n_slices, steps[:-1], key_groups
    )
    return facts_df, upstream_ops + downstream_ops


def _with_histories(
    released_df: DataFrame,
    order: Sequence[str],
    n_slices: int,
    limits: HistoryLimits,
    key_groups: int | None,
) -> tuple[DataFrame, list[StatefulOperator]]:
    """Add the facts for all features to rows released by the reorder buffer. Return the rows and history operators."""
    rows = released_df.drop(*Deduplicator.facts.names)
    steps = build_history_steps(FEATURES, limits)
    if key_groups:
        return _apply_grouped_histories(rows, order, n_slices, steps, key_groups)
    history_ops = _build_shared_operator(*steps)
    return (
        apply_stateful_operators(
            rows.repartitionByRange(n_slices, *order), order, n_slices, history_ops
        ),
        history_ops,
    )


def new_events(payments: DataFrame, n_slices: int) -> DataFrame:
    """Deduplicate a stream of valid payments."""
    return _apply_dedup_chain(
        payments, ARRIVAL_ORDER, n_slices, _build_operator_per_step(Deduplicator())
    ).select(payments.columns)


def live_features(
    payments: DataFrame,
    n_slices: int,
    features: Mapping[str, Feature] = FEATURES,
    limits: HistoryLimits = DEFAULT_LIMITS,
    idle_limit_sec: float | None = None,
    tracked_apart: bool = False,
    key_groups: int | None = None,
) -> StatefulStream:
    """Deduplicate a stream of valid payments and compute `features` for each from the payments that arrived earlier.

    With `idle_limit_sec`, a user or merchant is evicted from state once its latest event time is more than that far
    behind the latest event time of any payment. In that case, or with `tracked_apart`, merchants get their own operator
    after the user operator, so Spark reports a separate key count for each. With `key_groups` (see `MicroBatchConfig`),
    users and merchants always have separate operators.
    """
    events = _remembered(payments)
    has_ttl = idle_limit_sec is not None
    dedup_ops = _build_operator_per_step(Deduplicator())
    steps = build_history_steps(features, limits, idle_limit_sec)
    if has_ttl:
        # The column is dropped before any operator sees it, so the watermark drives timers without dropping late rows.
        events = (
            events.withColumn("_time", watermark_time())
            .withWatermark("_time", "0 seconds")
            .drop("_time")
        )
    elif key_groups and steps:
        facts_df, operators = _dedup_and_apply_grouped_histories(
            events, n_slices, steps, key_groups
        )
        return _build_feature_stream(facts_df, payments.columns, features, operators)
    if key_groups:
        deduped_df = _apply_dedup_chain(events, ARRIVAL_ORDER, n_slices, dedup_ops)
        facts_df, history_ops = _apply_grouped_histories(
            deduped_df, ARRIVAL_ORDER, n_slices, steps, key_groups
        )
        return _build_feature_stream(
            facts_df, payments.columns, features, dedup_ops + history_ops
        )
    operators = dedup_ops + (
        _build_operator_per_step if has_ttl or tracked_apart else _build_shared_operator
    )(*steps)
    facts_df = _apply_dedup_chain(
        events, ARRIVAL_ORDER, n_slices, operators, has_timers=has_ttl
    )
    return _build_feature_stream(facts_df, payments.columns, features, operators)


def live_features_in_event_time(
    payments: DataFrame,
    n_slices: int,
    max_lateness_sec: float,
    limits: HistoryLimits = DEFAULT_LIMITS,
    key_groups: int | None = None,
) -> StatefulStream:
    """Compute `live_features` in event-time order for payments within the allowed lateness.

    Each payment is buffered until no payment with an earlier event time can still be accepted.
    """
    buffer_ops = _build_operator_per_step(
        Deduplicator(max_lateness_sec=max_lateness_sec), ReorderBuffer("ts")
    )
    released_df = _apply_dedup_chain(
        _remembered(payments), ARRIVAL_ORDER, n_slices, buffer_ops
    )
    facts_df, history_ops = _with_histories(
        released_df, TIME_ORDER, n_slices, limits, key_groups
    )
    return _build_feature_stream(
        facts_df, payments.columns, FEATURES, buffer_ops + history_ops
    )


def live_lookups(
    interleaved_df: DataFrame,
    n_slices: int,
    limits: HistoryLimits = DEFAULT_LIMITS,
    key_groups: int | None = None,
) -> StatefulStream:
    """Compute features for each request in an interleaved stream from the transactions with a smaller `event_id`."""
    buffer_ops = _build_operator_per_step(
        Deduplicator(source="is_transaction"), ReorderBuffer("event_id")
    )
    payments = interleaved_df.withColumn(REMEMBERED, F.col("is_transaction") == 1)
    released_df = _apply_dedup_chain(payments, INTERLEAVED_ORDER, n_slices, buffer_ops)
    facts_df, history_ops = _with_histories(
        released_df, INTERLEAVED_ORDER, n_slices, limits, key_groups
    )
    return _build_feature_stream(
        facts_df.filter(~F.col(REMEMBERED)),
        interleaved_df.columns,
        FEATURES,
        buffer_ops + history_ops,
    )


def live_features_from_state(
    partitioned_df: DataFrame,
    order: str,
    n_slices: int,
    state: DataFrame,
    limits: HistoryLimits,
    key_groups: int | None = None,
) -> StatefulStream:
    """Compute features for deduplicated events already range-partitioned by `order`, starting from saved `state`.

    Users and merchants have separate operators, so the batch reports can be reconciled with the saved tables.
    """
    rows = _remembered(partitioned_df)
    steps = build_history_steps(FEATURES, limits)
    initial_state = build_initial_state(state)
    if key_groups:
        facts_df, history_ops = _apply_grouped_histories(
            rows, [order], n_slices, steps, key_groups, initial_state
        )
    else:
        history_ops = _build_operator_per_step(*steps)
        facts_df = apply_stateful_operators(
            rows, [order], n_slices, history_ops, initial=initial_state
        )
    return _build_feature_stream(
        facts_df, partitioned_df.columns, FEATURES, history_ops
    )
