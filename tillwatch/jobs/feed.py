"""Incrementally ingest the message feed into the event table, the state tables and the offline table.

Batch 0 of the event table holds the historical data, and each merge that finds new events appends the next
batch. The state and offline tables track which batches they have processed, so each job is idempotent and
can be rerun at any point without double-counting events.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.definitions import DEFAULT_LIMITS, HistoryLimits
from tillwatch.features.state import ARRIVAL_ORDER, aggregate_state
from tillwatch.features.store import StateTables
from tillwatch.features.vector import LABELLED_COLUMNS, featurize, offline_rows
from tillwatch.jobs.offline_table import read_offline_table
from tillwatch.operators.joins import filter_new_events
from tillwatch.operators.slicing import plan_slices
from tillwatch.runtime import cached, materialize, run_concurrently
from tillwatch.sources import feed as messages
from tillwatch.sources import files
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.payments import filter_valid_payments, read_transactions
from tillwatch.sources.tables import write_table

_BATCH_ORDER = ("batch", *ARRIVAL_ORDER)


def open_event_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the event table, raising `FileNotFoundError` if it has not been initialized."""
    event_table = BatchTable(spark, path, messages.FEED_EVENT_SCHEMA)
    if not event_table.batches():
        raise FileNotFoundError(f"no event table in {path}")
    return event_table


def start_event_table(spark: SparkSession, transactions: str, events: str) -> None:
    """Initialize the event table at `events` with the valid, deduplicated transactions as batch 0.

    Rows are sorted by `event_id` within partitions, so lookups of recent IDs can skip nearly all of the data.
    """
    history_df = filter_valid_payments(read_transactions(spark, transactions))
    sorted_df = (
        plan_slices(history_df, [], ARRIVAL_ORDER)
        .gather(history_df)
        .distinct()
        .sortWithinPartitions(*ARRIVAL_ORDER)
    )
    BatchTable(spark, events, messages.FEED_EVENT_SCHEMA).write(sorted_df, batch=0)


def merge_feed(spark: SparkSession, feed: str, events: str, output: str) -> DataFrame:
    """Insert new feed events into the event table and return them. Existing events are never updated.

    Writes `bad_messages`, with the payload and rejection reason of every invalid message.
    """
    event_table = open_event_table(spark, events)
    batch_id = event_table.batches()[-1] + 1
    with cached(messages.parse_messages(messages.read_feed(spark, feed))) as parsed_df:
        new_events_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                filter_new_events(
                    messages.deduplicate_feed_events(parsed_df), event_table.read()
                )
            ),
            lambda: write_table(
                messages.get_invalid_messages(parsed_df), f"{output}/bad_messages"
            ),
        )
    if new_events_df.isEmpty():
        return event_table.read([])
    event_table.write(new_events_df, batch_id)
    return event_table.read([batch_id])


def refresh_state(
    spark: SparkSession, events: str, state: str, limits: HistoryLimits = DEFAULT_LIMITS
) -> list[int]:
    """Upsert user and merchant state from the pending event batches and return their batch IDs.

    Fails if the state was saved with different history limits.
    """
    event_table = open_event_table(spark, events)
    return _apply_pending_batches(
        event_table.batches()[-1], event_table, StateTables.saved(spark, state, limits)
    )


def _apply_pending_batches(
    last_batch_id: int, event_table: BatchTable, state: StateTables
) -> list[int]:
    pending_batches = list(range(state.batches()[-1] + 1, last_batch_id + 1))
    for batch_id in pending_batches:
        state.advance(event_table.read([batch_id]), batch_id)
    return pending_batches


def extend_offline_table(
    spark: SparkSession,
    events: str,
    state: str,
    table: str,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> list[int]:
    """Append features for the pending event batches to the offline table and return their batch IDs.

    Features are computed from only the saved state, which is also updated, and the new events. State is recomputed
    from the event table only if `refresh_state` has advanced it more than one batch past the offline table.
    """
    event_table = open_event_table(spark, events)
    state_tables = StateTables.saved(spark, state, limits)
    marker_paths = {
        batch_id: f"{table}/_appended/{batch_id}.json"
        for batch_id in event_table.batches()
        if batch_id > 0
    }
    pending_batches = [
        batch_id
        for batch_id, marker_path in marker_paths.items()
        if not files.exists(spark, marker_path)
    ]
    for batch_id in pending_batches:
        batch_df = event_table.read([batch_id])
        _apply_pending_batches(batch_id, event_table, state_tables)
        if batch_id - 1 in state_tables.batches():
            prior_state = state_tables.read_for(
                batch_df, batch_df.count(), before=batch_id
            )
        else:
            prior_state = materialize(
                aggregate_state(
                    event_table.read_numbered(range(batch_id)),
                    order=_BATCH_ORDER,
                    limits=limits,
                )
            )
        features_df = materialize(
            offline_rows(
                featurize(
                    batch_df, keep=LABELLED_COLUMNS, state=prior_state, limits=limits
                )
            )
        )
        # A run that failed before writing its commit marker may already have appended some of these rows.
        write_table(
            filter_new_events(features_df, read_offline_table(spark, table)),
            table,
            mode="append",
        )
        files.write_metadata(spark, marker_paths[batch_id], {"batch": batch_id})
    return pending_batches
