"""Build the offline table incrementally in scheduled runs, from saved state bounded by an LRU cap."""

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    ENTITIES,
    FEATURES,
    MERCHANT,
    USER,
    HistoryLimits,
    make_frame_feature,
)
from tillwatch.features.retention import MAX_ENTITIES, process_capped_batch
from tillwatch.features.store import StateTables
from tillwatch.features.vector import LABELLED_COLUMNS
from tillwatch.functions.validity import is_fraud, stored_label
from tillwatch.operators.frames import WindowFrame
from tillwatch.runtime import run_concurrently
from tillwatch.schema import INT, OFFLINE_SCHEMA, STRING, TXN_SCHEMA, layout
from tillwatch.sources import files
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.payments import (
    filter_valid_payments,
    read_transactions,
    rejected,
)

logger = logging.getLogger(__name__)

_HISTORY_LENGTH_FEATURES = {
    f"{entity}_history_len": make_frame_feature(
        entity, f"_{entity}_len", WindowFrame("count", min_age=-math.inf)
    )
    for entity in ENTITIES
}

CAPPED_SCHEMA = layout(OFFLINE_SCHEMA, **dict.fromkeys(_HISTORY_LENGTH_FEATURES, INT))


@dataclass(frozen=True)
class RunReport:
    """Summary of one run: appended row counts, the high-water mark and the resulting state size."""

    run: int
    max_entities: int
    last_event_id: int | None = None
    n_events: int = 0
    n_fraud: int = 0
    n_tracked_users: int = 0
    n_tracked_merchants: int = 0


def read_capped_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows of all runs: the offline table columns plus user and merchant history lengths as of each event."""
    return BatchTable(spark, table, CAPPED_SCHEMA).read()


def extend_capped_table(
    spark: SparkSession,
    transactions: str,
    table: str,
    state: str,
    max_entities: int = MAX_ENTITIES,
    through_event_id: int | None = None,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> RunReport:
    """Append the transactions that arrived since the last run, evicting the least recently seen users and merchants.

    At most `max_entities` of each type are retained, and an evicted entity restarts with empty state if it reappears.
    The result is independent of run boundaries. Rejected rows are quarantined in `_rejected/rows` under the table
    directory. Saving the state commits a run, so an interrupted run is simply redone, and a run with no new
    transactions is a no-op. The new state overwrites the second most recent snapshot.
    """
    state_tables = StateTables(spark, state, limits=limits)
    last_report = _read_last_report(state_tables, max_entities)
    events, run_id = read_transactions(spark, transactions), last_report.run + 1
    if last_report.last_event_id is not None:
        events = events.filter(F.col("event_id") > last_report.last_event_id)
    if through_event_id is not None:
        events = events.filter(F.col("event_id") <= through_event_id)
    if (last_event_id := events.agg(F.max("event_id")).first()[0]) is None:
        return last_report

    output_table = BatchTable(spark, table, CAPPED_SCHEMA)
    quarantine = BatchTable(
        spark,
        f"{table}/_rejected/rows",
        layout(TXN_SCHEMA, status=STRING, bad_column=STRING),
    )
    previous_state = state_tables.read(before=run_id)
    features, new_state = process_capped_batch(
        filter_valid_payments(events),
        previous_state,
        max_entities,
        FEATURES | _HISTORY_LENGTH_FEATURES,
        LABELLED_COLUMNS,
        limits,
    )
    entity_counts, *_ = run_concurrently(
        spark,
        lambda: dict.fromkeys(ENTITIES, 0)
        | dict(new_state.groupBy("entity").count().collect()),
        lambda: output_table.write(
            features.withColumn("is_fraud", stored_label()), run_id
        ),
        lambda: quarantine.write(rejected(events), run_id),
    )
    row_counts = (
        output_table.read([run_id]).agg(F.count("*"), F.count_if(is_fraud())).first()
    )
    report = RunReport(
        run_id,
        max_entities,
        last_event_id,
        *row_counts,
        entity_counts[USER],
        entity_counts[MERCHANT],
    )
    files.write_metadata(spark, _report_path(state, run_id), asdict(report))
    state_tables.save(new_state, run_id, sum(entity_counts.values()))
    logger.info("extended %s: %s", table, report)
    return report


def _report_path(state: str, run_id: int) -> str:
    return f"{state}/_runs/{run_id}.json"


def _read_last_report(state_tables: StateTables, max_entities: int) -> RunReport:
    if not (run_ids := state_tables.batches()):
        return RunReport(-1, max_entities)
    StateTables.saved(state_tables.spark, state_tables.path, state_tables.limits)
    report = RunReport(
        **files.read_metadata(
            state_tables.spark, _report_path(state_tables.path, run_ids[-1])
        )
    )
    if report.max_entities != max_entities:
        raise ValueError(
            f"{state_tables.path} is capped at {report.max_entities} and cannot be continued at {max_entities}"
        )
    return report
