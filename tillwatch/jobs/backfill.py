"""Build the event-time training table, partitioned by day, and backfill it with late-arriving events."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.features.definitions import ENTITIES, FEATURES, USER, Feature
from tillwatch.features.state import TIME_ORDER
from tillwatch.features.vector import LABELLED_COLUMNS, featurize
from tillwatch.functions.clock import HOUR, event_day
from tillwatch.functions.validity import stored_label
from tillwatch.operators.joins import filter_new_events, exclude_events, semi_join
from tillwatch.operators.lookback import build_timeline
from tillwatch.runtime import materialize
from tillwatch.schema import DATE, OFFLINE_SCHEMA, STRING, TXN_SCHEMA, layout
from tillwatch.sources import files
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.payments import filter_valid_payments, read_transactions
from tillwatch.sources.tables import write_and_read, write_table

DATED_SCHEMA = layout(OFFLINE_SCHEMA, event_day=DATE, action=STRING)


def read_dated_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the table. `action` records how each row was affected by the last job to write its partition."""
    return spark.read.schema(DATED_SCHEMA).parquet(table).to(DATED_SCHEMA)


def _to_dated_rows(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {"is_fraud": stored_label(), "event_day": event_day()}
    ).to(DATED_SCHEMA)


def _write_days(rows: DataFrame, table: str, overwrite_mode: str = "static") -> None:
    write_table(
        rows,
        table,
        partition_by=["event_day"],
        options={"partitionOverwriteMode": overwrite_mode},
    )


def start_dated_table(spark: SparkSession, transactions: str, table: str) -> None:
    """Write the features of all transactions in event-time order to `table`, partitioned by `event_day`."""
    features = featurize(
        filter_valid_payments(read_transactions(spark, transactions)),
        keep=LABELLED_COLUMNS,
        order=TIME_ORDER,
    )
    _write_days(
        _to_dated_rows(features.withColumn("action", F.lit("kept"))).hint(
            "rebalance", "event_day"
        ),
        table,
    )


def backfill(
    spark: SparkSession, stored_events: str, new_events: str, table: str
) -> DataFrame:
    """Upsert new events into the table built from `stored_events`, and return inserted and restated counts per day.

    An existing row is restated if an earlier new event has the same user, or the same merchant within one hour. Only
    events of the affected users and merchants are featurized, and only changed partitions are rewritten. Backfilled
    events and the latest counts are saved under `_backfill`, so later backfills see those events even if they are not
    yet in `stored_events`. If a run is interrupted at any point, the next run recovers from it.
    """
    if not files.exists(spark, table):
        raise FileNotFoundError(f"no table in {table}")
    backfill_log = BatchTable(spark, f"{table}/_backfill/events", TXN_SCHEMA)
    _publish_staged(backfill_log, table)

    existing = read_dated_table(spark, table)
    incoming = filter_valid_payments(read_transactions(spark, new_events))
    # Treat previously backfilled events as new again, so that a rerun produces the same actions.
    inserts = materialize(
        filter_new_events(incoming, existing).union(
            backfill_log.read().join(incoming, "event_id", "left_semi")
        )
    )
    changes = materialize(
        _compute_changes(
            filter_valid_payments(read_transactions(spark, stored_events)).union(
                backfill_log.read()
            ),
            inserts,
        )
    )

    counts = [
        F.count_if(F.col("action") == action).alias(f"n_{action}")
        for action in ("inserted", "restated")
    ]
    report = write_and_read(
        changes.groupBy("event_day").agg(*counts), f"{table}/_backfill/days"
    )
    staging_dir = f"_backfill/staged-{uuid.uuid4().hex[:12]}"
    _write_days(
        _upsert_changed_days(existing, changes, report), f"{table}/{staging_dir}/days"
    )
    write_table(
        filter_new_events(inserts, backfill_log.read()), f"{table}/{staging_dir}/events"
    )
    files.write_metadata(
        spark,
        _staging_manifest_path(table),
        {"folder": staging_dir, "batch": len(backfill_log.batches())},
    )
    _publish_staged(backfill_log, table)
    files.delete_dir(spark, f"{table}/{staging_dir}")
    return report


def _compute_changes(known_events: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return the inserted and restated rows. Features are null for a user or merchant whose history is unchanged."""
    n_inserts, min_insert_ts = inserts.agg(F.count("*"), F.min("ts")).first()
    existing_events = exclude_events(known_events, inserts)

    def compute_entity_changes(entity: str) -> DataFrame:
        affected_events = semi_join(
            existing_events, inserts.select(f"{entity}_id"), n_inserts
        )
        events = affected_events.unionByName(
            inserts.withColumn("new_ts", F.col("ts")), allowMissingColumns=True
        )
        entity_features = {
            name: feature
            for name, feature in FEATURES.items()
            if (feature.entity or USER) == entity
        }
        entity_features["new_before"] = Feature(
            lambda: F.col("_new_before"), entity, maxima={"_new_before": "new_ts"}
        )
        timeline = build_timeline(
            events, answered=(F.col("ts") >= min_insert_ts).eqNullSafe(True)
        )
        rows = featurize(
            timeline,
            entity_features,
            keep=[*LABELLED_COLUMNS, "new_ts"],
            order=TIME_ORDER,
        )
        is_restated = (
            F.isnotnull("new_before")
            if entity == USER
            else F.col("ts") - F.col("new_before") <= HOUR
        )
        action = F.when(F.isnotnull("new_ts"), "inserted").when(is_restated, "restated")
        return _to_dated_rows(
            rows.withColumn("action", action).filter(F.isnotnull("action"))
        )

    agg_exprs = [
        F.max(name).alias(name) for name in DATED_SCHEMA.names if name != "event_id"
    ]
    return (
        DataFrame.union(*map(compute_entity_changes, ENTITIES))
        .groupBy("event_id")
        .agg(*agg_exprs)
    )


def _upsert_changed_days(
    rows: DataFrame, changes: DataFrame, report: DataFrame
) -> DataFrame:
    """Return all rows of the changed days after the upsert. The days, one per partition, are collected for pruning.

    A single range shuffle on day and id both co-locates each change with its existing row and clusters days for writing.
    """
    day = F.unix_date("event_day")
    changed_days = [unix_day for (unix_day,) in report.select(day).collect()]
    affected_rows = rows.filter(
        day.isin(changed_days) | (day.isNull() & F.lit(None in changed_days))
    )
    merge_key = ("event_day", "event_id")
    change_structs = changes.select(*merge_key, F.struct("*").alias("change"))
    combined = affected_rows.withColumn("action", F.lit("kept")).unionByName(
        change_structs, allowMissingColumns=True
    )
    change_first_window = Window.partitionBy(*merge_key).orderBy(
        F.asc_nulls_first("action")
    )
    paired = combined.repartitionByRange(*merge_key).withColumns(
        {
            "change": F.coalesce("change", F.lag("change").over(change_first_window)),
            "is_last": F.isnull(F.lead("event_id").over(change_first_window)),
        }
    )
    output_rows = paired.filter(
        "action IS NOT NULL OR (is_last AND change.action = 'inserted')"
    )
    merged_columns = {
        name: F.coalesce(f"change.{name}", name)
        for name in DATED_SCHEMA.names
        if name not in merge_key
    }
    return output_rows.withColumns(merged_columns).select(*DATED_SCHEMA.names)


def _staging_manifest_path(table: str) -> str:
    return f"{table}/_backfill/staged.json"


def _publish_staged(backfill_log: BatchTable, table: str) -> None:
    """Publish any staged backfill idempotently. Partition overwrites are not atomic, so data is fully staged first."""
    spark = backfill_log.spark
    if manifest := files.try_read_metadata(spark, _staging_manifest_path(table)):
        _write_days(
            read_dated_table(spark, f"{table}/{manifest['folder']}/days"),
            table,
            "dynamic",
        )
        backfill_log.write(
            read_transactions(spark, f"{table}/{manifest['folder']}/events"),
            manifest["batch"],
        )
        files.write_metadata(spark, _staging_manifest_path(table), {})
