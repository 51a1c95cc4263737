"""Read and write a run's results: a single JSON object whose sections may be missing or incomplete."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.evaluation.metrics import METRICS_SCHEMA
from tillwatch.monitoring.latency import PERCENTILE_COLUMNS
from tillwatch.schema import DOUBLE, LONG, layout
from tillwatch.sources import files
from tillwatch.sources.tables import (
    read_json_summary,
    create_summary_df,
    write_json_summary,
)

RESULTS_SCHEMA = layout(
    scale=layout(
        n_events=LONG,
        n_fraud=LONG,
        fraud_rate=DOUBLE,
        n_tracked_users=LONG,
        elapsed_sec=DOUBLE,
        events_per_sec=DOUBLE,
    ),
    train=layout(
        ts_split=DOUBLE,
        train_rows=LONG,
        test_rows=LONG,
        train_fraud=LONG,
        test_fraud=LONG,
        fit_sec=DOUBLE,
    ),
    metrics=METRICS_SCHEMA,
    latency=layout(
        n_calls=LONG,
        **dict.fromkeys(
            ["throughput_eps", "warm_sec", "serve_sec", *PERCENTILE_COLUMNS], DOUBLE
        ),
    ),
    config=layout(test_share=DOUBLE, alert_budget=DOUBLE, chunk_rows=LONG, seed=LONG),
)


def write_results(
    spark: SparkSession, artifacts_dir: str, **sections: Mapping[str, Any]
) -> None:
    """Write `results.json` with the given sections."""
    results_row = tuple(sections.get(name) for name in RESULTS_SCHEMA.names)
    write_json_summary(
        create_summary_df(spark, [results_row], RESULTS_SCHEMA),
        f"{artifacts_dir}/results.json",
    )


def update_results(
    spark: SparkSession, artifacts_dir: str, **sections: Mapping[str, Any]
) -> None:
    """Upsert the given sections into `results.json`, preserving any other sections."""
    file_exists = files.exists(spark, f"{artifacts_dir}/results.json")
    existing_row = read_results(spark, artifacts_dir).first() if file_exists else None
    write_results(
        spark,
        artifacts_dir,
        **(existing_row.asDict(recursive=True) if existing_row else {}) | sections,
    )


def read_results(spark: SparkSession, artifacts_dir: str) -> DataFrame:
    """Read `results.json` as a single row with one struct column per section."""
    return read_json_summary(spark, f"{artifacts_dir}/results.json", RESULTS_SCHEMA)
