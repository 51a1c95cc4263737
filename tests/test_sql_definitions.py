"""Tests that every named query with a SQL definition matches the DuckDB result."""

import importlib

import pytest

from tests.support import assert_matches_sql
from tillwatch.plans.catalog import QUERIES


def get_sql_statement(query: str) -> str | None:
    module_name, function_name = query.split(".")
    return getattr(
        importlib.import_module(f"tillwatch.plans.{module_name}_sql"),
        function_name.upper(),
        None,
    )


@pytest.mark.parametrize("query", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_its_sql(spark, sample_data, query):
    data_dir = sample_data / "sf0.001"
    assert_matches_sql(
        QUERIES[query](spark, str(data_dir)), get_sql_statement(query), data_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        "features.late_arrivals",
        "features.uncapped_velocity",
        "features.leakage_audit",
        "operations.chunk_progress",
        "operations.lateness_profile",
        "operations.latency_percentiles",
        "evaluation.model_metrics",
        "evaluation.calibration",
        "evaluation.precision_at_k",
        "training.split_counts",
    ],
)
def test_query_matches_its_sql_when_keys_are_split(
    spark, sample_data, tiny_slices, query
):
    data_dir = sample_data / "sf0.001"
    assert_matches_sql(
        QUERIES[query](spark, str(data_dir)), get_sql_statement(query), data_dir
    )
