"""Tests that streams storing history by key group deduplicate without an extra shuffle."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows, make_edge_case_payments, write_stream_file
from tillwatch.features.definitions import FEATURES, select_features
from tillwatch.functions.rules import RULE_FEATURES
from tillwatch.schema import TXN_SCHEMA
from tillwatch.streaming.features import stream_features
from tillwatch.streaming.live import live_features
from tillwatch.streaming.runner import MicroBatchConfig, read_stream

GROUPED_STREAM_CONFIG = MicroBatchConfig(
    files_per_batch=1, slices=6, partitions=2, key_groups=3
)


@pytest.mark.parametrize(
    ("features", "n_kinds"), [(FEATURES, 2), (select_features(*RULE_FEATURES), 1)]
)
def test_rows_are_range_partitioned_once_per_entity_type(
    spark, tmp_path, features, n_kinds
):
    feature_stream = live_features(
        read_stream(spark, str(tmp_path), TXN_SCHEMA, GROUPED_STREAM_CONFIG),
        6,
        features,
        key_groups=3,
    )
    assert (
        feature_stream.rows._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("ASC NULLS FIRST], 6")
        == n_kinds
    )


def test_removes_duplicates_that_fill_partitions_or_an_entire_batch(spark, tmp_path):
    rows = make_edge_case_payments(120)
    source_dir = tmp_path / "source"
    for batch in (rows[:60] + [rows[30]] * 200, rows[:60:2], rows[50:][::-1]):
        write_stream_file(source_dir, batch)
    actual = stream_features(
        spark,
        str(source_dir),
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
        GROUPED_STREAM_CONFIG,
    )
    assert_same_rows(actual, brute_force.compute_all_features(rows))
