"""Shared fixtures, including the local Spark session and the sample data directory."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tillwatch.operators.slicing import MIN_SLICE_ROWS_SETTING
from tillwatch.session import build_session
from tillwatch.sources.buckets import BucketedTable
from tillwatch.streaming import live

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone or on Arrow batch boundaries.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice threshold so keys with a few dozen rows are split like production keys with millions."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "16")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def through_a_stop(monkeypatch):
    """Run a stream, fail it after its second micro-batch writes output and state but before commit, then restart it."""
    upsert = BucketedTable.upsert
    appending = live.appending

    def upsert_then_fail(table, rows, batch):
        upsert(table, rows, batch)
        if batch == 1:
            raise InterruptedError

    def append_then_fail(rows, path):
        def yield_then_fail(batches):
            yield from batches
            if os.path.exists(f"{path}/_spark_metadata/0"):
                raise InterruptedError

        return appending(rows.mapInArrow(yield_then_fail, rows.schema), path)

    def run_with_restart(start_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(BucketedTable, "upsert", upsert_then_fail)
            patch.setattr(live, "appending", append_then_fail)
            start_stream()
        return start_stream()

    return run_with_restart
