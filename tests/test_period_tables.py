"""Tests that upserting new periods does not rewrite the files of older periods."""

from dataclasses import replace

from tests.support import START_TS, write_stream_file, make_payment
from tillwatch.schema import LONG, layout
from tillwatch.sources.buckets import BucketedTable
from tillwatch.streaming.runner import MicroBatchConfig
from tillwatch.streaming.totals import stream_merchant_hours


def test_multi_hour_batch_rewrites_only_adjacent_hours(spark, tmp_path):
    for first_hour in (0, 60):
        write_stream_file(
            tmp_path / "source",
            [
                make_payment(i, START_TS + 3600 * i)
                for i in range(first_hour, first_hour + 60)
            ],
        )
    paths = [str(tmp_path / name) for name in ("source", "output", "checkpoint")]
    hourly_df = stream_merchant_hours(
        spark, *paths, MicroBatchConfig(files_per_batch=1, partitions=2)
    )
    assert sorted(row.hour_start for row in hourly_df.collect()) == [
        (START_TS // 3600 + i) * 3600 for i in range(120)
    ]
    assert spark.read.parquet(f"{tmp_path}/output/merchant_hours").count() < 120 + 6


def test_range_buckets_handle_null_and_negative_keys_and_wrap_around(spark, tmp_path):
    table = BucketedTable(
        spark,
        str(tmp_path),
        layout(period=LONG, total=LONG),
        ["period"],
        n_buckets=3,
        span=10,
    )
    table.upsert(
        spark.createDataFrame(
            [(None, 1), (-15, 1), (5, 1), (-(2**63), 1)], table.schema
        ),
        0,
    )
    table.upsert(spark.createDataFrame([(None, 2), (-15, 2), (35, 2)], table.schema), 1)
    assert set(map(tuple, table.read().collect())) == {
        (None, 2),
        (-15, 2),
        (5, 1),
        (35, 2),
        (-(2**63), 1),
    }


def test_existing_table_retains_hash_bucketing(spark, tmp_path):
    hash_table = BucketedTable(
        spark, str(tmp_path), layout(period=LONG, total=LONG), ["period"], n_buckets=4
    )
    hash_table.upsert(spark.range(20).selectExpr("id AS period", "1L AS total"), 0)
    range_table = replace(hash_table, n_buckets=64, span=10)
    range_table.upsert(spark.range(10).selectExpr("id AS period", "2L AS total"), 1)
    assert sorted(map(tuple, range_table.read().collect())) == [
        (i, 1 + (i < 10)) for i in range(20)
    ]
