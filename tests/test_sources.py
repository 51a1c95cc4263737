"""Tests for schema checks, row validation, feed parsing and batch-versioned tables."""

import json
import math

import pytest

from tests.support import (
    START_TS,
    assert_same_rows,
    create_df,
    make_payment,
    collect_records,
    write_rows,
)
from tillwatch.jobs.validation import validate_transactions
from tillwatch.schema import FEED_SCHEMA, LONG, REQUEST_SCHEMA, STRING, layout
from tillwatch.sources import buckets, feed
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.buckets import BucketedTable
from tillwatch.sources.payments import filter_valid_payments, read_transactions
from tillwatch.sources.tables import SchemaMismatchError


def test_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="no column is_fraud"):
        read_transactions(
            spark,
            write_rows(
                tmp_path / "t.parquet", [make_payment(1, START_TS)], REQUEST_SCHEMA
            ),
        )


def test_wrong_column_type_is_rejected(spark, tmp_path):
    path = write_rows(
        tmp_path / "t.parquet",
        [make_payment(1, START_TS)],
        layout(REQUEST_SCHEMA, is_fraud=LONG),
    )
    with pytest.raises(SchemaMismatchError, match="is bigint, not int"):
        read_transactions(spark, path)


def test_validation_reports_first_failed_check(spark, tmp_path):
    cases = [
        ({}, "ok", None),
        ({"is_fraud": None, "ts": -1.0, "lat": 400.0, "amount": -0.99}, "ok", None),
        ({"ts": math.nan, "device_id": None, "lon": None}, "missing", "lon"),
        ({"amount": -math.inf, "lat": math.nan}, "not_finite", "amount"),
        ({"amount": -5.0, "lon": math.inf}, "not_finite", "lon"),
        ({"amount": -1.0}, "bad_amount", "amount"),
    ]
    rows = [
        make_payment(i, START_TS) | overrides for i, (overrides, *_) in enumerate(cases)
    ]
    source = write_rows(tmp_path / "t.parquet", rows * 2)

    expected = [
        {"event_id": i, "status": status, "bad_column": column, "n_copies": 2}
        for i, (_, status, column) in enumerate(cases)
    ]
    assert_same_rows(validate_transactions(spark, source, str(tmp_path)), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/events"), rows[:2])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected[2:])
    assert_same_rows(
        filter_valid_payments(read_transactions(spark, source)), rows[:2] * 2
    )


VALID_PAYLOAD = json.dumps(make_payment(7, START_TS + 0.125, amount=19.99))


def make_payload_with_fields(fields: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields}}}"


# Synthetic test payloads, most of them intentionally invalid.
PAYLOADS = {
    None: [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\r\n",
        make_payload_with_fields(
            '"memo": "}]\\" 桐", "terminal": {"amount": -5, "x": 1, "x": 2}'
        ),
        make_payload_with_fields(
            '"amount": 5, "lat": -1E+1, "device_id": -9223372036854775808'
        ),
        make_payload_with_fields('"is_fraud": "yes", "AMOUNT": null'),
        '{"amount": "first", ' + VALID_PAYLOAD[1:],
    ],
    "malformed": [
        *(
            None,
            "",
            "null",
            "17",
            '"text"',
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + "]",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            VALID_PAYLOAD + ',{"_seal":0}]',
        ),
        *(
            make_payload_with_fields(""),
            make_payload_with_fields('"lat": NaN'),
            make_payload_with_fields('"lat": 01'),
            make_payload_with_fields('"memo": "a\nb"'),
        ),
    ],
    "bad_field": [
        *(
            "{}",
            VALID_PAYLOAD.upper(),
            make_payload_with_fields('"amount": "5"'),
            make_payload_with_fields('"amount": null'),
            make_payload_with_fields('"lat": true'),
        ),
        *(
            make_payload_with_fields('"user_id": 1.0'),
            make_payload_with_fields('"user_id": 1e2'),
            make_payload_with_fields('"user_id": "1"'),
        ),
        *(
            make_payload_with_fields('"event_id": 9223372036854775808'),
            make_payload_with_fields('"ts": 1e999'),
            make_payload_with_fields('"lon": [1]'),
        ),
        make_payload_with_fields('"lat": "NaN", "amount": -3'),
    ],
    "bad_amount": [make_payload_with_fields('"amount": -1')],
}


def messages(spark, payloads):
    rows = [
        {"message_id": i, "shard": 0, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, FEED_SCHEMA)


@pytest.mark.parametrize("reason", PAYLOADS)
def test_only_standard_json_with_typed_fields_is_valid(spark, reason):
    payloads = PAYLOADS[reason]
    parsed_rows = collect_records(feed.parse_messages(messages(spark, payloads)))
    assert {
        payloads[row["message_id"]]: row["reason"] for row in parsed_rows
    } == dict.fromkeys(payloads, reason)


def test_deduplication_keeps_first_valid_message_per_event(spark):
    payloads = [
        make_payload_with_fields('"amount": -2'),
        make_payload_with_fields('"is_fraud": 1.0'),
        make_payload_with_fields('"amount": 1, "memo": "é"'),
    ]
    parsed_df = feed.parse_messages(messages(spark, payloads))

    assert collect_records(feed.deduplicate_feed_events(parsed_df)) == [
        json.loads(VALID_PAYLOAD) | {"is_fraud": None, "message_id": 1}
    ]
    expected_rejected = [
        {"message_id": 0, "reason": "bad_amount", "payload_bytes": len(payloads[0])},
        {"message_id": 2, "reason": "repeat", "payload_bytes": len(payloads[2]) + 1},
    ]
    assert_same_rows(feed.get_rejected_messages(parsed_df), expected_rejected)


KEY_VALUE_SCHEMA = layout(key=STRING, value=LONG)


def pairs(spark, values: dict):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def test_uncommitted_batch_is_ignored_and_rewritten_batch_is_replaced(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    table.write(pairs(spark, {"a": 1}), 0)
    table.write(pairs(spark, {"a": 2}), 0)
    write_rows(
        tmp_path / "batch=1" / "part.parquet",
        [{"key": "b", "value": 3}],
        KEY_VALUE_SCHEMA,
    )
    assert table.batches() == [0]
    assert dict(table.read().collect()) == {"a": 2}


def test_upsert_rewrites_only_affected_buckets_and_retains_previous_version(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_values = {"a": 0, "b": 0, "c": 0, None: 0}
    table.upsert(pairs(spark, initial_values), 0)
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.upsert(pairs(spark, {"a": 1, None: 1}), 1)

    assert dict(table.read().collect()) == initial_values | {"a": 1, None: 1}
    assert dict(table.read(before=1).collect()) == initial_values
    assert len(files_before & set(table.read().inputFiles())) == 2
    table.upsert(pairs(spark, {}), 2)
    assert table.batches() == [1, 2] and table.read().count() == 4
    with pytest.raises(FileNotFoundError):
        table.read(before=1)


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    write_table = buckets.write_table
    table.replace(pairs(spark, {"a": 0, "b": 0}), 0, n_rows=2)
    table.upsert(pairs(spark, {"a": 1}), 1)

    def write_then_fail(*args, **kwargs):
        write_table(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(buckets, "write_table", write_then_fail)
        table.upsert(pairs(spark, {"b": 2}), 2)
    assert table.batches() == [1] and dict(table.read().collect()) == {"a": 1, "b": 0}


def test_upserts_across_runs_store_at_most_two_versions_per_row(spark, tmp_path):
    for batch_id in range(12):
        table = BucketedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], n_buckets=2
        )
        table.upsert(pairs(spark, {str(batch_id % 3): batch_id}), batch_id)
    assert dict(table.read().collect()) == {
        str(batch_id % 3): batch_id for batch_id in range(12)
    }
    assert spark.read.parquet(str(tmp_path)).count() == 2 * 3


def test_bucket_count_increases_as_upserts_grow_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 50)
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], n_buckets=2)
    expected = {}
    file_counts = []
    for batch_id, n_keys in enumerate([120, 600, 1, 1]):
        previous = expected
        updates = dict.fromkeys(map(str, range(n_keys)), batch_id)
        expected = previous | updates
        for _ in range(2):
            table.upsert(pairs(spark, updates), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert sorted(table.read(before=batch_id).collect()) == sorted(previous.items())
        file_counts.append(len(table.read().inputFiles()))

    assert file_counts[:2] == [2, 2] and 10 <= file_counts[2] == file_counts[3] <= 14
    bucket_values = dict(table.read_near(pairs(spark, {"599": 0})).collect())
    assert bucket_values["599"] == 1 and len(bucket_values) <= 100


def test_skewed_leading_key_does_not_add_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 5)
    table = BucketedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, KEY_VALUE_SCHEMA.names, n_buckets=8
    )
    table.upsert(
        spark.createDataFrame([("a", i) for i in range(100)], KEY_VALUE_SCHEMA), 0
    )
    files_before = set(table.read().inputFiles())
    table.upsert(pairs(spark, {"c": 0}), 1)
    assert files_before < set(table.read().inputFiles()) and table.read().count() == 101
