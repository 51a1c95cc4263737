"""Schemas of the tables that Tillwatch reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
BYTE = ByteType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SEED = 42

# The twenty features, in the order used for table columns and model inputs.
FEATURE_NAMES = (
    "amount",
    "amount_log",
    "hour_of_day",
    "user_txn_count_5m",
    "user_txn_count_1h",
    "user_txn_count_24h",
    "user_amount_sum_1h",
    "user_amount_sum_24h",
    "user_amount_mean_hist",
    "user_amount_std_hist",
    "amount_zscore",
    "amount_to_hist_max_ratio",
    "time_since_last_sec",
    "user_distinct_merchants_hist",
    "geo_dist_from_last_km",
    "geo_speed_kmh",
    "device_changed",
    "is_new_user",
    "merchant_txn_count_1h",
    "merchant_amount_mean_1h",
)


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


REQUEST_SCHEMA = layout(
    event_id=LONG,
    ts=DOUBLE,
    user_id=LONG,
    merchant_id=LONG,
    amount=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    device_id=LONG,
)
TXN_SCHEMA = layout(REQUEST_SCHEMA, is_fraud=INT)
FEED_SCHEMA = layout(message_id=LONG, shard=INT, received_at=TIMESTAMP, payload=STRING)
SCORE_LOG_SCHEMA = layout(
    event_id=LONG, model_name=STRING, ts=DOUBLE, is_fraud=INT, score=FLOAT
)
LATENCY_LOG_SCHEMA = layout(
    call_id=LONG, ts=DOUBLE, shard=INT, feat_ms=DOUBLE, score_ms=DOUBLE
)
INGEST_RUN_SCHEMA = layout(
    run_id=LONG,
    n_events=LONG,
    n_fraud=LONG,
    elapsed_sec=DOUBLE,
    n_tracked_users=LONG,
    rss_mb=DOUBLE,
    chunk_rows=INT,
)

FEATURE_SCHEMA = layout(
    event_id=LONG, ts=DOUBLE, **dict.fromkeys(FEATURE_NAMES, DOUBLE)
)
ROUNDED_SCHEMA = layout(event_id=LONG, ts=DOUBLE, **dict.fromkeys(FEATURE_NAMES, FLOAT))
OFFLINE_SCHEMA = layout(ROUNDED_SCHEMA, is_fraud=BYTE)

STATE_SCHEMA = layout(
    entity=STRING,
    entity_id=LONG,
    n_events=LONG,
    last_event_id=LONG,
    history=ArrayType(layout(ts=DOUBLE, amount=DOUBLE, merchant_id=LONG)),
    last_ts=DOUBLE,
    last_lat=DOUBLE,
    last_lon=DOUBLE,
    last_device=LONG,
    hist_max_amount=DOUBLE,
)
