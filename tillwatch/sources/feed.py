"""Strict JSON parsing and event deduplication for the raw message feed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from tillwatch.functions.validity import (
    AMOUNT_FLOOR,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    is_finite,
    is_labelled,
)
from tillwatch.schema import FEED_SCHEMA, INT, LONG, STRING, TXN_SCHEMA, layout
from tillwatch.sources.tables import read_table

FEED_EVENT_SCHEMA = layout(TXN_SCHEMA, message_id=LONG)
INVALID_MESSAGE_SCHEMA = layout(
    message_id=LONG, shard=INT, payload=STRING, reason=STRING
)

# Variants preserve each field's JSON type, and a duplicate key resolves to its last value regardless of type.
_ENVELOPE_SCHEMA = ArrayType(
    layout(**dict.fromkeys([*TXN_SCHEMA.names, "_seal"], VariantType()))
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages from a feed table."""
    return read_table(spark, path, FEED_SCHEMA)


def _parse_integer(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.to_json(value).try_cast("long")
    )


def _parse_number(value: Column) -> Column:
    """Cast a variant to double via its JSON text. Strings keep their quotes, so only numbers cast successfully."""
    return F.to_json(value).try_cast("double")


def parse_messages(messages_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into nine typed fields, `payload_bytes`, and a rejection `reason` (null if valid).

    `payload` is retained only for invalid messages. `keep` lists additional columns to pass through.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect this, the payload
    is wrapped in an array and followed by a sentinel containing its hash. The sentinel is parsed as the second
    of two elements only if the payload was exactly one JSON value.
    """
    payload_hash = F.xxhash64("payload")
    envelope = F.concat(
        F.lit("["),
        "payload",
        F.lit(',{"_seal":'),
        payload_hash.cast("string"),
        F.lit("}]"),
    )
    # Use a generator so the JSON is parsed only once, however many filters and fields reference it.
    parsed_df = messages_df.select(
        "*",
        F.explode(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ).alias("parts"),
    )

    body = F.get("parts", 0)
    is_single_object = (
        (F.size("parts") == 2)
        & body.isNotNull()
        & (F.get("parts", 1)["_seal"].try_cast("long") == payload_hash)
    )
    typed_df = parsed_df.withColumns(
        {name: _parse_integer(body[name]) for name in (*ID_COLUMNS, "is_fraud")}
        | {name: _parse_number(body[name]) for name in MEASURE_COLUMNS}
    )
    has_required_fields = reduce(
        and_, [*map(F.isnotnull, ID_COLUMNS), *map(is_finite, MEASURE_COLUMNS)]
    )
    reason = (
        F.when(~is_single_object.eqNullSafe(True), "malformed")
        .when(~has_required_fields.eqNullSafe(True), "bad_field")
        .when(F.col("amount") <= AMOUNT_FLOOR, "bad_amount")
    )
    return typed_df.withColumn("reason", reason).select(
        "message_id",
        "shard",
        *keep,
        *[name for name in TXN_SCHEMA.names if name != "is_fraud"],
        F.when(is_labelled(), F.col("is_fraud")).cast("int").alias("is_fraud"),
        "reason",
        F.octet_length("payload").alias("payload_bytes"),
        F.when(F.isnotnull("reason"), F.col("payload")).alias("payload"),
    )


def get_invalid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, in `INVALID_MESSAGE_SCHEMA`."""
    return parsed_df.filter(F.isnotnull("reason")).select(*INVALID_MESSAGE_SCHEMA.names)


def deduplicate_feed_events(parsed_df: DataFrame) -> DataFrame:
    """Return the event from the first valid message for each `event_id`, in `FEED_EVENT_SCHEMA`."""
    agg_exprs = [
        F.min_by(name, "message_id").alias(name)
        for name in FEED_EVENT_SCHEMA.names
        if name != "event_id"
    ]
    return parsed_df.filter(F.isnull("reason")).groupBy("event_id").agg(*agg_exprs)


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return invalid messages, plus duplicates of an earlier `event_id` with the reason 'repeat'."""
    rejected_df = parsed_df.join(
        deduplicate_feed_events(parsed_df).select("message_id"),
        "message_id",
        "left_anti",
    )
    return rejected_df.select(
        "message_id",
        "shard",
        F.coalesce("reason", F.lit("repeat")).alias("reason"),
        "payload_bytes",
    )
