"""Validation expressions for payments, labels, scores and call latencies.

Building a column takes many JVM calls and streams need these in every micro-batch, so they are cached.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_COLUMNS = ("event_id", "user_id", "merchant_id", "device_id")
MEASURE_COLUMNS = ("ts", "amount", "lat", "lon")
REQUIRED_COLUMNS = (
    "event_id",
    "ts",
    "user_id",
    "merchant_id",
    "amount",
    "lat",
    "lon",
    "device_id",
)

# log(1 + amount) is undefined at or below this value.
AMOUNT_FLOOR = -1.0


def is_finite(name: str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(name) < float("inf")


@cache
def is_valid_payment() -> Column:
    """Return true for a transaction or request that can be featurized. The label is not checked."""
    checks = [F.isnotnull(name) for name in ID_COLUMNS] + [
        is_finite(name) for name in MEASURE_COLUMNS
    ]
    return reduce(and_, checks, F.col("amount") > AMOUNT_FLOOR)


@cache
def payment_fault() -> Mapping[str, Column]:
    """Return `status` and `bad_column` for a payment's first validation error, or 'ok' and null if it is valid."""
    errors = {
        "missing": F.coalesce(
            *[F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS]
        ),
        "not_finite": F.coalesce(
            *[F.when(~is_finite(name), name) for name in MEASURE_COLUMNS]
        ),
        "bad_amount": F.when(F.col("amount") <= AMOUNT_FLOOR, "amount"),
    }
    statuses = [F.when(column.isNotNull(), status) for status, column in errors.items()]
    return {
        "status": F.coalesce(*statuses, F.lit("ok")),
        "bad_column": F.coalesce(*errors.values()),
    }


@cache
def is_labelled() -> Column:
    """Return true where `is_fraud` is a valid label (0 or 1)."""
    return F.col("is_fraud").isin(0, 1)


@cache
def is_fraud() -> Column:
    """Return true for a row labelled as fraud."""
    return F.col("is_fraud") == 1


@cache
def stored_label() -> Column:
    """Cast `is_fraud` to tinyint for storage, with null for unknown labels."""
    return F.when(is_labelled(), F.col("is_fraud")).cast("tinyint").alias("is_fraud")


@cache
def is_usable_score() -> Column:
    """Return true for a labelled row whose score is in [0, 1]."""
    return is_labelled() & F.col("score").between(0, 1)


@cache
def is_timed_call() -> Column:
    """Return true for a scoring call whose two stage latencies are finite and non-negative."""
    return reduce(
        and_, [is_finite(name) & (F.col(name) >= 0) for name in ("feat_ms", "score_ms")]
    )
