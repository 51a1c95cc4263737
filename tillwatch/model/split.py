"""Chronological train/test split and class weights. Only labelled rows are used."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import to_exact_fraction
from tillwatch.functions.validity import is_fraud, is_labelled, stored_label
from tillwatch.operators.quantiles import bracketed_quantiles, exact_quantiles

TEST_FRACTION = 0.25
SKETCH_ACCURACY = 10_000


def labels(df: DataFrame) -> DataFrame:
    """Select `event_id`, `ts` and `is_fraud` from the labelled rows."""
    return df.filter(is_labelled()).select("event_id", "ts", stored_label())


def time_quantiles(
    df: DataFrame, parts: int, steps: list[int] | None = None, has_copies: bool = True
) -> DataFrame:
    """Compute exact quantiles of labelled event times. For deduplicated input, passing `steps` reduces the shuffle."""
    quantile_fn = exact_quantiles if has_copies or not steps else bracketed_quantiles
    return quantile_fn(labels(df).drop("is_fraud"), "ts", parts, steps=steps)


def split_time(
    df: DataFrame, test_fraction: float = TEST_FRACTION, has_copies: bool = True
) -> float | None:
    """Return the exact time with `test_fraction` of the labelled events after it, or None if none are labelled."""
    train_fraction = 1 - to_exact_fraction(test_fraction)
    quantiles = time_quantiles(
        df, train_fraction.denominator, [train_fraction.numerator], has_copies
    ).collect()
    return quantiles[0]["quantile"] if quantiles else None


def approx_split_time(
    distinct_labels: DataFrame, test_fraction: float = TEST_FRACTION
) -> float | None:
    """Approximate `split_time` with a quantile sketch to avoid a sort. The relative rank error is below 0.001."""
    return distinct_labels.agg(
        F.percentile_approx("ts", 1 - test_fraction, SKETCH_ACCURACY)
    ).first()[0]


def is_train(ts_split: float | None) -> Column:
    """True for the labelled rows up to and including the split time."""
    return is_labelled() & (F.col("ts") <= ts_split)


def is_test(ts_split: float | None) -> Column:
    """True for the labelled rows after the split time."""
    return is_labelled() & (F.col("ts") > ts_split)


def split_name(ts_split: float | None) -> Column:
    """Return the `split` column: 'train', 'test' or 'unlabelled'."""
    return (
        F.when(is_train(ts_split), "train")
        .when(is_test(ts_split), "test")
        .otherwise("unlabelled")
        .alias("split")
    )


def side_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build the `<name>_rows` and `<name>_fraud` count aggregates for each named condition."""
    row_counts = [
        F.count_if(condition).alias(f"{name}_rows")
        for name, condition in conditions.items()
    ]
    return row_counts + [
        F.count_if(condition & is_fraud()).alias(f"{name}_fraud")
        for name, condition in conditions.items()
    ]


def split_counts(distinct_df: DataFrame, ts_split: float | None) -> DataFrame:
    """Return one row with the split time and the row and fraud counts of the train and test sets."""
    conditions = {"train": is_train(ts_split), "test": is_test(ts_split)}
    return distinct_df.agg(
        F.lit(ts_split).cast("double").alias("ts_split"), *side_counts(conditions)
    )


def class_counts(distinct_df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the fraud row count."""
    return tuple(distinct_df.agg(F.count("*"), F.count_if(is_fraud())).first())


def balanced_weight(n_rows: int, n_fraud: int) -> Column:
    """Return a `weight` column that gives each class half of the total weight. A missing class counts as one row."""
    fraud_count = max(n_fraud, 1)
    class_count = F.when(is_fraud(), fraud_count).otherwise(
        max(n_rows - fraud_count, 1)
    )
    return (F.lit(n_rows / 2) / class_count).alias("weight")
