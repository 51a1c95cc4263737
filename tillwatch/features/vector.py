"""Point-in-time feature computation, using earlier events only.

Training tables, lookups against a state snapshot and streams all use `featurize`, which prevents
training-serving skew. It shuffles once per entity type required by the requested features.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    FEATURES,
    MERCHANT,
    USER,
    Feature,
    HistoryLimits,
)
from tillwatch.features.state import ARRIVAL_ORDER, state_to_events
from tillwatch.functions.validity import stored_label
from tillwatch.operators.frames import ANSWERED, REMEMBERED
from tillwatch.operators.lookback import with_lookback, build_timeline
from tillwatch.operators.slicing import plan_slices_for_each
from tillwatch.schema import OFFLINE_SCHEMA, ROUNDED_SCHEMA

# Requests and transactions share one id sequence; on a tie, the request sorts first.
INTERLEAVED_ORDER = ("event_id", "is_transaction")

LABELLED_COLUMNS = ("event_id", "ts", "is_fraud")

# Sorts saved state before all payments.
_EPOCH_COLUMN = "_era"
_PAST_ERA, _PRESENT_ERA = 0, 1


def featurize(
    payments: DataFrame,
    features: Mapping[str, Feature] = FEATURES,
    *,
    keep: Sequence[str] = ("event_id", "ts"),
    order: Sequence[str] = ARRIVAL_ORDER,
    state: DataFrame | None = None,
    limits: HistoryLimits = DEFAULT_LIMITS,
    epochs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per payment, with the columns in `keep` and the `features` as doubles.

    `payments` must be valid rows. They may contain duplicates and may be flagged by `build_timeline`.
    `order` defines their sort order, and all of `state` precedes them. `epochs` maps each entity type to
    a column that resets the entity's history when its value changes; `state` belongs to epoch 0.
    """
    partition_keys = {
        entity: [f"{entity}_id", *([epochs[entity]] if epochs else [])]
        # Process merchants first: their two aggregates are cheaper to carry through the user shuffle.
        for entity in (MERCHANT, USER)
        if any(feature.entity == entity for feature in features.values())
    }
    input_columns = [name for feature in features.values() for name in feature.inputs]
    required_columns = dict.fromkeys(
        [
            *keep,
            *order,
            *(name for key in partition_keys.values() for name in key),
            *input_columns,
        ]
    )
    timeline = payments if ANSWERED in payments.columns else build_timeline(payments)
    events = timeline.select(*required_columns, REMEMBERED, ANSWERED)

    enriched = (
        _with_history_aggregates(events, features, partition_keys, order, state, limits)
        if partition_keys
        else events.filter(ANSWERED).distinct()
    )
    return enriched.select(
        *keep, *[feature.value for feature in features.values()]
    ).toDF(*keep, *features)


def _with_history_aggregates(
    events: DataFrame,
    features: Mapping[str, Feature],
    partition_keys: Mapping[str, Sequence[str]],
    order: Sequence[str],
    state: DataFrame | None,
    limits: HistoryLimits,
) -> DataFrame:
    """Return the `ANSWERED` rows with the history aggregates the features need, in one pass per entity type."""
    if state is not None:
        events = events.withColumn(_EPOCH_COLUMN, F.lit(_PRESENT_ERA))
        order = (_EPOCH_COLUMN, *order)
    slicings = plan_slices_for_each(events, list(partition_keys.values()), order)

    enriched = None
    for entity, slicing in zip(partition_keys, slicings):
        entity_features = [
            feature for feature in features.values() if feature.entity == entity
        ]
        maxima = {
            name: F.col(column)
            for feature in entity_features
            for name, column in feature.maxima.items()
        }
        frames = {
            name: frame
            for feature in entity_features
            for name, frame in feature.frames.items()
        }

        source = events.withColumns(maxima)
        if state is not None:
            frame_columns = {
                name for frame in frames.values() for name in ("ts", frame.column)
            }
            state_events = build_timeline(
                state_to_events(state, entity, source.columns, frame_columns),
                answered=False,
            )
            initial_epochs = dict.fromkeys(partition_keys[entity][1:], F.lit(0)) | {
                _EPOCH_COLUMN: F.lit(_PAST_ERA)
            }
            source = source.unionByName(
                state_events.withColumns(initial_epochs), allowMissingColumns=True
            )
        # Output rows keep their aggregates between passes; history-only rows are added back on each pass.
        timeline = source
        if enriched is not None:
            timeline = enriched.withColumns(maxima).unionByName(
                source.filter(f"NOT {ANSWERED}"), allowMissingColumns=True
            )
        enriched = with_lookback(
            timeline,
            slicing,
            limits.of(entity) if frames else 1,
            previous=list(
                dict.fromkeys(
                    name for feature in entity_features for name in feature.previous
                )
            ),
            maxima=list(maxima),
            frames=frames,
            source=source,
        )
    return enriched


def lookup(
    requests: DataFrame, state: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each request's features against a state snapshot. Requests do not affect one another."""
    return featurize(
        build_timeline(requests, remembered=False), state=state, limits=limits
    )


def interleave(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Union transactions and requests, adding an `is_transaction` flag."""
    return transactions.withColumn("is_transaction", F.lit(1)).unionByName(
        requests.withColumn("is_transaction", F.lit(0)), allowMissingColumns=True
    )


def lookup_as_of(
    interleaved: DataFrame, limits: HistoryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each request's features as of its arrival, from the transactions with a smaller `event_id`."""
    is_transaction = F.col("is_transaction") == 1
    timeline = build_timeline(
        interleaved, remembered=is_transaction, answered=~is_transaction
    )
    return featurize(timeline, order=INTERLEAVED_ORDER, limits=limits)


def cast_features_to_float(features: DataFrame) -> DataFrame:
    """Cast the features to floats, so that serving uses the same precision as training."""
    return features.to(ROUNDED_SCHEMA)


def offline_rows(features: DataFrame) -> DataFrame:
    """Convert labelled features to the offline table schema."""
    return features.withColumn("is_fraud", stored_label()).to(OFFLINE_SCHEMA)
