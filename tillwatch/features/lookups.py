"""Feature lookups for small request batches, without shuffling or broadcasting the state.

Requests are broadcast to the tasks that scan their state buckets. Those tasks compute the window aggregates with
higher-order functions over each history array and return only the results. These functions run interpreted, and all
requests for a key land in one task, so large batches use the sliced windows of `features.vector.lookup` instead, with
the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.definitions import ENTITIES, FEATURES
from tillwatch.features.state import LAST_ARRIVAL
from tillwatch.operators.frames import WindowFrame

MAX_DIRECT_LOOKUP_REQUESTS = 16_384

_AGGREGATE_SQL_TEMPLATES = {
    "count": "double(size({values}))",
    "sum": "aggregate({values}, 0D, (total, value) -> total + value)",
    "sum_of_squares": "aggregate({values}, 0D, (total, value) -> total + value * value)",
    "distinct": "double(size(array_distinct({values})))",
}


def _build_aggregate_sql(frame: WindowFrame) -> str:
    age_predicate = f"ts - entry.ts >= double('{frame.min_age}') AND ts - entry.ts <= double('{frame.max_age}')"
    return _AGGREGATE_SQL_TEMPLATES[frame.aggregate].format(
        values=f"filter(history, entry -> {age_predicate}).{frame.column}"
    )


def lookup_features_direct(requests_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute features for at most `MAX_DIRECT_LOOKUP_REQUESTS` distinct requests against a state snapshot."""
    enriched_df = requests_df
    for entity in ENTITIES:
        entity_features = [
            feature for feature in FEATURES.values() if feature.entity == entity
        ]
        frame_exprs = {
            name: _build_aggregate_sql(frame)
            for feature in entity_features
            for name, frame in feature.frames.items()
        }
        lag_columns = {
            column for feature in entity_features for column in feature.previous
        }
        lookback_exprs = frame_exprs | {
            f"last_{column}": name
            for name, column in LAST_ARRIVAL.items()
            if column in lag_columns
        }
        lookback_exprs |= {
            name: name for feature in entity_features for name in feature.maxima
        }

        request_keys_df = F.broadcast(
            requests_df.selectExpr("event_id", "ts", f"{entity}_id AS entity_id")
        )
        matched_df = state_df.filter(F.col("entity") == entity).join(
            request_keys_df, "entity_id"
        )
        lookback_df = matched_df.selectExpr(
            "event_id", *[f"{expr} AS {name}" for name, expr in lookback_exprs.items()]
        )
        enriched_df = enriched_df.join(
            F.broadcast(lookback_df), "event_id", "left"
        ).fillna(0, list(frame_exprs))
    return enriched_df.select(
        "event_id",
        "ts",
        *[feature.value.alias(name) for name, feature in FEATURES.items()],
    )
