"""Feature queries over stored transactions: the full feature set, feature groups and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.features import diagnostics, retention
from tillwatch.features.definitions import select_features
from tillwatch.features.state import TIME_ORDER
from tillwatch.features.vector import featurize
from tillwatch.jobs import offline_table as jobs
from tillwatch.jobs.capped_table import extend_capped_table, read_capped_table
from tillwatch.jobs.history_study import study_history_lengths
from tillwatch.plans.inputs import TRANSACTIONS, events, get_table_path, transactions
from tillwatch.plans.prerequisites import prepare_offline_table
from tillwatch.runtime import new_temp_path
from tillwatch.schema import FEATURE_NAMES

# Quantiles of `event_id` at which incremental runs of the capped table end.
_RUN_ENDS = [1 / 3, 2 / 3]


def _group(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return featurize(
        events(spark, data_dir), select_features(*names), keep=["event_id"]
    )


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twenty features for each transaction, using only earlier arrivals as history."""
    return featurize(events(spark, data_dir))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stateless features: amount, log amount and hour of day."""
    return _group(spark, data_dir, "amount", "amount_log", "hour_of_day")


def user_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions in the user's retained history over the last five minutes, hour and day."""
    return _group(
        spark, data_dir, "user_txn_count_5m", "user_txn_count_1h", "user_txn_count_24h"
    )


def user_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts in the user's retained history over the last hour and day."""
    return _group(spark, data_dir, "user_amount_sum_1h", "user_amount_sum_24h")


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the amounts in the user's retained history."""
    return _group(spark, data_dir, "user_amount_mean_hist", "user_amount_std_hist")


def user_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the user's history and its ratio to their lifetime maximum."""
    return _group(spark, data_dir, "amount_zscore", "amount_to_hist_max_ratio")


def user_recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the user's previous transaction."""
    return _group(spark, data_dir, "time_since_last_sec")


def user_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct merchants in the user's history."""
    return _group(spark, data_dir, "user_distinct_merchants_hist")


def travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from the user's previous transaction and the implied speed."""
    return _group(spark, data_dir, "geo_dist_from_last_km", "geo_speed_kmh")


def device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag device changes and each user's first transaction."""
    return _group(spark, data_dir, "device_changed", "is_new_user")


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and mean amount over the last hour of the merchant's retained history."""
    return _group(spark, data_dir, "merchant_txn_count_1h", "merchant_amount_mean_1h")


def features_in_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features in event-time order, as if no events had arrived late."""
    return featurize(events(spark, data_dir), order=TIME_ORDER)


def features_with_idle_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features with user and merchant state expiring after three idle days."""
    features_df = retention.features_with_idle_limit(events(spark, data_dir))
    return features_df.select("event_id", "ts", *FEATURE_NAMES, "user_resets")


def features_under_entity_cap(
    spark: SparkSession, data_dir: str, max_entities: int = retention.MAX_ENTITIES
) -> DataFrame:
    """Compute features with LRU eviction limiting state to `max_entities` users and `max_entities` merchants."""
    features_df = retention.features_with_entity_cap(
        events(spark, data_dir), max_entities
    )
    return features_df.select(
        "event_id", "ts", *FEATURE_NAMES, "user_resets", "merchant_resets"
    )


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and time span of the user and merchant histories at each transaction."""
    return diagnostics.compute_history_depth(events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that arrived out of order for their user, with the impact on their features."""
    return diagnostics.late_arrivals(events(spark, data_dir))


def uncapped_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user and merchant transactions without history limits to show where the bounded counts saturate."""
    return diagnostics.uncapped_velocity(events(spark, data_dir))


def staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift when the last quarter of the stream is served from a snapshot taken before it."""
    return diagnostics.measure_staleness(events(spark, data_dir))


def offline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline training table and read it back."""
    return jobs.read_offline_table(
        spark,
        prepare_offline_table(spark, data_dir, new_temp_path(spark, "offline-table")),
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the offline table for data leakage.

    Counts, per day, the rows that differ from a point-in-time recomputation and the events whose state
    contained an equal or later timestamp.
    """
    output_dir = new_temp_path(spark, "audit")
    table_path = prepare_offline_table(spark, data_dir, output_dir)
    return jobs.audit_offline_table(
        spark, get_table_path(data_dir, TRANSACTIONS), table_path, output_dir
    )


def history_length_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state size and feature values at user history lengths of 16 and 256 with the default of 64."""
    return study_history_lengths(
        spark,
        get_table_path(data_dir, TRANSACTIONS),
        new_temp_path(spark, "history-study"),
    )


def entity_capped_offline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entity-capped offline table in three incremental runs.

    The cap is half the smaller of the distinct user and merchant counts, clamped to [1, `MAX_ENTITIES`].
    """
    entity_counts = (
        events(spark, data_dir)
        .agg(F.count_distinct("user_id"), F.count_distinct("merchant_id"))
        .first()
    )
    max_entities = min(retention.MAX_ENTITIES, max(1, min(entity_counts) // 2))
    output_dir = new_temp_path(spark, "capped")
    (end_event_ids,) = (
        transactions(spark, data_dir)
        .agg(F.percentile_approx("event_id", _RUN_ENDS, 100))
        .first()
    )
    for end_event_id in (*(end_event_ids or []), None):
        extend_capped_table(
            spark,
            get_table_path(data_dir, TRANSACTIONS),
            f"{output_dir}/table",
            f"{output_dir}/state",
            max_entities,
            end_event_id,
        )
    return read_capped_table(spark, f"{output_dir}/table")
