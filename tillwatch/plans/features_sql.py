"""DuckDB reference SQL for the feature queries, using one unsliced window per user and merchant."""

from tillwatch.features.retention import MAX_ENTITIES
from tillwatch.plans.inputs_sql import ENTITY_EVENTS, EVENT_DAY, EVENTS, STORED_LABEL
from tillwatch.schema import FEATURE_NAMES

FEATURE_COLUMNS = ", ".join(FEATURE_NAMES)
OFFLINE_COLUMNS = ", ".join(
    [
        "event_id",
        "ts",
        *(f"CAST({name} AS FLOAT) AS {name}" for name in FEATURE_NAMES),
        f"{STORED_LABEL} AS is_fraud",
    ]
)

_FEATURE_EXPRESSIONS = """
    ln(1 + amount) AS amount_log,
    (floor(ts / 3600) % 24 + 24) % 24 AS hour_of_day,
    CAST(len(list_filter(past, lambda e: ts - e.ts <= 300)) AS DOUBLE) AS user_txn_count_5m,
    CAST(len(hour_amounts) AS DOUBLE) AS user_txn_count_1h,
    CAST(len(day_amounts) AS DOUBLE) AS user_txn_count_24h,
    coalesce(list_sum(hour_amounts), 0) AS user_amount_sum_1h,
    coalesce(list_sum(day_amounts), 0) AS user_amount_sum_24h,
    coalesce(list_sum(list_transform(past, lambda e: e.amount)) / len(past), 0) AS user_amount_mean_hist,
    sqrt(greatest(0, list_sum(list_transform(past, lambda e: e.amount * e.amount)) / len(past)
        - user_amount_mean_hist * user_amount_mean_hist)) AS user_amount_std_hist,
    if(len(past) > 0, (amount - user_amount_mean_hist) / (user_amount_std_hist + 1e-6), 0) AS amount_zscore,
    if(u.peak > 0, amount / (u.peak + 1e-6), 0) AS amount_to_hist_max_ratio,
    if(u.ts > 0, greatest(0, ts - u.ts), 0) AS time_since_last_sec,
    CAST(list_unique(list_transform(past, lambda e: e.merchant_id)) AS DOUBLE) AS user_distinct_merchants_hist,
    2 * 6371.0088e0 * asin(sqrt(least(1, greatest(0, haversine)))) AS geo_dist_from_last_km,
    geo_dist_from_last_km / (time_since_last_sec / 3600 + 1e-6) AS geo_speed_kmh,
    if(u.device_id <> device_id, 1e0, 0e0) AS device_changed,
    if(u IS NULL, 1e0, 0e0) AS is_new_user,
    CAST(coalesce(len(sales), 0) AS DOUBLE) AS merchant_txn_count_1h,
    coalesce(list_sum(sales) / len(sales), 0) AS merchant_amount_mean_1h"""


def with_post_event_state(
    events: str,
    order: str = "event_id",
    user: str = "user_id",
    merchant: str = "merchant_id",
    per_user: int = 64,
) -> str:
    """Build SQL that adds the user state (`u`) and merchant state (`m`) after each event is applied."""
    return f"""(
    SELECT *,
        struct_pack(
            history := list(struct_pack(ts, amount, merchant_id)) OVER (of_user ROWS {per_user - 1} PRECEDING),
            ts, lat, lon, device_id,
            peak := greatest(0, max(amount) OVER (of_user ROWS UNBOUNDED PRECEDING))) AS u,
        list(struct_pack(ts, amount, merchant_id)) OVER (of_merchant ROWS 127 PRECEDING) AS m
    FROM {events}
    WINDOW of_user AS (PARTITION BY {user} ORDER BY {order}),
           of_merchant AS (PARTITION BY {merchant} ORDER BY {order}))"""


def with_pre_event_state(
    events: str,
    order: str = "event_id",
    user: str = "user_id",
    merchant: str = "merchant_id",
    per_user: int = 64,
) -> str:
    """Build SQL that adds the user and merchant state before each event is applied."""
    return f"""(
    SELECT * REPLACE (lag(u) OVER (PARTITION BY {user} ORDER BY {order}) AS u,
                      lag(m) OVER (PARTITION BY {merchant} ORDER BY {order}) AS m)
    FROM {with_post_event_state(events, order, user, merchant, per_user)})"""


def with_features(payments: str) -> str:
    """Build SQL that adds the feature columns to `payments`, which must include pre-event state."""
    feature_inputs = f"""(
    SELECT *,
        list_filter(coalesce(u.history, []), lambda e: e.ts <= ts) AS past,
        list_transform(list_filter(past, lambda e: ts - e.ts <= 3600), lambda e: e.amount) AS hour_amounts,
        list_transform(list_filter(past, lambda e: ts - e.ts <= 86400), lambda e: e.amount) AS day_amounts,
        list_transform(list_filter(m, lambda e: ts - e.ts BETWEEN 0 AND 3600), lambda e: e.amount) AS sales,
        pow(sin(radians(lat - u.lat) / 2), 2)
            + cos(radians(u.lat)) * cos(radians(lat)) * pow(sin(radians(lon - u.lon) / 2), 2) AS haversine
    FROM {payments})"""
    return f"(SELECT *, {_FEATURE_EXPRESSIONS} FROM {feature_inputs})"


def select_features(payments: str) -> str:
    """Build SQL that selects `event_id`, `ts` and all twenty features from payments with pre-event state."""
    return f"SELECT event_id, ts, {FEATURE_COLUMNS} FROM {with_features(payments)}"


EVENTS_WITH_FEATURES = with_features(with_pre_event_state(EVENTS))

ALL_FEATURES = select_features(with_pre_event_state(EVENTS))
EVENT_FEATURES = (
    f"SELECT event_id, amount, amount_log, hour_of_day FROM {EVENTS_WITH_FEATURES}"
)
USER_VELOCITY_FEATURES = f"SELECT event_id, user_txn_count_5m, user_txn_count_1h, user_txn_count_24h FROM {EVENTS_WITH_FEATURES}"
USER_SPEND_FEATURES = f"SELECT event_id, user_amount_sum_1h, user_amount_sum_24h FROM {EVENTS_WITH_FEATURES}"
USER_PROFILE_FEATURES = f"SELECT event_id, user_amount_mean_hist, user_amount_std_hist FROM {EVENTS_WITH_FEATURES}"
USER_ANOMALY_FEATURES = f"SELECT event_id, amount_zscore, amount_to_hist_max_ratio FROM {EVENTS_WITH_FEATURES}"
USER_RECENCY_FEATURES = (
    f"SELECT event_id, time_since_last_sec FROM {EVENTS_WITH_FEATURES}"
)
USER_DISTINCT_MERCHANTS = (
    f"SELECT event_id, user_distinct_merchants_hist FROM {EVENTS_WITH_FEATURES}"
)
TRAVEL = (
    f"SELECT event_id, geo_dist_from_last_km, geo_speed_kmh FROM {EVENTS_WITH_FEATURES}"
)
DEVICE_CHANGES = (
    f"SELECT event_id, device_changed, is_new_user FROM {EVENTS_WITH_FEATURES}"
)
MERCHANT_ACTIVITY = f"SELECT event_id, merchant_txn_count_1h, merchant_amount_mean_1h FROM {EVENTS_WITH_FEATURES}"
OFFLINE_TABLE = f"SELECT {OFFLINE_COLUMNS} FROM {EVENTS_WITH_FEATURES}"

FEATURES_IN_EVENT_TIME = select_features(with_pre_event_state(EVENTS, "ts, event_id"))

PRIOR_EVENTS_WINDOW = (
    "ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def select_features_with_resets(entity_events: str) -> str:
    """Build feature SQL that resets an entity's state at each row of `entity_events` where `is_reset` is true."""
    reset_counts = f"""(
        SELECT entity, event_id,
               count(*) FILTER (is_reset) OVER (PARTITION BY entity, entity_id ORDER BY event_id) AS resets
        FROM {entity_events})"""
    events = f"""(
        SELECT * FROM {EVENTS} JOIN (
            SELECT event_id, max(resets) FILTER (entity = 'user') AS user_resets,
                   max(resets) FILTER (entity = 'merchant') AS merchant_resets
            FROM {reset_counts} GROUP BY event_id) USING (event_id))"""
    return with_features(
        with_pre_event_state(
            events, user="user_id, user_resets", merchant="merchant_id, merchant_resets"
        )
    )


_IDLE_TTL_ENTITY_EVENTS = f"""(
    SELECT *, ts - max(ts) OVER (PARTITION BY entity, entity_id {PRIOR_EVENTS_WINDOW}) > 259200 AS is_reset
    FROM {ENTITY_EVENTS})"""

FEATURES_WITH_IDLE_TTL = f"""
SELECT event_id, ts, {FEATURE_COLUMNS}, user_resets FROM {select_features_with_resets(_IDLE_TTL_ENTITY_EVENTS)}"""

# LRU reuse distance per entity event: the number of distinct other entities seen since the entity's previous event.
REUSE_DISTANCES = f"""(
    WITH linked AS (
        SELECT entity, entity_id, event_id, lag(event_id) OVER of_entity AS previous_id,
               lead(event_id, 1, 9223372036854775807) OVER of_entity AS next_id
        FROM {ENTITY_EVENTS} WINDOW of_entity AS (PARTITION BY entity, entity_id ORDER BY event_id))
    SELECT own.entity, own.entity_id, own.event_id, if(own.previous_id IS NULL, NULL, count(other.event_id)) AS distance
    FROM linked own LEFT JOIN linked other
        ON other.entity = own.entity AND other.event_id > own.previous_id
        AND other.event_id < own.event_id AND other.next_id > own.event_id
    GROUP BY own.entity, own.entity_id, own.event_id, own.previous_id)"""

_CAPPED_ENTITY_EVENTS = (
    f"(SELECT *, distance >= {MAX_ENTITIES} AS is_reset FROM {REUSE_DISTANCES})"
)

FEATURES_UNDER_ENTITY_CAP = f"""
SELECT event_id, ts, {FEATURE_COLUMNS}, user_resets, merchant_resets FROM {select_features_with_resets(_CAPPED_ENTITY_EVENTS)}"""

_HALF_ENTITY_CAP = f"""(
    SELECT least({MAX_ENTITIES}, greatest(1, least(count(DISTINCT user_id), count(DISTINCT merchant_id)) // 2))
    FROM {EVENTS})"""

ENTITY_CAPPED_OFFLINE_TABLE = f"""
SELECT {OFFLINE_COLUMNS},
       CAST(coalesce(len(u.history), 0) AS INTEGER) AS user_history_len,
       CAST(coalesce(len(m), 0) AS INTEGER) AS merchant_history_len
FROM {select_features_with_resets(f"(SELECT *, distance >= {_HALF_ENTITY_CAP} AS is_reset FROM {REUSE_DISTANCES})")}"""

HISTORY_DEPTH = f"""
SELECT event_id,
       CAST(coalesce(len(u.history), 0) AS INTEGER) AS user_history_len,
       CAST(coalesce(len(m), 0) AS INTEGER) AS merchant_history_len,
       ts - list_min(list_transform(u.history, lambda e: e.ts)) AS user_reach_sec,
       ts - list_min(list_transform(m, lambda e: e.ts)) AS merchant_reach_sec
FROM {with_pre_event_state(EVENTS)}"""

LATE_ARRIVALS = f"""
SELECT event_id, user_id, max(arrived.ts) OVER (PARTITION BY user_id {PRIOR_EVENTS_WINDOW}) - arrived.ts AS late_by_sec,
       CAST(len(u.history) - len(past) AS INTEGER) AS n_skipped, CAST(len(past) AS INTEGER) AS n_usable,
       arrived.user_txn_count_24h, arrived.user_amount_mean_hist, arrived.time_since_last_sec,
       in_time.user_txn_count_24h AS count_24h_in_time_order
FROM {EVENTS_WITH_FEATURES} arrived JOIN ({FEATURES_IN_EVENT_TIME}) in_time USING (event_id)
QUALIFY late_by_sec > 0"""


def _count_preceding_events(key: str, window_sec: int) -> str:
    return f"""count(*) OVER (PARTITION BY {key} ORDER BY ts RANGE {window_sec} PRECEDING)
        - row_number() OVER (PARTITION BY {key}, ts ORDER BY event_id DESC)"""


UNCAPPED_VELOCITY = f"""
SELECT *, user_count_24h > 64 AS user_saturated, merchant_count_1h > 128 AS merchant_saturated
FROM (
    SELECT event_id, {_count_preceding_events("user_id", 300)} AS user_count_5m, {_count_preceding_events("user_id", 3600)} AS user_count_1h,
           {_count_preceding_events("user_id", 86400)} AS user_count_24h, {_count_preceding_events("merchant_id", 3600)} AS merchant_count_1h
    FROM {EVENTS})"""


def join_state_as_of(probes: str, events: str, condition: str) -> str:
    """Build an as-of join of each probe `p` to the state after the latest event `e` that satisfies `condition`."""
    return f"""(
    WITH states AS {with_post_event_state(events)}
    SELECT p.*, e.m
    FROM (SELECT p.*, e.u FROM {probes} p ASOF LEFT JOIN states e ON e.user_id = p.user_id AND {condition}) p
    ASOF LEFT JOIN states e ON e.merchant_id = p.merchant_id AND {condition})"""


_IS_FROZEN = "row_number() OVER (ORDER BY event_id) <= 3 * count(*) OVER () // 4"
_FROZEN_FEATURES = select_features(
    join_state_as_of(
        f"(SELECT * FROM {EVENTS} QUALIFY NOT {_IS_FROZEN})",
        f"(SELECT * FROM {EVENTS} QUALIFY {_IS_FROZEN})",
        "e.event_id < p.event_id",
    )
)

STALENESS = f"""
SELECT feature, count(*) AS n_probes, avg(live) AS mean_live, avg(frozen) AS mean_frozen,
       avg(abs(live - frozen)) AS mean_abs_diff
FROM (UNPIVOT ({ALL_FEATURES}) ON {FEATURE_COLUMNS} INTO NAME feature VALUE live)
JOIN (UNPIVOT ({_FROZEN_FEATURES}) ON {FEATURE_COLUMNS} INTO NAME feature VALUE frozen) USING (event_id, feature)
GROUP BY feature"""

LEAKAGE_AUDIT = f"""
SELECT {EVENT_DAY} AS event_day, count(*) AS n_events, CAST(0 AS BIGINT) AS n_mismatches,
       count(*) FILTER (list_contains(list_transform(u.history, lambda e: e.ts), ts)) AS n_same_ts,
       count(*) FILTER (u.ts > ts) AS n_future_last,
       count(*) FILTER (u.peak > 0 AND NOT EXISTS (
           SELECT 1 FROM {EVENTS} earlier
           WHERE earlier.user_id = own.user_id AND earlier.amount = own.u.peak
             AND earlier.event_id < own.event_id AND earlier.ts <= own.ts)) AS n_future_max
FROM {with_pre_event_state(EVENTS)} own
GROUP BY event_day"""


def _unpivot_features_for_length(length: int) -> str:
    """Build SQL that returns one row per event and feature for the given user history length."""
    return f"""
    SELECT {length} AS max_events_per_user, event_id, feature, CAST(value AS DOUBLE) AS value,
           (SELECT sum(least(n, {length})) FROM (SELECT count(*) AS n FROM {EVENTS} GROUP BY user_id)) AS n_entries
    FROM (SELECT {OFFLINE_COLUMNS} FROM {with_features(with_pre_event_state(EVENTS, per_user=length))})
    UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS}))"""


HISTORY_LENGTH_SENSITIVITY = f"""
SELECT own.max_events_per_user, feature, count(*) AS n_events, CAST(max(own.n_entries) AS BIGINT) AS n_state_entries,
       avg(abs(own.value)) AS mean_abs_value, avg(abs(own.value - usual.value)) AS mean_abs_diff
FROM ({" UNION ALL ".join(map(_unpivot_features_for_length, (16, 64, 256)))}) own JOIN ({_unpivot_features_for_length(64)}) usual USING (event_id, feature)
GROUP BY ALL"""
