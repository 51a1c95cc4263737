"""DuckDB SQL for the state, lookup and feed queries.

DuckDB's JSON functions use the first value of a duplicate key and accept NaN and trailing commas, so the feed
queries are only valid for feeds that contain none of these.
"""

from tillwatch.functions.validity import ID_COLUMNS, MEASURE_COLUMNS
from tillwatch.plans.features_sql import (
    OFFLINE_COLUMNS,
    join_state_as_of,
    select_features,
    with_post_event_state,
    with_pre_event_state,
    with_features,
)
from tillwatch.plans.inputs_sql import EVENT_DAY, EVENTS, REQUESTS


def select_final_state(events: str, order_by: str = "event_id") -> str:
    """Build a subquery for the state of every user and merchant after all events."""
    return f"""(
    WITH states AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS arrival FROM {with_post_event_state(events, order_by)})
    SELECT 'user' AS entity, user_id AS entity_id, count(*) AS n_events, max(event_id) AS last_event_id,
           max_by(u.history, arrival) AS history, max_by(ts, arrival) AS last_ts, max_by(lat, arrival) AS last_lat,
           max_by(lon, arrival) AS last_lon, max_by(device_id, arrival) AS last_device, max(u.peak) AS hist_max_amount
    FROM states GROUP BY user_id
    UNION ALL
    SELECT 'merchant', merchant_id, count(*), max(event_id), max_by(m, arrival), NULL, NULL, NULL, NULL, NULL
    FROM states GROUP BY merchant_id)"""


_USER_COLUMNS = "history, last_ts, last_lat, last_lon, last_device, hist_max_amount"

USER_SNAPSHOT = f"SELECT entity_id AS user_id, {_USER_COLUMNS} FROM {select_final_state(EVENTS)} WHERE entity = 'user'"

MERCHANT_SNAPSHOT = f"""
SELECT entity_id AS merchant_id,
       list_transform(history, lambda e: struct_pack(ts := e.ts, amount := e.amount)) AS history,
       CAST(len(history) AS INTEGER) AS history_len
FROM {select_final_state(EVENTS)} WHERE entity = 'merchant'"""

SNAPSHOT_LOOKUPS = select_features(
    join_state_as_of(
        f"(SELECT *, 9223372036854775807 AS end_id FROM {REQUESTS})",
        EVENTS,
        "e.event_id <= p.end_id",
    )
)

POINT_IN_TIME_LOOKUPS = select_features(
    join_state_as_of(REQUESTS, EVENTS, "e.event_id < p.event_id")
)


def _extract_json_field(name: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(body, '{name}') IN ({json_types}), TRY_CAST(body ->> '{name}' AS {sql_type}), NULL) AS {name}"


_FIELDS = ", ".join(
    [
        _extract_json_field(name, "'BIGINT', 'UBIGINT'", "BIGINT")
        for name in (*ID_COLUMNS, "is_fraud")
    ]
    + [
        _extract_json_field(name, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")
        for name in MEASURE_COLUMNS
    ]
)
_IS_COMPLETE = " AND ".join(
    [f"{name} IS NOT NULL" for name in ID_COLUMNS]
    + [f"isfinite({name})" for name in MEASURE_COLUMNS]
)

_MESSAGES = f"""(
    SELECT *, min(message_id) OVER (PARTITION BY event_id, fault) AS first_id,
           coalesce(fault, if(message_id > first_id, 'repeat', NULL)) AS reason
    FROM (
        SELECT *, CASE WHEN body IS NULL THEN 'malformed'
                       WHEN ({_IS_COMPLETE}) IS NOT TRUE THEN 'bad_field'
                       WHEN amount <= -1 THEN 'bad_amount' END AS fault
        FROM (
            SELECT *, {_FIELDS}
            FROM (SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
                  FROM txn_feed))))"""

FEED_REJECTS = f"""
SELECT message_id, shard, reason, CAST(strlen(payload) AS INTEGER) AS payload_bytes
FROM {_MESSAGES} WHERE reason IS NOT NULL"""

FEED_EVENTS = f"""
SELECT event_id, ts, user_id, merchant_id, amount, lat, lon, device_id,
       CAST(if(is_fraud IN (0, 1), is_fraud, NULL) AS INTEGER) AS is_fraud, message_id
FROM {_MESSAGES} WHERE reason IS NULL AND event_id NOT IN (SELECT event_id FROM {EVENTS})"""

STORED_AND_FEED_EVENTS = f"(SELECT *, NULL AS message_id, 0 AS is_fed FROM {EVENTS} UNION ALL SELECT *, 1 FROM ({FEED_EVENTS}))"

REFRESHED_STATE = f"""
SELECT entity, entity_id,
       CASE WHEN n_before IS NULL THEN 'inserted' WHEN n_before < n_events THEN 'updated' ELSE 'kept' END AS action,
       {_USER_COLUMNS}
FROM {select_final_state(STORED_AND_FEED_EVENTS, "is_fed, event_id")}
LEFT JOIN (SELECT entity, entity_id, n_events AS n_before FROM {select_final_state(EVENTS)}) USING (entity, entity_id)"""

APPENDED_ROWS = f"""
SELECT {OFFLINE_COLUMNS} FROM {with_features(with_pre_event_state(STORED_AND_FEED_EVENTS, "is_fed, event_id"))} WHERE is_fed = 1"""

_PRIOR_EVENT_TIME_WINDOW = (
    "ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

BACKFILLED_TABLE = f"""
SELECT {OFFLINE_COLUMNS}, {EVENT_DAY} AS event_day,
       CASE WHEN is_fed = 1 THEN 'inserted'
            WHEN max(is_fed) OVER (PARTITION BY user_id {_PRIOR_EVENT_TIME_WINDOW}) = 1
              OR ts - max(ts) FILTER (is_fed = 1) OVER (PARTITION BY merchant_id {_PRIOR_EVENT_TIME_WINDOW}) <= 3600 THEN 'restated'
            ELSE 'kept' END AS action
FROM {with_features(with_pre_event_state(STORED_AND_FEED_EVENTS, "ts, event_id"))}"""
