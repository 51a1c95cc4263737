"""DuckDB SQL for the results of the streaming queries once all input is processed."""

from tillwatch.plans import features_sql, state_sql
from tillwatch.plans.features_sql import (
    FEATURE_COLUMNS,
    select_features,
    with_pre_event_state,
    with_features,
)
from tillwatch.plans.inputs_sql import (
    CALLS,
    ENTITY_EVENTS,
    EVENT_DAY,
    EVENTS,
    HOUR_START,
)
from tillwatch.plans.operations_sql import EVENTS_WITH_LATENESS
from tillwatch.plans.rules_sql import EVENTS_WITH_RULE_FLAGS
from tillwatch.plans.state_sql import STORED_AND_FEED_EVENTS, select_final_state

OFFLINE_TABLE = features_sql.OFFLINE_TABLE

KEYED_FEATURES = f"SELECT event_id, ts, {FEATURE_COLUMNS}, user_id, merchant_id FROM {features_sql.EVENTS_WITH_FEATURES}"

_STATE_TTL_ENTITY_EVENTS = f"""(
    SELECT *, max(ts) OVER (ORDER BY event_id)
              - max(ts) OVER (PARTITION BY entity, entity_id {features_sql.PRIOR_EVENTS_WINDOW}) > 259200 AS is_reset
    FROM {ENTITY_EVENTS})"""

FEATURES_WITH_STATE_TTL = f"""
SELECT event_id, ts, {FEATURE_COLUMNS} FROM {features_sql.select_features_with_resets(_STATE_TTL_ENTITY_EVENTS)}"""

LIVE_LOOKUPS = state_sql.POINT_IN_TIME_LOOKUPS

RULE_ALERTS = f"""
SELECT event_id, ts, user_id, merchant_id, amount, patterns FROM {EVENTS_WITH_RULE_FLAGS} WHERE len(patterns) > 0"""

STATE_TABLES = f"SELECT * FROM {select_final_state(EVENTS)}"

EVENT_TIME_FEATURES = select_features(
    with_pre_event_state(
        f"(SELECT * FROM {EVENTS_WITH_LATENESS} WHERE lateness < 600)", "ts, event_id"
    )
)

FEED_FEATURES = f"""
SELECT event_id, message_id, ts, {FEATURE_COLUMNS}
FROM {with_features(with_pre_event_state(STORED_AND_FEED_EVENTS, "is_fed, message_id, event_id"))} WHERE is_fed = 1"""

DAILY_TOTALS = f"""
SELECT {EVENT_DAY} AS event_day, count(*) AS n_events, count(*) FILTER (is_fraud = 1) AS n_fraud,
       n_events - count(*) FILTER (is_fraud IN (0, 1)) AS n_unlabelled, n_fraud / n_events AS fraud_rate,
       count(DISTINCT user_id) AS n_users
FROM {EVENTS} GROUP BY event_day"""

LATENCY_BREACHES = f"""
SELECT coalesce(shard, -1) AS shard, {HOUR_START} AS hour_start, count(*) AS n_calls,
       count(*) FILTER (e2e_ms >= 25) AS n_slow, max(e2e_ms) AS max_e2e_ms,
       if(sum(e2e_ms) > 0, 1000 * count(*) / sum(e2e_ms), CAST('NaN' AS DOUBLE)) AS throughput_eps,
       100 * n_slow > n_calls AS breached
FROM {CALLS} WHERE isfinite(ts) GROUP BY 1, 2"""

TRACKED_ENTITIES = f"""
SELECT entity, entity_id, max(ts) AS latest_ts, max(max(ts)) OVER () - max(ts) AS idle_sec
FROM {ENTITY_EVENTS} GROUP BY entity, entity_id
QUALIFY idle_sec <= 259200"""

BUDGET_ALERTS = f"""
WITH dated AS (
    SELECT *, max({EVENT_DAY}) OVER (PARTITION BY model_name ORDER BY event_id) AS review_day
    FROM (SELECT DISTINCT * FROM score_log WHERE isfinite(ts) AND isfinite(score) AND score BETWEEN 0 AND 1)),
days AS (
    SELECT model_name, review_day, greatest(1, count(*) // 1000) AS k, list(score ORDER BY score DESC)[k] AS bar
    FROM dated GROUP BY model_name, review_day),
bars AS (
    SELECT model_name, review_day, lag(bar) OVER by_day AS alert_threshold, lag(k) OVER by_day AS alert_k
    FROM days WINDOW by_day AS (PARTITION BY model_name ORDER BY review_day))
SELECT model_name, event_id, review_day, score, alert_threshold, alert_k,
       row_number() OVER (PARTITION BY model_name, review_day ORDER BY event_id) AS alert_no,
       alert_no <= alert_k AS in_budget
FROM dated JOIN bars USING (model_name, review_day) WHERE score >= alert_threshold"""
