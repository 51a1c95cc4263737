"""DuckDB SQL for the rule queries."""

from tillwatch.functions.rules import PATTERNS
from tillwatch.plans.features_sql import EVENTS_WITH_FEATURES
from tillwatch.plans.inputs_sql import STORED_LABEL

_FLAGS = ", ".join(PATTERNS)

EVENTS_WITH_RULE_FLAGS = f"""(
    SELECT event_id, ts, user_id, merchant_id, amount, is_fraud,
           user_txn_count_5m >= 3 AND amount_to_hist_max_ratio < 0.15 AS velocity_attack,
           geo_dist_from_last_km >= 500 AND geo_speed_kmh > 1000 AS geo_impossible,
           amount_zscore > 6 AND amount_to_hist_max_ratio > 3 AS amount_anomaly,
           device_changed = 1 AND (geo_dist_from_last_km >= 500 OR user_txn_count_5m >= 3) AS account_takeover,
           list_where({list(PATTERNS)}, [{_FLAGS}]) AS patterns
    FROM {EVENTS_WITH_FEATURES})"""

RULE_FLAGS = f"SELECT event_id, {_FLAGS} FROM {EVENTS_WITH_RULE_FLAGS}"

RULE_SCORE = f"""
SELECT event_id, len(patterns) / 4 AS score, coalesce(patterns[1], 'legit') AS pattern, {STORED_LABEL} AS is_fraud
FROM {EVENTS_WITH_RULE_FLAGS}"""

RULE_PERFORMANCE = f"""
WITH labelled AS (SELECT * FROM {EVENTS_WITH_RULE_FLAGS} WHERE is_fraud IN (0, 1))
SELECT rule, count(event_id) AS n_flagged, count(*) FILTER (is_fraud = 1) AS n_fraud_caught,
       count(*) FILTER (is_fraud = 1 AND len(patterns) = 1) AS n_fraud_alone,
       n_fraud_caught / greatest(1, n_flagged) AS precision,
       n_fraud_caught / (SELECT greatest(1, sum(is_fraud)) FROM labelled) AS recall
FROM (SELECT unnest({[*PATTERNS, "any"]}) AS rule)
LEFT JOIN (SELECT *, unnest(list_append(patterns, 'any')) AS rule FROM labelled WHERE len(patterns) > 0) USING (rule)
GROUP BY rule"""

FRAUD_EPISODES = f"""
WITH frauds AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > 300 AS after_pause
    FROM {EVENTS_WITH_RULE_FLAGS} WHERE is_fraud = 1),
episodes AS (
    SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, user_id, min(ts) AS start_ts, max(ts) AS end_ts,
           list(amount ORDER BY ts, event_id) AS amounts, list(len(patterns) > 0 ORDER BY ts, event_id) AS flags
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS no FROM frauds)
    GROUP BY user_id, no)
SELECT first_event_id, user_id, start_ts, end_ts, len(amounts) AS n_events, list_sum(amounts) AS amount_sum,
       CAST(list_position(flags, true) AS BIGINT) AS first_flagged_no,
       coalesce(list_sum(amounts[1:coalesce(first_flagged_no - 1, n_events)]), 0) AS amount_before_flag
FROM episodes"""
