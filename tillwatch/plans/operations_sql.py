"""DuckDB SQL for the operational queries."""

from tillwatch.functions.validity import MEASURE_COLUMNS, REQUIRED_COLUMNS
from tillwatch.plans.features_sql import REUSE_DISTANCES
from tillwatch.plans.inputs_sql import CALLS, ENTITY_EVENTS, EVENT_DAY, EVENTS

_FIRST_MISSING = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_COLUMNS
)
_FIRST_NOT_FINITE = ", ".join(
    f"if(NOT isfinite({name}), '{name}', NULL)" for name in MEASURE_COLUMNS
)

EVENT_VALIDATION_RESULTS = f"""
SELECT event_id,
       CASE WHEN missing IS NOT NULL THEN 'missing' WHEN not_finite IS NOT NULL THEN 'not_finite'
            WHEN amount <= -1 THEN 'bad_amount' ELSE 'ok' END AS status,
       coalesce(missing, not_finite, if(amount <= -1, 'amount', NULL)) AS bad_column,
       coalesce(is_fraud IN (0, 1), false) AS labelled, count(*) AS n_copies
FROM (SELECT *, coalesce({_FIRST_MISSING}) AS missing, coalesce({_FIRST_NOT_FINITE}) AS not_finite FROM card_txns)
GROUP BY ALL"""

SERVING_PROBES = f"""
SELECT * EXCLUDE (n)
FROM (SELECT *, row_number() OVER (ORDER BY event_id) - 1 AS arrival_no, count(*) OVER () AS n FROM {EVENTS})
WHERE arrival_no >= 2 * n // 25 AND arrival_no < 2 * n // 25 + greatest(1, n // 250)"""

INGEST_STATS = f"""
SELECT (SELECT count(*) FROM card_txns) AS n_rows_read,
       (SELECT count(*) - count(DISTINCT event_id) FROM card_txns) AS n_repeats,
       (SELECT count(DISTINCT event_id) FROM card_txns) - count(*) AS n_rejected,
       count(*) AS n_events, count(*) FILTER (is_fraud = 1) AS n_fraud, n_fraud / greatest(1, n_events) AS fraud_rate,
       count(DISTINCT user_id) AS n_tracked_users, count(DISTINCT merchant_id) AS n_tracked_merchants
FROM {EVENTS}"""

CHUNK_PROGRESS = f"""
SELECT chunk_rows, (position - 1) // chunk_rows AS chunk_no, count(*) AS n_events, max(event_id) AS last_event_id,
       max(position) AS events_so_far, max(frauds) AS fraud_so_far, max(users) AS users_so_far
FROM (
    SELECT event_id, count(*) OVER so_far AS position, count(*) FILTER (is_fraud = 1) OVER so_far AS frauds,
           count(DISTINCT user_id) OVER so_far AS users, unnest([250000, 1000]) AS chunk_rows
    FROM {EVENTS} WINDOW so_far AS (ORDER BY event_id))
GROUP BY chunk_rows, chunk_no"""

EVENTS_WITH_LATENESS = (
    f"(SELECT *, max(ts) OVER (ORDER BY event_id) - ts AS lateness FROM {EVENTS})"
)

LATENESS_PROFILE = f"""
SELECT bound_sec, n_events, count(event_id) AS n_late, count(*) FILTER (is_fraud = 1) AS n_late_fraud,
       n_late / greatest(1, n_events) AS late_share
FROM (SELECT unnest([1, 60, 300, 600, 3600, 86400]) AS bound_sec, count(*) AS n_events FROM {EVENTS})
LEFT JOIN {EVENTS_WITH_LATENESS} ON lateness >= bound_sec
GROUP BY bound_sec, n_events"""

ENTITY_CAP_MISSES = f"""
SELECT entity, max_entities, count(event_id) FILTER (distance IS NULL) AS n_first,
       count(*) FILTER (distance >= max_entities) AS n_forgotten,
       count(*) FILTER (distance < max_entities) AS n_remembered, least(max_entities, n_first) AS n_tracked
FROM (SELECT entity, unnest([50, 1000, 250000]) AS max_entities FROM (VALUES ('user'), ('merchant')) kinds(entity))
LEFT JOIN {REUSE_DISTANCES} USING (entity)
GROUP BY entity, max_entities"""

TRACKED_ENTITIES = f"""
WITH visits AS (
    SELECT entity, entity_id, depth, {EVENT_DAY} AS seen_on, count(*) AS n FROM {ENTITY_EVENTS} GROUP BY ALL)
SELECT entity, event_day, count(*) FILTER (last_day = event_day) AS n_active,
       count(*) FILTER (first_day = event_day) AS n_new, count(*) AS n_tracked,
       CAST(sum(least(n, depth)) AS BIGINT) AS n_entries
FROM (
    SELECT entity, entity_id, depth, event_day, min(seen_on) AS first_day, max(seen_on) AS last_day, sum(n) AS n
    FROM (SELECT DISTINCT seen_on AS event_day FROM visits) JOIN visits ON seen_on <= event_day
    GROUP BY ALL)
GROUP BY entity, event_day"""

LATENCY_PERCENTILES = f"""
SELECT count(*) AS n_calls,
       quantile_cont(feat_ms, 0.5) AS feat_p50_ms, quantile_cont(feat_ms, 0.99) AS feat_p99_ms,
       quantile_cont(score_ms, 0.5) AS score_p50_ms, quantile_cont(score_ms, 0.99) AS score_p99_ms,
       quantile_cont(e2e_ms, 0.5) AS e2e_p50_ms, quantile_cont(e2e_ms, 0.99) AS e2e_p99_ms,
       if(sum(e2e_ms) > 0, 1000 * count(*) / sum(e2e_ms), CAST('NaN' AS DOUBLE)) AS throughput_eps,
       coalesce(e2e_p99_ms < 25 AND isfinite(throughput_eps) AND throughput_eps > 1000, false) AS within_budget
FROM {CALLS}"""

SCALING_REPORT = """
SELECT *, 1e9 / nullif(max(events_per_sec) OVER (), 0) / 3600 AS hours_per_billion,
       hours_per_billion / 32 AS hours_32_shards
FROM (
    SELECT run_id, n_events AS events, round_even(runs.elapsed_sec, 2) AS elapsed_sec,
           CAST(round_even(n_events / runs.elapsed_sec, 0) AS BIGINT) AS events_per_sec,
           round_even(rss_mb, 1) AS rss_mb,
           round_even(1e2 * n_fraud / n_events, 3) AS fraud_rate_pct, n_tracked_users AS users_tracked
    FROM ingest_runs runs WHERE n_events > 0 AND isfinite(runs.elapsed_sec) AND runs.elapsed_sec > 0)"""
