"""DuckDB reference SQL for the evaluation queries."""

from tillwatch.plans.inputs_sql import EVENT_DAY, SCORES, exact_quantiles
from tillwatch.plans.operations_sql import INGEST_STATS, LATENCY_PERCENTILES


def _ranked_sql(scores: str = SCORES, keys: str = "model_name") -> str:
    return f"""(
    SELECT *, row_number() OVER in_order AS rank, count(*) FILTER (is_fraud = 1) OVER in_order AS caught,
           avg(is_fraud) OVER (PARTITION BY {keys} ORDER BY score DESC) AS precision_from_here,
           count(*) FILTER (is_fraud = 0) OVER (PARTITION BY {keys} ORDER BY score)
               - count(*) FILTER (is_fraud = 0) OVER (PARTITION BY {keys}, score) / 2 AS honest_beaten,
           count(*) OVER whole AS n, count(*) FILTER (is_fraud = 1) OVER whole AS frauds,
           greatest(1, count(*) OVER whole // 1000) AS alert_k
    FROM {scores}
    WINDOW whole AS (PARTITION BY {keys}), in_order AS (PARTITION BY {keys} ORDER BY score DESC, event_id))"""


def build_metrics_sql(scores: str, keys: str) -> str:
    """Build SQL for the ranking metrics of `scores` per `keys` group, computing AUCs as averages over fraud rows."""
    return f"""
SELECT {keys}, n AS n_rows, frauds AS fraud_total,
       coalesce(avg(precision_from_here) FILTER (is_fraud = 1), 0) AS pr_auc,
       avg(honest_beaten) FILTER (is_fraud = 1) / nullif(n - frauds, 0) AS roc_auc,
       frauds / n AS baseline_pr_auc,
       if(frauds > 0, pr_auc / baseline_pr_auc, CAST('Infinity' AS DOUBLE)) AS lift_over_baseline,
       alert_k, max(caught) FILTER (rank = alert_k) AS fraud_caught,
       fraud_caught / alert_k AS alert_precision, fraud_caught / greatest(1, frauds) AS alert_recall,
       CAST(max(score) FILTER (rank = alert_k) AS DOUBLE) AS alert_threshold
FROM {_ranked_sql(scores, keys)}
GROUP BY {keys}, n, frauds, alert_k"""


MODEL_METRICS = build_metrics_sql(SCORES, "model_name")

_DATED_SCORES = f"(SELECT *, {EVENT_DAY} AS event_day FROM {SCORES} WHERE isfinite(ts))"

DAILY_METRICS = f"SELECT * EXCLUDE (lift_over_baseline) FROM ({build_metrics_sql(_DATED_SCORES, 'model_name, event_day')})"

AVERAGE_PRECISION = f"SELECT model_name, pr_auc, baseline_pr_auc, lift_over_baseline FROM ({MODEL_METRICS})"

ROC_AUC = f"SELECT model_name, fraud_total AS n_fraud, n_rows - fraud_total AS n_legit, roc_auc FROM ({MODEL_METRICS})"

DASHBOARD_HEADLINE = f"""
WITH latency AS ({LATENCY_PERCENTILES})
SELECT model_name, (SELECT n_events FROM ({INGEST_STATS})) AS n_events, (SELECT e2e_p50_ms FROM latency) AS e2e_p50_ms,
       (SELECT e2e_p99_ms FROM latency) AS e2e_p99_ms, (SELECT throughput_eps FROM latency) AS throughput_eps,
       pr_auc, lift_over_baseline, roc_auc, 100 * alert_precision AS alert_precision_pct,
       100 * fraud_caught / greatest(1, fraud_total) AS caught_pct
FROM ({MODEL_METRICS})"""

THRESHOLD_TABLE = f"""
SELECT model_name, score AS threshold, count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       max(caught) AS tp, max(rank) - tp AS fp, frauds - tp AS fn, n - frauds - fp AS tn
FROM {_ranked_sql()} GROUP BY model_name, score, n, frauds"""

PR_CURVE = f"""
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no, threshold,
       tp / greatest(1, tp + fn) AS recall, tp / (tp + fp) AS precision
FROM ({THRESHOLD_TABLE})
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 1 FROM {SCORES}"""

PRECISION_AT_K = f"""
SELECT model_name, requested_k, least(requested_k, n) AS k,
       coalesce(min(score) FILTER (rank <= requested_k), 1) AS threshold,
       count(*) FILTER (rank <= requested_k AND is_fraud = 1) / greatest(1, k) AS precision,
       count(*) FILTER (rank <= requested_k AND is_fraud = 1) / greatest(1, frauds) AS recall,
       count(*) FILTER (rank <= requested_k AND is_fraud = 1) AS n_fraud_caught, frauds AS n_fraud_total
FROM (SELECT *, unnest([0, 10, 100, 1000, 10000]) AS requested_k FROM {_ranked_sql()})
GROUP BY model_name, requested_k, n, frauds"""

ALERT_QUEUE = f"SELECT model_name, rank, event_id, score, is_fraud, alert_k FROM {_ranked_sql()} WHERE rank <= alert_k"

CALIBRATION = f"""
WITH edges AS (
    SELECT key AS model_name,
           if(len(q) >= 3, q[2:-2], list_transform(range(1, 10), lambda i: q[1] + i * ((q[-1] + 1e-9 - q[1]) / 10)))
               AS inner_edges
    FROM (
        SELECT key, list_sort(list(DISTINCT quantile)) AS q
        FROM {exact_quantiles(SCORES, "score", 10, "model_name")} GROUP BY key))
SELECT model_name, CAST(len(list_filter(inner_edges, lambda edge: edge <= CAST(score AS DOUBLE))) AS INTEGER) AS bin_no,
       count(*) AS n_rows, avg(CAST(score AS DOUBLE)) AS mean_pred, avg(is_fraud) AS frac_pos
FROM {SCORES} JOIN edges USING (model_name)
GROUP BY ALL"""

CLASS_SEPARATION = f"""
SELECT model_name, count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
       avg(CAST(score AS DOUBLE)) FILTER (is_fraud = 1) AS mean_fraud_score,
       avg(CAST(score AS DOUBLE)) FILTER (is_fraud = 0) AS mean_legit_score,
       mean_fraud_score / nullif(mean_legit_score, 0) AS score_ratio
FROM {SCORES} GROUP BY model_name"""

QUALITY_GATE = f"""
SELECT model_name, fraud_total >= 20 AS enough_fraud, pr_auc > 10 * baseline_pr_auc AS lift_ok,
       pr_auc > 0.30 AS pr_auc_ok, coalesce(roc_auc > 0.90, false) AS roc_auc_ok, alert_precision > 0.5 AS alerts_ok,
       coalesce(mean_fraud_score > 5 * mean_legit_score, false) AS separation_ok,
       enough_fraud AND lift_ok AND pr_auc_ok AND roc_auc_ok AND alerts_ok AND separation_ok AS passed
FROM ({MODEL_METRICS}) JOIN ({CLASS_SEPARATION}) USING (model_name)"""

SCORE_HISTOGRAM = f"""
SELECT model_name, bin_no, bin_no / 59 AS bin_low, (bin_no + 1) / 59 AS bin_high,
       count(*) FILTER (is_fraud = 0) AS n_legit, count(*) FILTER (is_fraud = 1) AS n_fraud
FROM (SELECT model_name, CAST(unnest(range(59)) AS INTEGER) AS bin_no FROM (SELECT DISTINCT model_name FROM {SCORES}))
LEFT JOIN (SELECT *, CAST(least(58, floor(59 * CAST(score AS DOUBLE))) AS INTEGER) AS bin_no FROM {SCORES})
    USING (model_name, bin_no)
GROUP BY model_name, bin_no"""

BUDGET_CURVE = f"""
SELECT model_name, rank AS k, caught AS n_fraud_caught, caught / rank AS precision, 100 * rank / n AS budget_pct
FROM {_ranked_sql()}
WHERE list_contains(list_transform(range(40), lambda i: 1 + i * (least(n, 20000) - 1) // 39), rank)"""

GAIN_CURVE = f"""
SELECT model_name, rank, event_id, caught AS n_fraud_caught, 100 * rank / n AS reviewed_pct,
       100 * caught / greatest(1, frauds) AS caught_pct
FROM {_ranked_sql()}"""
