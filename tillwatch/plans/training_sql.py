"""DuckDB SQL for the train/test split, class weight and feature drift queries."""

from tillwatch.plans.features_sql import FEATURE_COLUMNS, OFFLINE_TABLE
from tillwatch.plans.inputs_sql import (
    EVENT_DAY,
    LABELLED_EVENTS,
    STORED_LABEL,
    exact_quantiles,
)

_SPLIT_TIME = (
    f"(SELECT quantile FROM {exact_quantiles(LABELLED_EVENTS, 'ts', 4)} WHERE step = 3)"
)

TIME_SPLIT = f"""
SELECT event_id, ts, {STORED_LABEL} AS is_fraud, if(ts <= {_SPLIT_TIME}, 'train', 'test') AS split
FROM {LABELLED_EVENTS}"""

SPLIT_COUNTS = f"""
SELECT {_SPLIT_TIME} AS ts_split,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       count(*) FILTER (split = 'train' AND is_fraud = 1) AS train_fraud,
       count(*) FILTER (split = 'test' AND is_fraud = 1) AS test_fraud
FROM ({TIME_SPLIT})"""

SPLIT_CANDIDATES = f"""
SELECT step AS percent, quantile AS ts_quantile, count(*) AS n_at_or_below
FROM {exact_quantiles(LABELLED_EVENTS, "ts", 100)} JOIN {LABELLED_EVENTS} ON ts <= quantile
GROUP BY ALL"""

CLASS_WEIGHTS = f"""
SELECT event_id, is_fraud, n / (2 * if(is_fraud = 1, frauds, greatest(1, n - frauds))) AS weight
FROM (
    SELECT *, count(*) OVER () AS n, greatest(1, count(*) FILTER (is_fraud = 1) OVER ()) AS frauds
    FROM ({TIME_SPLIT}) WHERE split = 'train')"""

FEATURE_DRIFT = f"""
WITH stacked AS (
    SELECT *, ts > {_SPLIT_TIME} AS is_monitored
    FROM (UNPIVOT ({OFFLINE_TABLE}) ON {FEATURE_COLUMNS} INTO NAME feature VALUE value)),
sorted AS (
    SELECT feature, list_sort(list(value)) AS baseline, len(baseline) AS n_train
    FROM stacked WHERE NOT is_monitored AND is_fraud IS NOT NULL GROUP BY feature),
profile AS (
    SELECT feature, n_train,
           list_distinct(list_transform(range(1, 10), lambda i: baseline[i * (n_train - 1) // 10 + 1])) AS edges
    FROM sorted),
binned AS (
    SELECT feature, if(is_monitored, {EVENT_DAY}, NULL) AS event_day,
           list(len(list_filter(edges, lambda edge: edge < value))) AS bins
    FROM stacked JOIN profile USING (feature) WHERE is_monitored OR is_fraud IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT feature, event_day, n_train, CAST(len(edges) + 1 AS INTEGER) AS n_bins, len(bins) AS n_rows, bin,
           greatest(1e-6, len(list_filter(bins, lambda own: own = bin)) / n_rows) AS share
    FROM binned JOIN (SELECT *, unnest(range(len(edges) + 1)) AS bin FROM profile) USING (feature))
SELECT feature, q.event_day, q.n_train, q.n_bins, q.n_rows, sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM shares q JOIN shares p USING (feature, bin) WHERE q.event_day IS NOT NULL AND p.event_day IS NULL GROUP BY ALL"""
