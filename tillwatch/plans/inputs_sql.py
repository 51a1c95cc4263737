"""DuckDB SQL for the valid, deduplicated rows of each table. Each table is a view of the same name."""

IS_VALID_PAYMENT = """coalesce(
    amount > -1 AND isfinite(amount) AND isfinite(ts) AND isfinite(lat) AND isfinite(lon)
    AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND device_id IS NOT NULL, false)"""

STORED_LABEL = "CAST(CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS TINYINT)"

EVENT_DAY = "DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)"

HOUR_START = "3600 * CAST(floor(ts / 3600) AS BIGINT)"

EVENTS = f"(SELECT DISTINCT * FROM card_txns WHERE {IS_VALID_PAYMENT})"

LABELLED_EVENTS = f"(SELECT * FROM {EVENTS} WHERE is_fraud IN (0, 1))"

ENTITY_EVENTS = f"""(
    SELECT 'user' AS entity, user_id AS entity_id, 64 AS depth, * FROM {EVENTS}
    UNION ALL
    SELECT 'merchant', merchant_id, 128, * FROM {EVENTS})"""

REQUESTS = f"(SELECT DISTINCT * FROM auth_requests WHERE {IS_VALID_PAYMENT})"

SCORES = "(SELECT DISTINCT * FROM score_log WHERE is_fraud IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)"

CALLS = """(
    SELECT DISTINCT *, feat_ms + score_ms AS e2e_ms FROM latency_log
    WHERE isfinite(feat_ms) AND isfinite(score_ms) AND feat_ms >= 0 AND score_ms >= 0)"""


def exact_quantiles(relation: str, value_col: str, parts: int, key: str = "0") -> str:
    """Build SQL for the interpolated `quantile` of `value_col` per `key`, at each `step` from 0 to `parts`."""
    return f"""(
    SELECT key, step, low + (coalesce(high, low) - low) * (scaled % {parts} / {parts}) AS quantile
    FROM (
        SELECT key, CAST(step AS INTEGER) AS step, step * (len(sorted) - 1) AS scaled,
               sorted[scaled // {parts} + 1] AS low, sorted[scaled // {parts} + 2] AS high
        FROM (
            SELECT *, unnest(range({parts} + 1)) AS step
            FROM (SELECT {key} AS key, list_sort(list(CAST({value_col} AS DOUBLE))) AS sorted FROM {relation} GROUP BY 1))))"""
