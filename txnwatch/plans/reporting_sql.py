"""DuckDB SQL reference queries for ``plans.reporting``."""

from txnwatch.plans.detection_sql import mean_risk_sql

DASHBOARD_REFRESH_SQL = """
SELECT count(*) AS total_alerts,
    CASE WHEN count(*) >= 10000 THEN 'red' WHEN count(*) >= 1000 THEN 'yellow' ELSE 'green' END
        AS severity,
    sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (rule_triggered = 'HIGH_AMOUNT') AS high_amount_alerts,
    count(*) FILTER (rule_triggered = 'DRAIN_ACCOUNT') AS drain_account_alerts
FROM alert_history
"""

ALERTS_BY_RULE_SQL = """
SELECT rule_triggered, count(*) AS alert_count FROM alert_history GROUP BY ALL
"""

AVG_RISK_BY_RULE_SQL = f"""
SELECT *,
    CASE WHEN avg_risk >= 80 THEN 'red' WHEN avg_risk >= 50 THEN 'orange' ELSE 'green' END
        AS severity,
    row_number() OVER (ORDER BY avg_risk DESC, rule_triggered)::INTEGER AS place
FROM (SELECT rule_triggered, {mean_risk_sql()} AS avg_risk FROM alert_history GROUP BY rule_triggered)
"""

ALERTS_OVER_TIME_SQL = """
SELECT date_trunc('minute', detected_at) AS detected_minute, rule_triggered, count(*) AS alert_count
FROM alert_history GROUP BY ALL ORDER BY detected_minute
"""

TOP_FLAGGED_ACCOUNTS_SQL = """
SELECT account_orig, count(*) AS alert_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
    max(risk_score) AS max_risk,
    row_number() OVER (ORDER BY count(*) DESC, account_orig)::INTEGER AS place
FROM alert_history GROUP BY account_orig QUALIFY place <= 20
"""

RECENT_ALERTS_SQL = """
SELECT id, row_number() OVER (ORDER BY detected_at DESC, id DESC)::INTEGER AS place, detected_at,
    rule_triggered, account_orig, account_dest, txn_type, amount, risk_score
FROM alert_history QUALIFY place <= 50
"""

DASHBOARD_LAST_DAY_SQL = f"""
SELECT rule_triggered, count(*) FILTER (days_ago = 0) AS alert_count,
    count(DISTINCT account_orig) FILTER (days_ago = 0) AS accounts,
    (sum(amount) FILTER (days_ago = 0))::DECIMAL(25, 2) AS total_amount,
    {mean_risk_sql("days_ago = 0")} AS avg_risk, count(*) FILTER (days_ago = 1) AS previous_count
FROM (
    SELECT *, (epoch_ms(max(detected_at) OVER ()) - epoch_ms(detected_at)) // 86400000 AS days_ago
    FROM alert_history)
WHERE days_ago <= 1 GROUP BY rule_triggered
"""

DETECTION_LATENCY_SQL = """
SELECT detected_day, rule_triggered, n AS alert_count, ms[(50 * n + 99) // 100] AS p50_ms,
    ms[(95 * n + 99) // 100] AS p95_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM (
    SELECT detected_at::DATE AS detected_day, rule_triggered, count(*) AS n,
        list_sort(list(epoch_ms(detected_at) - epoch_ms(event_time))) AS ms
    FROM alert_history GROUP BY ALL)
"""

ALERT_CASES_SQL = """
WITH marked AS (
    SELECT *, coalesce(event_time > INTERVAL 10 MINUTE
        + lag(event_time) OVER (PARTITION BY account_orig ORDER BY event_time, id), true) AS opens
    FROM alert_history
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY account_orig ORDER BY event_time, id) AS number
    FROM marked
)
SELECT account_orig, min(event_time) AS case_start, max(event_time) AS case_end,
    count(*) AS alert_count, count(DISTINCT rule_triggered) AS rule_count,
    count(DISTINCT transaction_id) AS txn_count, max(risk_score) AS max_risk,
    min(detected_at) AS first_detected_at
FROM numbered GROUP BY account_orig, number
"""

METRIC_ROLLUP_SQL = """
SELECT grain, period_start, grouping(txn_type) = 1 AS all_types, txn_type, count(*) AS txn_count,
    sum(amount) AS total_amount, sum(is_fraud)::BIGINT AS fraud_count,
    sum(is_fraud) / count(*) AS fraud_rate
FROM (
    SELECT *, unnest(['hour', 'day', 'total']) AS grain,
        unnest([date_trunc('hour', event_time), date_trunc('day', event_time), NULL])
            AS period_start
    FROM txn_events WHERE event_time IS NOT NULL)
GROUP BY GROUPING SETS ((grain, period_start), (grain, period_start, txn_type))
"""

METRIC_TREND_SQL = """
WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS window_start, txn_type, count(*) AS txn_count,
        count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM txn_events WHERE event_time IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(txn_count) OVER last_hour, 0)::BIGINT AS prior_count,
        coalesce(sum(fraud_count) OVER last_hour, 0)::BIGINT AS prior_frauds
    FROM minutes
    WINDOW last_hour AS (PARTITION BY txn_type ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT *, txn_count * 60 / nullif(prior_count, 0) AS volume_ratio FROM compared
"""
