"""DuckDB SQL reference queries for the final results of ``plans.streams``."""

from txnwatch.jobs.dashboard import LABELS
from txnwatch.plans import reporting_sql
from txnwatch.plans.detection_sql import (
    DRAIN_ACCOUNT_ALERTS_SQL,
    HIGH_AMOUNT_ALERTS_SQL,
    OUTFLOW_PREDICATE,
    RAPID_FIRE_ALERTS_SQL,
    DISTINCT_TRANSACTIONS,
    TYPE_PATTERN_ALERTS_SQL,
    all_alerts_sql,
    to_decimal_sql,
    closed_windows_sql,
    metrics_sql,
    storable_alerts_sql,
)
from txnwatch.plans.ingest_sql import JSON_DECODE_SQL
from txnwatch.plans.reporting_sql import DASHBOARD_REFRESH_SQL
from txnwatch.plans.upkeep_sql import CONFORM_ALERTS_SQL


def _stored_metrics_sql(events: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({to_decimal_sql("total_amount", 18)} AS total_amount)
        FROM ({closed_windows_sql(metrics_sql(events), 60, events)}))
    WHERE length(txn_type) <= 16 AND total_amount IS NOT NULL AND fraud_count IS NOT NULL"""


_DETECTION_CTES = f"""
WITH decoded AS MATERIALIZED ({JSON_DECODE_SQL}),
    raised AS MATERIALIZED ({all_alerts_sql("decoded", closed_only=True)})
"""

DETECT_FRAUD_SQL = f"{_DETECTION_CTES} {storable_alerts_sql('FROM raised')}"

DETECT_FRAUD_RESTART_SQL = f"""
{_DETECTION_CTES}
SELECT sink, label, count(*) AS row_count, sum(amount) AS total_amount
FROM (
    SELECT 'alert_topic' AS sink, rule_triggered AS label, amount FROM raised
    UNION ALL SELECT 'alert_table', rule_triggered, amount FROM ({storable_alerts_sql("FROM raised")})
    UNION ALL SELECT 'metric_table', txn_type, total_amount FROM ({_stored_metrics_sql("decoded")}))
GROUP BY ALL
"""

STORE_MINUTE_METRICS_SQL = _stored_metrics_sql("txn_events")
STREAM_HIGH_AMOUNT_SQL = HIGH_AMOUNT_ALERTS_SQL
STREAM_RAPID_FIRE_SQL = closed_windows_sql(RAPID_FIRE_ALERTS_SQL, 60, "txn_events")
STREAM_DRAIN_ACCOUNT_SQL = closed_windows_sql(
    DRAIN_ACCOUNT_ALERTS_SQL, 600, "txn_events"
)
STREAM_TYPE_PATTERN_SQL = TYPE_PATTERN_ALERTS_SQL
STREAM_ALL_ALERTS_SQL = all_alerts_sql("txn_events", closed_only=True)

STREAM_LATE_METRICS_SQL = f"""
WITH first_watermark AS (
    SELECT max(event_time) - INTERVAL 5 SECOND AS mark
    FROM txn_events WHERE published_at < TIMESTAMP '2026-04-11'
), in_time AS (
    SELECT * FROM txn_events
    WHERE published_at < TIMESTAMP '2026-04-11' OR coalesce(
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE > (FROM first_watermark), true)
)
{closed_windows_sql(metrics_sql("in_time"), 60, "txn_events")}
"""

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM txn_events"

STREAM_ALERT_TOTALS_SQL = f"""
SELECT account_orig, count(*) AS alert_count,
    count(*) FILTER (rule_triggered = 'HIGH_AMOUNT') AS high_amount_alerts,
    count(*) FILTER (rule_triggered = 'DRAIN_ACCOUNT') AS drain_account_alerts,
    sum(amount)::DECIMAL(25, 2) AS total_amount, max(risk_score) AS max_risk,
    max(detected_at) AS last_detected_at
FROM ({CONFORM_ALERTS_SQL}) GROUP BY account_orig
"""

STREAM_DASHBOARD_SQL = DASHBOARD_REFRESH_SQL

STREAM_ACCOUNT_STATE_SQL = f"""
SELECT name_orig, count(*) OVER sender AS txn_count,
    coalesce(sum(amount) FILTER ({OUTFLOW_PREDICATE}) OVER sender, 0) AS outflow,
    min(event_time) OVER sender AS first_time, event_time AS last_time,
    transaction_id AS last_transaction_id, new_balance_orig AS last_balance
FROM {DISTINCT_TRANSACTIONS} WHERE name_orig IS NOT NULL AND event_time IS NOT NULL
WINDOW sender AS (PARTITION BY name_orig)
QUALIFY row_number() OVER (sender ORDER BY event_time DESC, transaction_id DESC) = 1
"""

STREAM_WATCHLIST_HITS_SQL = """
SELECT transaction_id, name_orig, name_dest, amount, event_time, prior_alerts, last_alert_at
FROM txn_events JOIN (
    SELECT account_dest, count(*) AS prior_alerts, max(detected_at) AS last_alert_at
    FROM alert_history WHERE rule_triggered = 'TYPE_PATTERN' AND account_dest <> '' GROUP BY ALL
) ON name_dest = account_dest
WHERE txn_type = 'TRANSFER'
"""

STREAM_ALERT_COOLDOWN_SQL = """
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT id, account_orig, rule_triggered, detected_at,
        row_number() OVER (PARTITION BY account_orig, rule_triggered ORDER BY detected_at, id)
            AS place,
        1 + count(*) OVER (PARTITION BY account_orig, rule_triggered ORDER BY epoch_ms(detected_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 599999 FOLLOWING) AS place_after_pause
    FROM alert_history
), sent AS (
    SELECT *, 0::BIGINT AS held_before FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*, p.place - s.place - 1
    FROM sent s JOIN placed p ON p.account_orig = s.account_orig
        AND p.rule_triggered = s.rule_triggered AND p.place = s.place_after_pause
)
SELECT id, account_orig, rule_triggered, detected_at, held_before FROM sent
"""

# Maps each dashboard table to its query and the expression that ranks its rows.
_PANEL_SPECS = {
    "headline": (DASHBOARD_REFRESH_SQL, "1"),
    "alerts_by_rule": (
        reporting_sql.ALERTS_BY_RULE_SQL,
        "rank() OVER (ORDER BY rule_triggered)",
    ),
    "avg_risk_by_rule": (reporting_sql.AVG_RISK_BY_RULE_SQL, "place"),
    "alerts_over_time": (
        reporting_sql.ALERTS_OVER_TIME_SQL,
        "rank() OVER (ORDER BY detected_minute, rule_triggered)",
    ),
    "top_flagged_accounts": (reporting_sql.TOP_FLAGGED_ACCOUNTS_SQL, "place"),
    "recent_alerts": (reporting_sql.RECENT_ALERTS_SQL, "place"),
}
_PANEL_CELLS = " UNION ALL ".join(
    f"""SELECT {panel} AS panel, ({rank_expr})::BIGINT AS place, '{label}' AS label,
        typeof({column}) AS kind, {column}::VARCHAR AS shown FROM ({query})"""
    for name, (query, rank_expr) in _PANEL_SPECS.items()
    for column, (panel, label) in LABELS[name].items()
)

DASHBOARD_AUTO_REFRESH_SQL = " UNION ALL ".join(
    f"""(WITH delivered AS (FROM alert_history WHERE detected_at < TIMESTAMP '{cutoff}')
    SELECT {batch_number} AS delivery, panel, place, label,
        CASE WHEN kind = 'VARCHAR' THEN shown END AS text_value,
        CASE WHEN kind NOT IN ('VARCHAR', 'TIMESTAMP') THEN shown::DECIMAL(25, 2) END
            AS number_value,
        CASE WHEN kind = 'TIMESTAMP' THEN shown::TIMESTAMP END AS time_value
    FROM ({_PANEL_CELLS.replace("alert_history", "delivered")}))"""
    for batch_number, cutoff in enumerate(
        ["2026-04-03", "2026-04-05", "infinity"], start=1
    )
)
