"""DuckDB SQL reference queries for ``plans.upkeep``, excluding newly assigned ids."""

from txnwatch.plans.detection_sql import (
    ALERT_COLUMNS,
    ALL_ALERTS_SQL,
    MINUTE_METRICS_SQL,
    all_alerts_sql,
    to_decimal_sql,
    storable_alerts_sql,
)
from txnwatch.plans.ingest_sql import (
    json_is_number_sql,
    json_is_timestamp_sql,
    parse_json_objects_sql,
)

_VALIDATION_RULES = {
    "transaction_id": ("length(transaction_id) > 64", "too_long"),
    "account_orig": ("length(account_orig) > 32", "too_long"),
    "account_dest": ("length(account_dest) > 32", "too_long"),
    "txn_type": ("length(txn_type) > 16", "too_long"),
    "amount": ("amount IS NULL", "out_of_range"),
    "rule_triggered": ("length(rule_triggered) > 64", "too_long"),
    "risk_score": ("risk_score IS NULL", "out_of_range"),
    "event_time": ("false", ""),
    "detected_at": ("false", ""),
}
_FIRST_VIOLATION_CASES = " ".join(
    f"WHEN (j ->> '{name}') IS NULL THEN ['null_value', '{name}'] "
    f"WHEN {is_invalid} THEN ['{reason}', '{name}']"
    for name, (is_invalid, reason) in _VALIDATION_RULES.items()
)

_VALIDATED_ALERTS = f"""
SELECT *, CASE WHEN j IS NULL OR NOT ({json_is_number_sql("amount")} AND {json_is_number_sql("risk_score")}
    AND {json_is_timestamp_sql("event_time")} AND {json_is_timestamp_sql("detected_at")}) THEN ['unreadable', NULL]
    {_FIRST_VIOLATION_CASES} END AS fault
FROM (
    SELECT *, j ->> 'transaction_id' AS transaction_id, j ->> 'account_orig' AS account_orig,
        j ->> 'account_dest' AS account_dest, j ->> 'txn_type' AS txn_type,
        {to_decimal_sql("j ->> 'amount'", 15)} AS amount, j ->> 'rule_triggered' AS rule_triggered,
        {to_decimal_sql("j ->> 'risk_score'", 5)} AS risk_score,
        TRY_CAST(j ->> 'event_time' AS TIMESTAMP) AS event_time,
        TRY_CAST(j ->> 'detected_at' AS TIMESTAMP) AS detected_at
    FROM ({parse_json_objects_sql("alert_messages")}))
"""

CONFORM_ALERTS_SQL = f"""
SELECT msg_offset, {ALERT_COLUMNS}, detected_at FROM ({_VALIDATED_ALERTS}) WHERE fault IS NULL
"""

ALERT_REJECTS_SQL = f"""
SELECT msg_offset, payload, fault[1] AS reason, fault[2] AS bad_field
FROM ({_VALIDATED_ALERTS}) WHERE fault IS NOT NULL
"""

APPENDED_ALERT_TABLE_SQL = f"""
SELECT {ALERT_COLUMNS}, false AS is_new FROM alert_history
UNION ALL SELECT *, true FROM ({storable_alerts_sql(ALL_ALERTS_SQL)})
"""

MERGED_ALERT_TABLE_SQL = f"""
SELECT {ALERT_COLUMNS}, detected_at, false AS is_new FROM alert_history
UNION ALL SELECT *, true FROM (
    SELECT {ALERT_COLUMNS}, detected_at FROM ({CONFORM_ALERTS_SQL})
    EXCEPT SELECT {ALERT_COLUMNS}, detected_at FROM alert_history)
"""

RECONCILE_ALERT_SINKS_SQL = f"""
WITH topic AS (
    SELECT {ALERT_COLUMNS}, detected_at, count(*) AS sent FROM ({CONFORM_ALERTS_SQL}) GROUP BY ALL
), history AS (
    SELECT {ALERT_COLUMNS}, detected_at, count(*) AS kept FROM alert_history GROUP BY ALL
)
SELECT {ALERT_COLUMNS}, detected_at, coalesce(kept, 0) AS table_count, coalesce(sent, 0) AS topic_count,
    CASE WHEN kept IS NULL THEN 'missing_in_table' WHEN sent IS NULL THEN 'missing_in_topic'
        ELSE 'count_differs' END AS finding
FROM history FULL JOIN topic USING ({ALERT_COLUMNS}, detected_at)
WHERE kept IS DISTINCT FROM sent AND detected_at
    BETWEEN (SELECT min(detected_at) FROM topic) AND (SELECT max(detected_at) FROM history)
"""

DEDUPE_ALERT_HISTORY_SQL = f"""
SELECT id, {ALERT_COLUMNS}, detected_at, count(*) OVER same AS copies,
    max(detected_at) OVER same AS last_detected_at
FROM alert_history WINDOW same AS (PARTITION BY {ALERT_COLUMNS})
QUALIFY row_number() OVER (same ORDER BY detected_at, id) = 1
"""

ALERT_TABLE_LAYOUT_SQL = """
SELECT detected_at::DATE AS detected_day, rule_triggered, count(*) AS alert_count,
    count(DISTINCT account_orig) AS accounts, sum(amount)::DECIMAL(25, 2) AS total_amount,
    min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM alert_history GROUP BY ALL
"""

BACKFILL_ALERT_DAY_SQL = f"""
WITH known AS (SELECT * FROM txn_events WHERE published_at < TIMESTAMP '2026-04-12')
SELECT event_time::DATE AS event_day, * FROM ({all_alerts_sql("known")})
WHERE event_time::DATE <> DATE '2026-04-11'
UNION ALL
SELECT event_time::DATE, * FROM ({ALL_ALERTS_SQL}) WHERE event_time::DATE = DATE '2026-04-11'
"""

MERGE_LATE_METRICS_SQL = f"""
WITH standing AS (
    SELECT * FROM metric_history
    QUALIFY row_number()
        OVER (PARTITION BY window_start, txn_type ORDER BY created_at DESC, id DESC) = 1
), batch AS (
    SELECT * REPLACE ({to_decimal_sql("total_amount", 18)} AS total_amount)
    FROM ({MINUTE_METRICS_SQL}) WHERE length(txn_type) <= 16
)
SELECT window_start, coalesce(s.window_end, b.window_end) AS window_end, txn_type,
    coalesce(s.txn_count, 0) + coalesce(b.txn_count, 0) AS txn_count,
    (coalesce(s.total_amount, 0) + coalesce(b.total_amount, 0))::DECIMAL(18, 2) AS total_amount,
    coalesce(s.fraud_count, 0) + coalesce(b.fraud_count, 0) AS fraud_count,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN b.txn_count IS NULL THEN 'kept'
        ELSE 'updated' END AS action
FROM standing s FULL JOIN batch b USING (window_start, txn_type)
"""

ALERT_RETENTION_SQL = """
SELECT id, if(detected_at < TIMESTAMP '2026-04-03', 'archive', 'table') AS location, * EXCLUDE (id)
FROM alert_history
"""
