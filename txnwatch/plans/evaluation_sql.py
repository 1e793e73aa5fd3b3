"""DuckDB SQL reference queries for ``plans.evaluation``, evaluating each setting independently."""

from collections.abc import Iterable

from txnwatch.plans.detection_sql import (
    ALL_ALERTS_SQL,
    FLAGGED_TRANSACTIONS_SQL,
    OUTFLOW_PREDICATE,
    DISTINCT_TRANSACTIONS,
    drain_windows,
    alert_keys_sql,
    sliding_windows_sql,
    pairs_sql,
    rapid_windows,
)


def _union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


_TRANSACTIONS_WITH_RULES = f"""(
SELECT t.*, coalesce(rules, []) AS rules FROM {DISTINCT_TRANSACTIONS} t LEFT JOIN (
    SELECT transaction_id, list(rule_triggered) AS rules
    FROM ({FLAGGED_TRANSACTIONS_SQL}) GROUP BY ALL
) USING (transaction_id))"""

_DETECTOR_PREDICATES = {
    "HIGH_AMOUNT": "list_contains(rules, 'HIGH_AMOUNT')",
    "RAPID_FIRE": "list_contains(rules, 'RAPID_FIRE')",
    "DRAIN_ACCOUNT": "list_contains(rules, 'DRAIN_ACCOUNT')",
    "TYPE_PATTERN": "list_contains(rules, 'TYPE_PATTERN')",
    "ANY_RULE": "len(rules) > 0",
    "SOURCE_FLAG": "is_flagged_fraud IS NOT DISTINCT FROM 1",
}


def _confusion_matrix_sql(detector: str) -> str:
    return f"""
    SELECT '{detector}' AS detector,
        count(*) FILTER (hit AND is_fraud = 1) AS true_positives,
        count(*) FILTER (hit AND is_fraud = 0) AS false_positives,
        count(*) FILTER (NOT hit AND is_fraud = 1) AS false_negatives,
        count(*) FILTER (NOT hit AND is_fraud = 0) AS true_negatives
    FROM (SELECT is_fraud, {_DETECTOR_PREDICATES[detector]} AS hit FROM judged)"""


RULE_PRECISION_RECALL_SQL = f"""
WITH judged AS MATERIALIZED {_TRANSACTIONS_WITH_RULES}
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM ({_union_all(map(_confusion_matrix_sql, _DETECTOR_PREDICATES))})
"""

RULE_OVERLAP_SQL = f"""
SELECT {_DETECTOR_PREDICATES["HIGH_AMOUNT"]} AS high_amount, {_DETECTOR_PREDICATES["RAPID_FIRE"]} AS rapid_fire,
    {_DETECTOR_PREDICATES["DRAIN_ACCOUNT"]} AS drain_account, {_DETECTOR_PREDICATES["TYPE_PATTERN"]} AS type_pattern,
    count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    coalesce(sum(amount), 0) AS total_amount,
    coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM {_TRANSACTIONS_WITH_RULES} GROUP BY ALL
"""

MISSED_FRAUD_SQL = f"""
SELECT m.transaction_id, m.txn_type, m.amount, m.name_orig, m.name_dest, m.event_time,
    max(a.event_time) AS last_alert_time
FROM {_TRANSACTIONS_WITH_RULES} m
LEFT JOIN ({ALL_ALERTS_SQL}) a ON a.account_orig = m.name_orig AND a.event_time <= m.event_time
WHERE m.is_fraud = 1 AND len(m.rules) = 0 GROUP BY ALL
"""

HIGH_AMOUNT_SWEEP_SQL = f"""
SELECT txn_type, threshold, count(*) FILTER (amount > threshold) AS flagged,
    count(*) FILTER (amount > threshold AND is_fraud = 1) AS frauds_caught,
    coalesce(sum(amount) FILTER (amount > threshold AND is_fraud = 1), 0) AS fraud_amount_caught,
    frauds_caught / nullif(flagged, 0) AS "precision",
    frauds_caught / nullif(count(*) FILTER (is_fraud = 1), 0) AS recall
FROM (
    SELECT txn_type, unnest(range(0, 1000001, 10000)) AS threshold
    FROM (VALUES ('TRANSFER'), ('CASH_OUT')) kinds(txn_type)
) LEFT JOIN (SELECT * FROM {DISTINCT_TRANSACTIONS} WHERE is_fraud IN (0, 1)) USING (txn_type)
GROUP BY txn_type, threshold
"""


def _rapid_fire_backtest_sql(seconds: int, limit: int) -> str:
    return f"""
    SELECT {seconds} AS window_seconds, {limit} AS count_limit,
        count(DISTINCT row(name_orig, window_start)) AS alert_count,
        count(DISTINCT row(name_orig)) AS accounts, count(DISTINCT transaction_id) AS flagged,
        count(DISTINCT transaction_id) FILTER (is_fraud = 1) AS frauds_caught
    FROM (
        SELECT name_orig, window_start, transaction_id, is_fraud
        FROM {sliding_windows_sql("txn_events", seconds, 10)}
        QUALIFY count(*) OVER (PARTITION BY name_orig, window_start) > {limit})"""


RAPID_FIRE_SWEEP_SQL = _union_all(
    _rapid_fire_backtest_sql(seconds, limit)
    for seconds in (30, 60, 120)
    for limit in (2, 3, 4, 5, 8)
)


def _drain_backtest_sql(balance_col: str, percent: int) -> str:
    return f"""
    SELECT '{balance_col}' AS basis, {percent} AS share_percent, count(*) AS alert_count,
        count(DISTINCT row(name_orig)) AS accounts, count(*) FILTER (has_fraud) AS fraud_alerts
    FROM windows WHERE {balance_col} > 0 AND moved > {balance_col} * ({percent} / 100)"""


DRAIN_ACCOUNT_SWEEP_SQL = f"""
WITH windows AS MATERIALIZED (
    SELECT name_orig, window_start, sum(amount) AS moved, bool_or(is_fraud = 1) AS has_fraud,
        max(old_balance_orig) AS largest,
        first(old_balance_orig ORDER BY event_time, transaction_id)
            FILTER (old_balance_orig IS NOT NULL) AS opening
    FROM {drain_windows()} GROUP BY ALL
)
{_union_all(_drain_backtest_sql(b, p) for b in ("largest", "opening") for p in (50, 70, 80, 90, 95))}
"""


def _type_pattern_backtest_sql(minutes: int, percent: int) -> str:
    return f"""
    SELECT {minutes} AS max_minutes, {percent} AS share_percent, count(*) AS alert_count,
        count(DISTINCT t.transaction_id) AS transfers,
        count(DISTINCT t.transaction_id) FILTER (t.is_fraud = 1) AS frauds_caught,
        count(DISTINCT t.name_dest) AS receivers
    FROM {pairs_sql("txn_events", minutes, percent / 100)}"""


TYPE_PATTERN_SWEEP_SQL = _union_all(
    _type_pattern_backtest_sql(minutes, percent)
    for minutes in (1, 5, 15)
    for percent in (80, 90, 100)
)


def _holdout_f1_sql(threshold: str) -> str:
    return f"""2 * count(*) FILTER (NOT training AND amount > {threshold} AND is_fraud = 1)
        / nullif(count(*) FILTER (NOT training AND amount > {threshold})
            + count(*) FILTER (NOT training AND is_fraud = 1), 0)"""


TUNE_AMOUNT_THRESHOLD_SQL = f"""
WITH judged AS (
    SELECT txn_type, amount, is_fraud, event_time < TIMESTAMP '2026-04-13' AS training
    FROM {DISTINCT_TRANSACTIONS}
    WHERE {OUTFLOW_PREDICATE} AND is_fraud IN (0, 1) AND amount IS NOT NULL AND event_time IS NOT NULL
), candidates AS (
    SELECT txn_type, amount AS threshold, sum(is_fraud) OVER whole AS frauds,
        count(*) OVER whole - count(*) OVER up_to AS flagged,
        sum(is_fraud) OVER whole - sum(is_fraud) OVER up_to AS caught
    FROM judged WHERE training
    WINDOW whole AS (PARTITION BY txn_type), up_to AS (PARTITION BY txn_type ORDER BY amount)
), best AS (
    SELECT txn_type, threshold, 2 * caught / (flagged + frauds) AS train_f1
    FROM candidates WHERE frauds > 0
    QUALIFY row_number() OVER (PARTITION BY txn_type ORDER BY train_f1 DESC, threshold DESC) = 1
)
SELECT txn_type, threshold, train_f1, {_holdout_f1_sql("threshold")} AS test_f1,
    {_holdout_f1_sql("200000")} AS default_test_f1
FROM best JOIN judged USING (txn_type) GROUP BY txn_type, threshold, train_f1
"""

_MAX_EVENT_TIME_CTE = """
clocked AS MATERIALIZED (
    SELECT *, max(event_time) OVER (ORDER BY epoch_ms(published_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM txn_events WHERE event_time IS NOT NULL
)"""


def _watermark_delay_sql(seconds: int) -> str:
    return f"""
    SELECT {seconds} AS delay_seconds, count(*) FILTER (event_time < mark) AS behind_rows,
        count(*) FILTER (minute_end <= mark) AS dropped_rows,
        count(*) FILTER (minute_end <= mark AND is_fraud = 1) AS dropped_frauds,
        coalesce(sum(amount) FILTER (minute_end <= mark), 0) AS dropped_amount
    FROM (
        SELECT *, clock - to_seconds({seconds}) AS mark,
            date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS minute_end
        FROM clocked)"""


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {_MAX_EVENT_TIME_CTE} {_union_all(map(_watermark_delay_sql, (0, 5, 30, 60, 300, 3600, 86400)))}
"""


def _compare_window_triggers_sql(events: str, subset_filter: str) -> str:
    """Build SQL evaluating both window rules on each window's full and filtered sets of rows."""

    def rapid_fire_predicate(row_filter: str) -> str:
        return f"count(*) FILTER ({row_filter}) > 3"

    def drain_predicate(row_filter: str) -> str:
        max_balance = f"max(old_balance_orig) FILTER ({row_filter})"
        return f"coalesce({max_balance} > 0 AND sum(amount) FILTER ({row_filter}) > {max_balance} * 0.8, false)"

    return _union_all(
        f"""
        SELECT '{rule}' AS rule_triggered, name_orig AS account_orig, window_start,
            {predicate_fn("true")} AS on_all, {predicate_fn(subset_filter)} AS on_subset,
            count(*) AS row_count, count(*) FILTER ({subset_filter}) AS subset_count
        FROM {windows_fn(events)} GROUP BY name_orig, window_start"""
        for rule, windows_fn, predicate_fn in (
            ("RAPID_FIRE", rapid_windows, rapid_fire_predicate),
            ("DRAIN_ACCOUNT", drain_windows, drain_predicate),
        )
    )


LATE_DATA_ALERT_IMPACT_SQL = f"""
WITH {_MAX_EVENT_TIME_CTE}
SELECT rule_triggered, account_orig, window_start,
    CASE WHEN on_all THEN 'lost' ELSE 'gained' END AS effect,
    row_count, row_count - subset_count AS late_rows
FROM ({_compare_window_triggers_sql("clocked", "clock IS NULL OR window_end > clock - INTERVAL 5 SECOND")})
WHERE on_all <> on_subset
"""

RETRY_INDUCED_ALERTS_SQL = f"""
WITH copies AS (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS nth FROM txn_events)
SELECT rule_triggered, account_orig, window_start, row_count, subset_count AS distinct_count
FROM ({_compare_window_triggers_sql("copies", "nth = 1")})
WHERE on_all AND NOT on_subset
"""

RULE_CHANGE_IMPACT_SQL = f"""
WITH old AS MATERIALIZED ({alert_keys_sql("txn_events")}),
    new AS MATERIALIZED ({alert_keys_sql("txn_events", threshold=300000, limit=4, minutes=15)})
SELECT rule_triggered, count(*) FILTER (change = 'kept') AS kept,
    count(*) FILTER (change = 'lost') AS lost, count(*) FILTER (change = 'gained') AS gained,
    count(*) FILTER (change = 'cleared') AS accounts_cleared,
    count(*) FILTER (change = 'added') AS accounts_added
FROM (
    SELECT rule_triggered, 'kept' AS change FROM (FROM old INTERSECT FROM new)
    UNION ALL SELECT rule_triggered, 'lost' FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT rule_triggered, 'gained' FROM (FROM new EXCEPT FROM old)
    UNION ALL SELECT rule_triggered, 'cleared' FROM (
        SELECT rule_triggered, account_orig FROM old
        EXCEPT SELECT rule_triggered, account_orig FROM new)
    UNION ALL SELECT rule_triggered, 'added' FROM (
        SELECT rule_triggered, account_orig FROM new
        EXCEPT SELECT rule_triggered, account_orig FROM old))
GROUP BY rule_triggered
"""

AMOUNT_DRIFT_SQL = """
WITH bins AS (
    SELECT high, lag(high, 1, '-inf'::DOUBLE) OVER (ORDER BY high) AS low FROM (
        SELECT unnest([1, 2, 5]) * 10 ** range AS high FROM range(1, 7)
        UNION ALL SELECT 'inf'::DOUBLE)
), counts AS (
    SELECT event_time::DATE AS event_day, txn_type, high, count(*) AS txn_count,
        count(*) FILTER (amount > low AND amount <= high) AS n
    FROM txn_events, bins
    WHERE amount IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_day, txn_type, high
), shares AS (
    SELECT *, (sum(txn_count) OVER week)::BIGINT AS baseline_txn_count,
        (n + 0.5) / (txn_count + 9.5) AS today,
        (sum(n) OVER week + 0.5) / (baseline_txn_count + 9.5) AS usual
    FROM counts
    WINDOW week AS (PARTITION BY txn_type, high ORDER BY event_day
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT event_day, txn_type, txn_count, baseline_txn_count,
    sum((today - usual) * ln(today / usual)) AS psi,
    CASE WHEN psi >= 0.25 THEN 'shifted' WHEN psi >= 0.1 THEN 'shifting' ELSE 'stable' END AS drift
FROM shares WHERE baseline_txn_count > 0 GROUP BY 1, 2, 3, 4
"""
