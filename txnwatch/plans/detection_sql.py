"""DuckDB SQL reference queries for ``plans.detection``, written as simply as possible."""

from txnwatch.plans.ingest_sql import LEDGER_RECORDS_SQL

ALERT_COLUMNS = """transaction_id, account_orig, account_dest, txn_type, amount, rule_triggered,
    risk_score, event_time"""
OUTFLOW_PREDICATE = "txn_type IN ('TRANSFER', 'CASH_OUT')"
DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM txn_events)"


def sliding_windows_sql(events: str, window_seconds: int, slide_seconds: int) -> str:
    """Build SQL that explodes each timestamped event into one row per sliding window."""
    return f"""(
    SELECT *, window_start + to_seconds({window_seconds}) AS window_end FROM (
        SELECT *, time_bucket(to_seconds({slide_seconds}), event_time)
            - to_seconds(unnest(range(0, {window_seconds}, {slide_seconds}))) AS window_start
        FROM {events} WHERE event_time IS NOT NULL))"""


def rapid_windows(events: str = "txn_events") -> str:
    return sliding_windows_sql(events, 60, 10)


def drain_windows(events: str = "txn_events") -> str:
    return sliding_windows_sql(
        f"(SELECT * FROM {events} WHERE {OUTFLOW_PREDICATE})", 600, 60
    )


def _window_alerts_sql(windows: str, rule: str, risk_expr: str, predicate: str) -> str:
    return f"""
    SELECT last_id AS transaction_id, name_orig AS account_orig, '' AS account_dest,
        'MULTI' AS txn_type, moved AS amount, '{rule}' AS rule_triggered,
        ({risk_expr})::DOUBLE AS risk_score, last_time AS event_time, window_start
    FROM (
        SELECT name_orig, window_start, count(*) AS n, sum(amount) AS moved,
            max(old_balance_orig) AS balance, max(transaction_id) AS last_id,
            max(event_time) AS last_time
        FROM {windows} GROUP BY ALL)
    WHERE {predicate}"""


def _high_amount_sql(events: str, threshold: int = 200000) -> str:
    return f"""
    SELECT transaction_id, name_orig AS account_orig, name_dest AS account_dest, txn_type, amount,
        'HIGH_AMOUNT' AS rule_triggered, least(100, amount / 2000) AS risk_score, event_time
    FROM {events} WHERE {OUTFLOW_PREDICATE} AND amount > {threshold}"""


def rapid_fire(events: str, limit: int = 3) -> str:
    return _window_alerts_sql(
        rapid_windows(events), "RAPID_FIRE", "least(100, 20 * n)", f"n > {limit}"
    )


def drain_account(events: str) -> str:
    predicate = "balance > 0 AND moved > balance * 0.8"
    return _window_alerts_sql(drain_windows(events), "DRAIN_ACCOUNT", "90", predicate)


def pairs_sql(
    events: str, minutes: int = 5, min_ratio: float = 0.9, then: str = "'CASH_OUT'"
) -> str:
    """Build SQL joining each transfer ``t`` to its receiver's matching outflows ``c``, as structs."""
    return f"""(
    SELECT t, c
    FROM (SELECT * FROM {events} WHERE txn_type = 'TRANSFER') t
    JOIN (SELECT * FROM {events} WHERE txn_type IN ({then})) c ON c.name_orig = t.name_dest
    WHERE epoch_ms(c.event_time) - epoch_ms(t.event_time) BETWEEN 0 AND {minutes} * 60000
        AND c.amount >= t.amount * {min_ratio})"""


def _type_pattern_sql(events: str, minutes: int = 5) -> str:
    return f"""
    SELECT c.transaction_id, t.name_orig AS account_orig, t.name_dest AS account_dest,
        'TRANSFER_CASHOUT' AS txn_type, t.amount + c.amount AS amount,
        'TYPE_PATTERN' AS rule_triggered, 85::DOUBLE AS risk_score, c.event_time,
        t.transaction_id AS transfer_id
    FROM {pairs_sql(events, minutes)}"""


def closed_windows_sql(windows: str, window_seconds: int, events: str) -> str:
    """Build SQL selecting windows closed by the watermark (max event time minus five seconds)."""
    return f"""SELECT * FROM ({windows})
    WHERE window_start + to_seconds({window_seconds} + 5) <= (SELECT max(event_time) FROM {events})"""


def all_alerts_sql(events: str, closed_only: bool = False) -> str:
    rapid_sql = rapid_fire(events)
    drain_sql = drain_account(events)
    if closed_only:
        rapid_sql = closed_windows_sql(rapid_sql, 60, events)
        drain_sql = closed_windows_sql(drain_sql, 600, events)
    queries = (
        _high_amount_sql(events),
        rapid_sql,
        drain_sql,
        _type_pattern_sql(events),
    )
    return " UNION ALL ".join(
        f"SELECT {ALERT_COLUMNS} FROM ({query})" for query in queries
    )


def alert_keys_sql(
    events: str, threshold: int = 200000, limit: int = 3, minutes: int = 5
) -> str:
    window_alerts = f"{rapid_fire(events, limit)} UNION ALL {drain_account(events)}"
    return f"""
    SELECT rule_triggered, account_orig, NULL::TIMESTAMP AS window_start, transaction_id,
        NULL::VARCHAR AS transfer_id FROM ({_high_amount_sql(events, threshold)})
    UNION SELECT rule_triggered, account_orig, window_start, NULL, NULL FROM ({window_alerts})
    UNION SELECT rule_triggered, account_orig, NULL, transaction_id, transfer_id
        FROM ({_type_pattern_sql(events, minutes)})"""


def metrics_sql(events: str) -> str:
    return f"""
    SELECT date_trunc('minute', event_time) AS window_start,
        date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, txn_type,
        count(*) AS txn_count, sum(amount) AS total_amount, sum(is_fraud)::BIGINT AS fraud_count
    FROM {events} WHERE event_time IS NOT NULL GROUP BY ALL"""


def to_decimal_sql(expr: str, precision: int) -> str:
    """Build a decimal cast that rounds the number's string representation; null on overflow."""
    return f"TRY_CAST(({expr})::VARCHAR AS DECIMAL({precision}, 2))"


def storable_alerts_sql(alerts: str) -> str:
    """Build SQL that casts alerts to the alert table's schema and drops rows that violate it."""
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({to_decimal_sql("amount", 15)} AS amount, {to_decimal_sql("risk_score", 5)} AS risk_score)
        FROM ({alerts}))
    WHERE length(transaction_id) <= 64 AND length(account_orig) <= 32 AND length(account_dest) <= 32
        AND length(txn_type) <= 16 AND amount IS NOT NULL AND event_time IS NOT NULL"""


def mean_risk_sql(predicate: str = "true") -> str:
    """Build SQL for the exact mean risk score, rounded half away from zero to one decimal."""
    sum_hundredths = f"(sum(risk_score) FILTER ({predicate}) * 100)::HUGEINT"
    count = f"count(*) FILTER ({predicate})"
    mean_tenths = f"sign({sum_hundredths}) * ((abs({sum_hundredths}) + 5 * {count}) // (10 * {count}))"
    return f"({mean_tenths} / 10)::DECIMAL(5, 1)"


HIGH_AMOUNT_ALERTS_SQL = _high_amount_sql("txn_events")
RAPID_FIRE_ALERTS_SQL = rapid_fire("txn_events")
DRAIN_ACCOUNT_ALERTS_SQL = drain_account("txn_events")
TYPE_PATTERN_ALERTS_SQL = _type_pattern_sql("txn_events")
ALL_ALERTS_SQL = all_alerts_sql("txn_events")
MINUTE_METRICS_SQL = metrics_sql("txn_events")

_SUB_THRESHOLD_OUTFLOWS = (
    f"(FROM txn_events WHERE {OUTFLOW_PREDICATE} AND amount > 0 AND amount <= 200000)"
)
SPLIT_AMOUNT_ALERTS_SQL = _window_alerts_sql(
    sliding_windows_sql(_SUB_THRESHOLD_OUTFLOWS, 600, 60),
    "SPLIT_AMOUNT",
    "least(100, moved / 2000)",
    "moved > 200000",
)

CSV_TO_DASHBOARD_SQL = f"""
WITH ledger AS MATERIALIZED (SELECT *, 'id' AS transaction_id FROM ({LEDGER_RECORDS_SQL}))
SELECT rule_triggered, count(*) AS alert_count, count(DISTINCT account_orig) AS accounts,
    sum(amount)::DECIMAL(25, 2) AS total_amount, {mean_risk_sql()} AS avg_risk
FROM ({storable_alerts_sql(all_alerts_sql("ledger"))}) GROUP BY rule_triggered
"""

ALERT_IDENTITIES_SQL = alert_keys_sql("txn_events")

ALERT_EPISODES_SQL = f"""
WITH windows AS (
    SELECT rule_triggered, account_orig, window_start,
        window_start + INTERVAL 1 MINUTE AS window_end
    FROM ({RAPID_FIRE_ALERTS_SQL})
    UNION ALL
    SELECT rule_triggered, account_orig, window_start, window_start + INTERVAL 10 MINUTE
    FROM ({DRAIN_ACCOUNT_ALERTS_SQL})
), marked AS (
    SELECT *, coalesce(window_start >= lag(window_end)
        OVER (PARTITION BY rule_triggered, account_orig ORDER BY window_start), true) AS opens
    FROM windows
), episodes AS (
    SELECT rule_triggered, account_orig, min(window_start) AS episode_start,
        max(window_end) AS episode_end, count(*) AS alert_count
    FROM (
        SELECT *, sum(opens::INTEGER)
            OVER (PARTITION BY rule_triggered, account_orig ORDER BY window_start) AS episode
        FROM marked)
    GROUP BY rule_triggered, account_orig, episode
)
SELECT rule_triggered, account_orig, episode_start, episode_end, alert_count,
    count(*) AS txn_count, sum(amount) AS amount
FROM episodes JOIN txn_events ON account_orig IS NOT DISTINCT FROM name_orig
    AND event_time >= episode_start AND event_time < episode_end
WHERE rule_triggered = 'RAPID_FIRE' OR {OUTFLOW_PREDICATE}
GROUP BY ALL
"""


def _window_transactions_sql(alerts: str, windows: str) -> str:
    return f"""
    SELECT w.transaction_id, a.rule_triggered FROM ({alerts}) a JOIN {windows} w
        ON a.account_orig IS NOT DISTINCT FROM w.name_orig AND a.window_start = w.window_start"""


FLAGGED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, rule_triggered, count(*) AS alert_count, name_orig, amount
FROM (
    SELECT transaction_id, rule_triggered FROM ({HIGH_AMOUNT_ALERTS_SQL})
    UNION ALL {_window_transactions_sql(RAPID_FIRE_ALERTS_SQL, rapid_windows(DISTINCT_TRANSACTIONS))}
    UNION ALL {_window_transactions_sql(DRAIN_ACCOUNT_ALERTS_SQL, drain_windows(DISTINCT_TRANSACTIONS))}
    UNION ALL
    SELECT unnest([transaction_id, transfer_id]), rule_triggered FROM ({TYPE_PATTERN_ALERTS_SQL})
) JOIN {DISTINCT_TRANSACTIONS} USING (transaction_id)
GROUP BY ALL
"""

TRAILING_VELOCITY_SQL = f"""
SELECT transaction_id, name_orig, count(*) OVER one_minute AS count_60s,
    coalesce(sum(amount) FILTER ({OUTFLOW_PREDICATE}) OVER ten_minutes, 0) AS outflow_10m,
    max(old_balance_orig) FILTER ({OUTFLOW_PREDICATE}) OVER ten_minutes AS max_balance_10m,
    ms - max(ms) OVER earlier AS gap_ms
FROM (SELECT *, epoch_ms(event_time) AS ms FROM {DISTINCT_TRANSACTIONS})
WHERE name_orig IS NOT NULL AND ms IS NOT NULL
WINDOW
    one_minute AS (PARTITION BY name_orig ORDER BY ms RANGE 59999 PRECEDING),
    ten_minutes AS (PARTITION BY name_orig ORDER BY ms RANGE 599999 PRECEDING),
    earlier AS (PARTITION BY name_orig ORDER BY ms
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

IMMEDIATE_CASH_OUTS_SQL = f"""
SELECT t.transaction_id AS transfer_id, n.transaction_id AS cash_out_id, t.name_dest AS account,
    epoch_ms(n.event_time) - epoch_ms(t.event_time) AS delay_ms,
    t.amount AS transfer_amount, n.amount AS cash_out_amount
FROM {DISTINCT_TRANSACTIONS} t JOIN {DISTINCT_TRANSACTIONS} n ON n.name_orig = t.name_dest
WHERE t.txn_type = 'TRANSFER' AND n.event_time >= t.event_time
    AND n.transaction_id <> t.transaction_id
QUALIFY row_number()
    OVER (PARTITION BY t.transaction_id ORDER BY n.event_time, n.transaction_id) = 1
    AND n.txn_type = 'CASH_OUT' AND delay_ms <= 300000
"""
