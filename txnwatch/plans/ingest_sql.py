"""DuckDB SQL reference queries for ``plans.ingest``, excluding generated ids and buckets."""

_CONTENT_COLUMNS = """step, txn_type, amount, name_orig, old_balance_orig, new_balance_orig, name_dest,
    old_balance_dest, new_balance_dest, is_fraud, is_flagged_fraud, event_time"""


def _csv_int_sql(index: int) -> str:
    return rf"""CASE WHEN regexp_full_match(f[{index}], '\s*[+-]?\d+\s*')
        THEN TRY_CAST(f[{index}] AS INTEGER) END"""


def _csv_double_sql(index: int) -> str:
    return rf"""CASE
        WHEN regexp_full_match(f[{index}], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST(f[{index}] AS DOUBLE)) THEN TRY_CAST(f[{index}] AS DOUBLE) END"""


def split_csv_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)"""


# Expects a table ``split`` with a list column ``f`` of each line's ledger fields in standard order.
TYPED_FIELDS_QUERY = f"""
WITH typed AS (
    SELECT *, {_csv_int_sql(1)} AS step, f[2] AS txn_type, {_csv_double_sql(3)} AS amount,
        f[4] AS name_orig, {_csv_double_sql(5)} AS old_balance_orig,
        {_csv_double_sql(6)} AS new_balance_orig,
        f[7] AS name_dest, {_csv_double_sql(8)} AS old_balance_dest,
        {_csv_double_sql(9)} AS new_balance_dest,
        {_csv_int_sql(10)} AS is_fraud, {_csv_int_sql(11)} AS is_flagged_fraud
    FROM split
)
SELECT *, TIMESTAMP '2026-04-01' + to_hours(step) AS event_time,
    CASE WHEN step IS NULL THEN 'step'
        WHEN amount IS NULL THEN 'amount'
        WHEN old_balance_orig IS NULL THEN 'oldbalanceOrg'
        WHEN new_balance_orig IS NULL THEN 'newbalanceOrig'
        WHEN old_balance_dest IS NULL THEN 'oldbalanceDest'
        WHEN new_balance_dest IS NULL THEN 'newbalanceDest'
        WHEN is_fraud IS NULL THEN 'isFraud'
        WHEN is_flagged_fraud IS NULL THEN 'isFlaggedFraud' END AS bad_number
FROM typed
"""

_PARSED_LINES = f"""
WITH split AS (
    SELECT *, {split_csv_sql("line_text")} AS f
    FROM txn_csv_lines WHERE line_no <> 1 AND line_text <> ''
)
FROM ({TYPED_FIELDS_QUERY})
"""

LEDGER_RECORDS_SQL = f"""
SELECT file_name, line_no, {_CONTENT_COLUMNS} FROM ({_PARSED_LINES}) WHERE bad_number IS NULL
"""

CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line_text,
    CASE WHEN len(f) < 11 THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
    CASE WHEN len(f) >= 11 THEN bad_number END AS bad_field
FROM ({_PARSED_LINES}) WHERE bad_number IS NOT NULL
"""

CSV_RECORD_CAP_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS record_no,
    file_name, line_no, txn_type, amount, name_orig, name_dest, event_time
FROM ({LEDGER_RECORDS_SQL}) QUALIFY record_no <= 250
"""


def parse_json_objects_sql(table: str) -> str:
    """Build SQL that parses each message payload into ``j``, null unless it is one JSON object."""
    return f"""SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j FROM {table}"""


def json_is_number_sql(field: str) -> str:
    return f"coalesce(json_type(j, '$.{field}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"


def json_is_timestamp_sql(field: str) -> str:
    return rf"""((j ->> '{field}') IS NULL OR (TRY_CAST(j ->> '{field}' AS TIMESTAMP) IS NOT NULL AND
        regexp_full_match(j ->> '{field}',
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')))"""


def _json_is_int_sql(field: str) -> str:
    return f"""((j ->> '{field}') IS NULL OR (json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(j ->> '{field}' AS INTEGER) IS NOT NULL))"""


_VALIDATED_MESSAGES = rf"""
SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
    WHEN j IS NULL THEN 'malformed'
    WHEN NOT ({_json_is_int_sql("step")} AND {_json_is_int_sql("isFraud")}
        AND {_json_is_int_sql("isFlaggedFraud")} AND {json_is_number_sql("amount")}
        AND {json_is_number_sql("oldbalanceOrg")} AND {json_is_number_sql("newbalanceOrig")}
        AND {json_is_number_sql("oldbalanceDest")} AND {json_is_number_sql("newbalanceDest")}
        AND {json_is_timestamp_sql("event_time")}) THEN 'bad_value' END AS reason
FROM ({parse_json_objects_sql("txn_messages")})
"""

JSON_DECODE_SQL = f"""
SELECT topic_partition, msg_offset, j ->> 'transaction_id' AS transaction_id,
    TRY_CAST(j ->> 'step' AS INTEGER) AS step, j ->> 'type' AS txn_type,
    TRY_CAST(j ->> 'amount' AS DOUBLE) AS amount, j ->> 'nameOrig' AS name_orig,
    TRY_CAST(j ->> 'oldbalanceOrg' AS DOUBLE) AS old_balance_orig,
    TRY_CAST(j ->> 'newbalanceOrig' AS DOUBLE) AS new_balance_orig, j ->> 'nameDest' AS name_dest,
    TRY_CAST(j ->> 'oldbalanceDest' AS DOUBLE) AS old_balance_dest,
    TRY_CAST(j ->> 'newbalanceDest' AS DOUBLE) AS new_balance_dest,
    TRY_CAST(j ->> 'isFraud' AS INTEGER) AS is_fraud,
    TRY_CAST(j ->> 'isFlaggedFraud' AS INTEGER) AS is_flagged_fraud,
    TRY_CAST(left(j ->> 'event_time', 23) AS TIMESTAMP) AS event_time
FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NULL
"""

JSON_REJECTS_SQL = f"""
SELECT topic_partition, msg_offset, msg_key, payload, reason
FROM ({_VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

ACCOUNT_POSITIONS_SQL = """
SELECT name_orig,
    row_number() OVER (PARTITION BY name_orig ORDER BY event_time NULLS LAST, transaction_id)
        AS account_position,
    transaction_id, event_time, amount
FROM txn_events
"""

RESENT_TRANSACTIONS_SQL = f"""
SELECT transaction_id, first_value(transaction_id) OVER same AS original_id,
    epoch_ms(published_at) - epoch_ms(first_value(published_at) OVER same) AS delay_ms,
    name_orig, amount
FROM (SELECT DISTINCT * FROM txn_events)
WINDOW same AS (PARTITION BY {_CONTENT_COLUMNS} ORDER BY published_at, transaction_id)
QUALIFY row_number() OVER same > 1
"""

TOPIC_PARTITION_AUDIT_SQL = f"""
WITH top AS (
    SELECT topic_partition, msg_key AS top_key, count(*) AS top_key_messages
    FROM txn_messages WHERE msg_key IS NOT NULL GROUP BY topic_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY count(*) DESC, msg_key) = 1
), split AS (
    SELECT msg_key AS split_key FROM txn_messages
    GROUP BY msg_key HAVING count(DISTINCT topic_partition) > 1
), decoded AS (
    SELECT topic_partition, msg_offset, name_orig, true AS accepted FROM ({JSON_DECODE_SQL})
)
SELECT topic_partition, count(*) AS messages, count(*) - count(msg_key) AS null_keys,
    count(DISTINCT msg_key) AS distinct_keys, count(DISTINCT split_key) AS split_keys,
    max(top_key) AS top_key, coalesce(max(top_key_messages), 0) AS top_key_messages,
    count(*) FILTER (accepted AND msg_key IS DISTINCT FROM name_orig) AS wrong_keys
FROM txn_messages
LEFT JOIN decoded USING (topic_partition, msg_offset)
LEFT JOIN top USING (topic_partition)
LEFT JOIN split ON msg_key = split_key
GROUP BY topic_partition
"""

EVENT_QUALITY_REPORT_SQL = f"""
SELECT published_at::DATE AS published_day, count(*) AS row_count,
    count(*) - count(DISTINCT transaction_id) AS repeated_rows,
    count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in _CONTENT_COLUMNS.split(","))}) AS null_rows,
    count(*) FILTER (txn_type NOT IN ('PAYMENT', 'CASH_OUT', 'CASH_IN', 'TRANSFER', 'DEBIT'))
        AS unknown_type_rows,
    count(*) FILTER (length(transaction_id) > 64 OR length(name_orig) > 32
        OR length(name_dest) > 32 OR length(txn_type) > 16) AS long_text_rows,
    count(*) FILTER (amount <= 0) AS bad_amount_rows,
    count(*) FILTER (abs(new_balance_orig - CASE
        WHEN txn_type = 'CASH_IN' THEN old_balance_orig + amount
        WHEN txn_type IN ('PAYMENT', 'CASH_OUT', 'TRANSFER', 'DEBIT') THEN old_balance_orig - amount
        END) > 0.005) AS unbalanced_rows
FROM txn_events GROUP BY published_day
"""

BALANCE_BREAKS_SQL = """
WITH entries AS (
    SELECT name_orig AS account, event_time, transaction_id, 0 AS side,
        old_balance_orig AS opening, new_balance_orig AS closing FROM txn_events
    UNION
    SELECT name_dest, event_time, transaction_id, 1, old_balance_dest, new_balance_dest
    FROM txn_events
), gaps AS (
    SELECT account, event_time, abs(opening - lag(closing)
        OVER (PARTITION BY account ORDER BY event_time, transaction_id, side)) AS gap
    FROM entries
    WHERE account IS NOT NULL AND event_time IS NOT NULL
        AND opening IS NOT NULL AND closing IS NOT NULL AND (opening <> 0 OR closing <> 0)
)
SELECT account, count(*) AS entries, count(*) FILTER (gap > 0.005) AS breaks,
    sum(gap) FILTER (gap > 0.005) AS gap_total,
    min(event_time) FILTER (gap > 0.005) AS first_break_time
FROM gaps GROUP BY account HAVING breaks > 0
"""
