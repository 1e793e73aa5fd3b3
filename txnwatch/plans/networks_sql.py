"""DuckDB SQL reference queries for ``plans.networks``."""

from txnwatch.plans.detection_sql import DISTINCT_TRANSACTIONS, pairs_sql

MULE_ACCOUNTS_SQL = f"""
WITH paired AS MATERIALIZED {pairs_sql(DISTINCT_TRANSACTIONS)}, incoming AS (
    SELECT t.name_dest AS account, count(DISTINCT t.name_orig) AS senders, count(*) AS transfers,
        sum(t.amount) AS amount_in
    FROM (SELECT DISTINCT t FROM paired) GROUP BY ALL
), outgoing AS (
    SELECT c.name_orig AS account, count(*) AS cash_outs, sum(c.amount) AS amount_out,
        max(c.event_time) AS last_cash_out
    FROM (SELECT DISTINCT c FROM paired) GROUP BY ALL
), speed AS (
    SELECT c.name_orig AS account,
        min(epoch_ms(c.event_time) - epoch_ms(t.event_time)) AS fastest_ms
    FROM paired GROUP BY ALL
)
SELECT account, senders, transfers, cash_outs, amount_in, amount_out, fastest_ms, last_cash_out
FROM incoming JOIN outgoing USING (account) JOIN speed USING (account)
"""

MULE_RINGS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([t.name_orig, t.name_dest]) AS a, unnest([t.name_dest, t.name_orig]) AS b
    FROM {pairs_sql(DISTINCT_TRANSACTIONS)} WHERE t.name_orig <> t.name_dest
), reach AS (
    SELECT a AS account, a AS other FROM links
    UNION SELECT account, b FROM reach JOIN links ON other = a
), members AS (
    SELECT account, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL
)
SELECT account, ring_id, ring_size, ring_links FROM members JOIN (
    SELECT ring_id, count(*) AS ring_links FROM members JOIN links ON account = a AND a < b
    GROUP BY ALL
) USING (ring_id)
"""

LAYERING_CHAINS_SQL = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT t.transaction_id AS earlier, c.transaction_id AS later, c.txn_type
    FROM {pairs_sql(DISTINCT_TRANSACTIONS, then="'TRANSFER', 'CASH_OUT'")} WHERE earlier <> later
), chains(transfer_id, cash_out_id, hops) USING KEY (transfer_id, cash_out_id) AS (
    SELECT earlier, later, 1 FROM steps WHERE txn_type = 'CASH_OUT'
    UNION ALL
    SELECT s.earlier, k.cash_out_id, k.hops + 1
    FROM chains k JOIN steps s ON s.later = k.transfer_id
    ANTI JOIN recurring.chains known
        ON known.transfer_id = s.earlier AND known.cash_out_id = k.cash_out_id
)
SELECT transfer_id, cash_out_id, hops, t.name_orig AS source_account,
    c.name_orig AS cash_out_account, epoch_ms(c.event_time) - epoch_ms(t.event_time) AS duration_ms
FROM chains
JOIN {DISTINCT_TRANSACTIONS} t ON t.transaction_id = transfer_id
JOIN {DISTINCT_TRANSACTIONS} c ON c.transaction_id = cash_out_id
"""

FRAUD_DISTANCE_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT name_orig, name_dest, is_fraud FROM txn_events
    WHERE txn_type = 'TRANSFER' AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), reached(account, hops, nearest_mule) USING KEY (account) AS (
    SELECT DISTINCT name_dest, 0, name_dest FROM links WHERE is_fraud = 1
    UNION ALL
    SELECT name_dest, min(r.hops) + 1, min(r.nearest_mule)
    FROM reached r JOIN links ON name_orig = r.account
    ANTI JOIN recurring.reached known ON known.account = name_dest
    GROUP BY name_dest
)
SELECT * FROM reached
"""


def _risk_iteration_sql(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT account, sum(score) AS score FROM (
            SELECT name_dest AS account, 0.85 * score * share AS score
            FROM scores_{step - 1} JOIN links ON account = name_orig
            UNION ALL
            SELECT account, score * (
                SELECT sum(s.score * CASE WHEN s.account IN (SELECT name_orig FROM links)
                    THEN 0.15 ELSE 1 END)
                FROM scores_{step - 1} s)
            FROM scores_0)
        GROUP BY account)"""


RISK_PROPAGATION_SQL = f"""
WITH transfers AS MATERIALIZED (
    SELECT * FROM {DISTINCT_TRANSACTIONS}
    WHERE txn_type = 'TRANSFER' AND amount > 0 AND name_orig <> name_dest
), links AS MATERIALIZED (
    SELECT name_orig, name_dest,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY name_orig) AS share
    FROM transfers GROUP BY name_orig, name_dest
), scores_0 AS MATERIALIZED (
    SELECT name_dest AS account, 1 / count(*) OVER () AS score
    FROM transfers WHERE is_fraud = 1 GROUP BY name_dest
), {",".join(map(_risk_iteration_sql, range(1, 11)))}
SELECT account, coalesce(score, 0) AS score
FROM (SELECT DISTINCT unnest([name_orig, name_dest]) AS account FROM links)
LEFT JOIN scores_10 USING (account)
WHERE EXISTS (FROM scores_0)
"""
