"""Test stolen funds tracing against a cent-by-cent FIFO simulation."""

import random
from collections import Counter, defaultdict, deque
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import at, make_cash_out, make_event, make_df, transfer
from txnwatch.operators.funds import trace_stolen_funds
from txnwatch.plans import networks

OUTCOMES = {"CASH_OUT": "cashed_out", "PAYMENT": "spent"}


def simulate_fifo_tracing(events: list[dict]) -> Counter:
    """Count cents by (fraud ID, account, outcome), with accounts spending funds in FIFO order.

    Each cent is tagged with the IDs of all fraudulent transactions it has passed through.
    """
    account_queues = defaultdict(deque)
    cent_counts = Counter()
    for row in events:
        queue, new_fraud_ids = (
            account_queues[row["name_orig"]],
            (row["transaction_id"],) * row["is_fraud"],
        )
        num_cents = round(row["amount"] * 100)
        cents = [
            (queue.popleft() if queue else ()) + new_fraud_ids for _ in range(num_cents)
        ]
        if row["txn_type"] == "TRANSFER":
            account_queues[row["name_dest"]].extend(cents)
        else:
            account_outcome = row["name_orig"], OUTCOMES[row["txn_type"]]
            cent_counts.update(
                (fraud_id, *account_outcome) for cent in cents for fraud_id in cent
            )
    for account, queue in account_queues.items():
        cent_counts.update(
            (fraud_id, account, "held") for cent in queue for fraud_id in cent
        )
    return cent_counts


def test_traces_funds_to_cash_out_or_holding_account(spark):
    events = [
        make_cash_out("mule", -1, 500),
        *[transfer("victim", "mule", 0, 100, is_fraud=1, transaction_id="theft")] * 2,
        transfer("mule", "boss", 10, 70),
        make_cash_out("boss", 20, 50),
    ]
    assert_same_rows(
        trace_stolen_funds(make_df(spark, events)),
        [
            ("theft", "mule", "held", Decimal("30.00"), 1, at(0)),
            ("theft", "boss", "held", Decimal("20.00"), 2, at(10)),
            ("theft", "boss", "cashed_out", Decimal("50.00"), 2, at(20)),
        ],
    )


def test_tracing_matches_fifo_simulation(spark):
    rng = random.Random(3)
    events = [
        make_event(
            rng.choice("HHHABCDE"),
            second,
            rng.choice(["TRANSFER", "TRANSFER", *OUTCOMES]),
            rng.randint(1, 60) / 100,
            name_dest=rng.choice("HHHABCDE"),
            is_fraud=rng.choice([0, 0, 0, 1]),
        )
        for second in range(120)
    ]
    traced_df = trace_stolen_funds(make_df(spark, events)).drop("hops", "last_moved_at")
    expected = [
        (*key, Decimal(cents).scaleb(-2))
        for key, cents in simulate_fifo_tracing(events).items()
    ]
    assert_same_rows(traced_df, expected)


def test_traced_totals_reconcile_with_fraud_amounts(spark, awkward_dir):
    traced_df = networks.trace_stolen_funds(spark, awkward_dir)
    expected_sql = """SELECT DISTINCT transaction_id AS fraud_id, amount::DECIMAL(18, 2) AS amount
        FROM txn_events WHERE is_fraud = 1 AND amount > 0"""
    totals_df = traced_df.groupBy("fraud_id").agg(F.sum("amount").alias("amount"))
    assert_matches_sql(totals_df, expected_sql, awkward_dir)
