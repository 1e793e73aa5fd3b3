"""Trace stolen funds through subsequent transfers using FIFO allocation.

An account is assumed to pay out incoming transfers in arrival order before using its own funds.
This allocates each received cent to at most one later payment and each paid cent to at most one
earlier transfer, so nothing is double-counted and the number of matches is bounded by the number
of transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from txnwatch.functions.columns import explode_structs, record
from txnwatch.operators.transactions import deduplicate_transactions, is_fraud
from txnwatch.primitives.graphs import TraversalSteps, prepared_links
from txnwatch.primitives.scans import Ordered, max_aggregate, total
from txnwatch.schemas import CASH_OUT, DEBIT, PAYMENT, TRANSFER
from txnwatch.storage import materialize

_MONEY_TYPE = "decimal(18,2)"
_CUMULATIVE_MONEY_TYPE = "decimal(28,2)"

# Possible outcomes for traced funds. Only MOVED funds are traced further.
MOVED = "moved"
CASHED_OUT = "cashed_out"
SPENT = "spent"
HELD = "held"
UNTRACEABLE = "untraceable"


def _get_payments(events: DataFrame) -> DataFrame:
    """Return deduplicated transactions of at least one cent, each with its immediate ``outcome``."""
    txn_type = col("txn_type")
    is_traceable = col("name_dest").isNotNull() & col("event_time").isNotNull()
    outcome = (
        when((txn_type == TRANSFER) & is_traceable, MOVED)
        .when(txn_type == CASH_OUT, CASHED_OUT)
        .when(txn_type.isin(PAYMENT, DEBIT), SPENT)
        .otherwise(UNTRACEABLE)
    )
    classified = events.withColumns(
        {"amount": col("amount").try_cast(_MONEY_TYPE), "outcome": outcome}
    )
    columns = ("outcome", "amount", "name_orig", "name_dest", "event_time", "is_fraud")
    is_relevant = (col("amount") > 0) & (is_fraud() | (col("outcome") != UNTRACEABLE))
    return deduplicate_transactions(classified.filter(is_relevant), *columns).drop(
        "copies"
    )


def _build_payment_intervals(payments: DataFrame) -> DataFrame:
    """Map each inflow and outflow to an interval ``[start, end)`` of its account's cumulative outflow.

    An incoming transfer starts at the end of the account's earlier payments or the end of the
    previous incoming transfer, whichever is greater. Unrolled, this recurrence is a running sum of
    inflows plus a running maximum of the amount paid from the account's own funds. Payments made
    entirely from own funds are excluded.
    """
    is_inflow = col("received")
    amount = col("amount")
    outcome = col("outcome")
    sides = explode_structs(
        [
            record(received=False, account=col("name_orig")),
            record(received=True, account=when(outcome == MOVED, col("name_dest"))),
        ]
    )
    entries = (
        payments.filter(outcome != UNTRACEABLE)
        .select("transaction_id", "event_time", outcome, amount, sides)
        .dropna()
    )
    # Sort transfers first on ties, so that funds can arrive and leave at the same timestamp.
    sort_keys = ["event_time", outcome != MOVED, "transaction_id", is_inflow]
    total_in, total_out = (
        coalesce(name, lit(0)).cast(_CUMULATIVE_MONEY_TYPE) for name in ("got", "paid")
    )
    start = when(is_inflow, total_in + col("own_money")).otherwise(total_out)
    has_unspent_inflow = total_out < total_in + col("own_money")
    return (
        Ordered.by(entries, ["account"], sort_keys)
        .running(
            got=total(when(is_inflow, amount)), paid=total(when(~is_inflow, amount))
        )
        .running(
            inclusive=True,
            own_money=max_aggregate(when(is_inflow, total_out - total_in)),
        )
        .rows.filter(is_inflow | has_unspent_inflow)
        .select(*entries.columns, start.alias("start"), (start + amount).alias("end"))
    )


def _allocate_transfers(payments: DataFrame) -> DataFrame:
    """Split each transfer into segments ``[part_from, part_to)`` allocated to its receiver's payments.

    ``target`` is the payment a segment is allocated to, and adding ``shift`` gives the segment's
    offset within that payment. Any unallocated remainder is a final segment with the outcome HELD.
    """
    is_inflow = col("received")
    interval = struct("start", "end", "transaction_id", "outcome", "event_time")
    start = col("start")
    end = least("inflow.end", "outflow.end")
    # Intervals in the same direction are disjoint, so each overlap begins at an inflow or outflow start.
    allocations = materialize(
        Ordered.by(
            materialize(_build_payment_intervals(payments)),
            ["account"],
            [start, is_inflow],
        )
        .running(
            inclusive=True,
            inflow=max_aggregate(when(is_inflow, interval)),
            outflow=max_aggregate(when(~is_inflow, interval)),
        )
        .rows.dropna(subset=["inflow", "outflow"])
        .filter(start < end)
        .select(
            col("inflow.transaction_id").alias("node"),
            col("outflow.transaction_id").alias("target"),
            (start - col("inflow.start")).alias("part_from"),
            (end - col("inflow.start")).alias("part_to"),
            (col("inflow.start") - col("outflow.start")).alias("shift"),
            "account",
            "outflow.outcome",
            "outflow.event_time",
        )
    )
    allocated_totals = allocations.groupBy("node").agg(
        F.max("part_to").alias("passed_on")
    )
    remainders = (
        payments.filter(col("outcome") == MOVED)
        .withColumnRenamed("transaction_id", "node")
        .join(allocated_totals, "node", "left")
        .select(
            "node",
            col("node").alias("target"),
            coalesce("passed_on", lit(0)).alias("part_from"),
            col("amount").alias("part_to"),
            lit(0).alias("shift"),
            col("name_dest").alias("account"),
            lit(HELD).alias("outcome"),
            "event_time",
        )
    )
    return allocations.unionByName(remainders.filter(col("part_from") < col("part_to")))


def _traced_segment_columns(
    fraud_id_col: str, payment_id_col: str, low: Column, high: Column, account_col: str
) -> list[Column]:
    """Return the columns describing the segment ``[low, high)`` of a payment that is traced to a fraud."""
    return [
        col(fraud_id_col).alias("fraud_id"),
        col(payment_id_col).alias("node"),
        low.cast(_MONEY_TYPE).alias("low"),
        high.cast(_MONEY_TYPE).alias("high"),
        col(account_col).alias("account"),
        col("outcome"),
        col("event_time"),
    ]


def trace_stolen_funds(events: DataFrame) -> DataFrame:
    """Trace each labelled fraud's funds to their final destinations; a fraud's rows sum to its amount.

    Returns one row per ``fraud_id``, ``account`` and ``outcome``: the account cashed out the
    ``amount``, spent it, or still holds it, in which case it can be frozen there. A fraud that is
    not a payment, or is a transfer with no receiver or event time, is untraceable. ``hops`` is the
    minimum number of transfers the funds took to get there, and ``last_moved_at`` is the time they
    last moved. Each fraud is traced independently, even if it forwards the funds of another.
    """
    payments = materialize(_get_payments(events))
    seed_columns = _traced_segment_columns(
        "transaction_id", "transaction_id", lit(0), col("amount"), "name_orig"
    )
    steps = TraversalSteps(payments.filter(is_fraud()).select(seed_columns))

    is_moved = col("outcome") == MOVED
    shift = col("shift")
    low = greatest("low", "part_from")
    high = least("high", "part_to")
    with prepared_links(_allocate_transfers(payments)) as allocations:
        while not (frontier := steps.last.filter(is_moved)).isEmpty():
            segments = allocations.join(
                frontier.select("fraud_id", "node", "low", "high")
            )
            next_hop_columns = _traced_segment_columns(
                "fraud_id", "target", low + shift, high + shift, "account"
            )
            steps.add(segments.filter(low < high).select(next_hop_columns))

    return (
        steps.all.filter(~is_moved)
        .groupBy("fraud_id", "account", "outcome")
        .agg(
            F.sum(col("high") - col("low")).cast(_MONEY_TYPE).alias("amount"),
            F.min("hops").alias("hops"),
            F.max("event_time").alias("last_moved_at"),
        )
    )
