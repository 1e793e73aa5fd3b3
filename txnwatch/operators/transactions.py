"""Shared column expressions and deduplication for transaction events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from txnwatch.schemas import CASH_IN, CASH_OUT, KNOWN_TYPES, OUTFLOW_TYPES, TRANSFER


def is_transfer() -> Column:
    return col("txn_type") == TRANSFER


def is_cash_out() -> Column:
    return col("txn_type") == CASH_OUT


def is_outflow() -> Column:
    """Match transfers and cash-outs, the two ways stolen money leaves an account."""
    return col("txn_type").isin(*OUTFLOW_TYPES)


def is_fraud() -> Column:
    return col("is_fraud") == 1


def is_labelled() -> Column:
    return col("is_fraud").isin(0, 1)


def sender_balance_error() -> Column:
    """Return the absolute difference between the sender's reported and expected new balance.

    The expected balance is derived from the type and amount. The result is null if it is unknown.
    """
    amount = col("amount")
    txn_type = col("txn_type")
    expected_delta = when(txn_type == CASH_IN, amount).when(
        txn_type.isin(*KNOWN_TYPES), -amount
    )
    return F.abs(col("new_balance_orig") - (col("old_balance_orig") + expected_delta))


def deduplicate_transactions(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per transaction with the given columns and its event count in ``copies``.

    A sender's retry produces an exact duplicate, so grouping by the selected columns is equivalent
    to grouping by id. It also runs as a hash aggregate that combines duplicates before the shuffle.
    """
    return events.groupBy("transaction_id", *columns).agg(count("*").alias("copies"))
