"""Model features derived only from a transaction's own type, amount, balances and time of day."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, try_divide

from txnwatch.operators.transactions import sender_balance_error
from txnwatch.schemas import KNOWN_TYPES

FEATURE_INPUTS = (
    "txn_type",
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
    "event_time",
)


def amount_to_balance_ratio() -> Column:
    """Return the amount divided by the sender's balance, or null if the balance is zero or null."""
    return try_divide("amount", "old_balance_orig")


def transaction_features() -> list[Column]:
    """Return the numeric and boolean feature columns, any of which may be null."""
    return [
        *(col("txn_type").eqNullSafe(txn_type) for txn_type in KNOWN_TYPES),
        col("amount"),
        col("amount") % 100 == 0,
        amount_to_balance_ratio(),
        col("old_balance_orig"),
        col("new_balance_orig"),
        col("old_balance_dest"),
        try_divide("amount", "new_balance_dest"),
        sender_balance_error() > 1,
        hour("event_time"),
    ]
