"""Build a watchlist of accounts that have cashed out transfers, and find new transfers to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from txnwatch.operators.transactions import is_transfer
from txnwatch.schemas import TYPE_PATTERN


def build_watchlist(alerts: DataFrame) -> DataFrame:
    """Return each receiver in TYPE_PATTERN alerts with its alert count and last detection time."""
    return (
        alerts.filter(
            (col("rule_triggered") == TYPE_PATTERN) & (col("account_dest") != "")
        )
        .groupBy(col("account_dest").alias("name_dest"))
        .agg(
            count("*").alias("prior_alerts"),
            F.max("detected_at").alias("last_alert_at"),
        )
    )


def find_watchlist_hits(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return transfers to watchlisted accounts. Supports streaming events.

    There is no broadcast hint because the watchlist grows with the alerts. Spark broadcasts it
    while its measured size allows, and otherwise shuffles and lets AQE split skewed partitions.
    """
    return (
        events.filter(is_transfer())
        .join(watchlist, "name_dest")
        .select(
            "transaction_id",
            "name_orig",
            "name_dest",
            "amount",
            "event_time",
            "prior_alerts",
            "last_alert_at",
        )
    )
