"""Account activity just before or after each transaction, independent of fixed window boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    row_number,
    struct,
    when,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import record
from txnwatch.functions.times import SECOND_MS, explode_time_buckets, to_millis
from txnwatch.operators.transactions import (
    deduplicate_transactions,
    is_cash_out,
    is_outflow,
    is_transfer,
)
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.primitives.scans import max_aggregate, total, add_rolling_aggregates

_TIME_LIMITS_PER_BLOCK = 16


def compute_trailing_velocity(
    events: DataFrame,
    count_lookback: timedelta = timedelta(seconds=60),
    outflow_lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Compute the sender's rolling activity up to and including each transaction.

    ``recent_count`` counts all of the sender's transactions, ``recent_outflow`` and
    ``recent_max_balance`` cover its transfers and cash-outs, and ``gap_ms`` is the time since its
    previous activity.
    """
    millisecond = timedelta(milliseconds=1)
    sender_key = ["name_orig"]
    transactions = deduplicate_transactions(
        events.dropna(subset=["name_orig", "event_time"]),
        "name_orig",
        "event_time",
        "txn_type",
        "amount",
        "old_balance_orig",
    ).withColumn("ms", to_millis("event_time"))

    per_timestamp = transactions.groupBy(*sender_key, "ms").agg(
        count("*").alias("count"),
        F.sum(when(is_outflow(), col("amount"))).alias("outflow"),
        F.max(when(is_outflow(), col("old_balance_orig"))).alias("balance"),
        salt_bitmask(),
    )
    outflow_aggregates = {
        "recent_outflow": total("outflow"),
        "recent_max_balance": max_aggregate("balance"),
    }
    rolling_specs = [
        (count_lookback // millisecond, {"recent_count": total("count")}),
        (outflow_lookback // millisecond, outflow_aggregates),
    ]
    per_timestamp = add_rolling_aggregates(
        per_timestamp, sender_key, rolling_specs, most_points=events.count()
    )
    return join_group_summary(transactions, per_timestamp, [*sender_key, "ms"]).select(
        "transaction_id",
        "name_orig",
        "recent_count",
        coalesce("recent_outflow", lit(0.0)).alias("recent_outflow"),
        "recent_max_balance",
        (col("ms") - col("previous_ms")).alias("gap_ms"),
    )


def find_immediate_cash_outs(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find transfers whose receiver's next transaction is a cash-out within the time limit.

    Amounts are ignored. Transactions with the same timestamp as the transfer count as later and
    are ordered by id.
    """
    time_limit_ms = rules.cash_out_ms
    transactions = deduplicate_transactions(
        events.dropna(subset=["event_time"]),
        "txn_type",
        "amount",
        "name_orig",
        "name_dest",
        "event_time",
    ).withColumn("ms", to_millis("event_time"))
    transfers = transactions.filter(
        is_transfer() & col("name_dest").isNotNull()
    ).select("transaction_id", col("name_dest").alias("account"), "ms", "amount")

    # Only the first two transactions per timestamp can be next. The second is needed when the first
    # is a self-transfer, which cannot follow itself. Spark applies this limit before the shuffle.
    timestamp_window = Window.partitionBy("name_orig", "ms").orderBy("transaction_id")
    action_struct = record(
        id=col("transaction_id"),
        ms=col("ms"),
        amount=col("amount"),
        cashes_out=is_cash_out(),
    )
    actions = (
        transactions.filter(col("name_orig").isNotNull())
        .withColumn("place", row_number().over(timestamp_window))
        .filter(col("place") <= 2)
        .select(
            col("name_orig").alias("account"),
            "ms",
            "place",
            action_struct.alias("action"),
        )
    )
    inflows = (
        transfers.groupBy("account", "ms")
        .agg(salt_bitmask())
        .withColumn("place", lit(0))
    )

    # Replicate actions into the previous time block when they are within the time limit of its end,
    # so that its inflows can match them. Each block is scanned in reverse time order.
    is_inflow = col("place") == 0
    range_start_ms = col("ms") - when(is_inflow, 0).otherwise(time_limit_ms)
    block = explode_time_buckets(
        range_start_ms, "ms", max(time_limit_ms, SECOND_MS) * _TIME_LIMITS_PER_BLOCK
    )
    lookahead_window = (
        Window.partitionBy("account", "block")
        .orderBy(desc("ms"), desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    action_with_successor = when(~is_inflow, struct("action", "successor"))
    next_actions = (
        actions.unionByName(inflows, allowMissingColumns=True)
        .withColumn("block", block)
        .withColumn(
            "successor", last("action", ignorenulls=True).over(lookahead_window)
        )
        .withColumn(
            "upcoming",
            last(action_with_successor, ignorenulls=True).over(lookahead_window),
        )
        .filter(is_inflow)
        .select("account", "ms", "lanes", "upcoming.*")
        .filter(col("action.cashes_out") | col("successor.cashes_out"))
    )

    is_self_match = col("action.id") == col("transaction_id")
    delay_ms = col("next.ms") - col("ms")
    return (
        join_group_summary(transfers, next_actions, ["account", "ms"])
        .withColumn(
            "next", when(is_self_match, col("successor")).otherwise(col("action"))
        )
        .filter(col("next.cashes_out") & (delay_ms <= time_limit_ms))
        .select(
            col("transaction_id").alias("transfer_id"),
            col("next.id").alias("cash_out_id"),
            "account",
            delay_ms.alias("delay_ms"),
            col("amount").alias("transfer_amount"),
            col("next.amount").alias("cash_out_amount"),
        )
    )


def aggregate_sender_state(transactions: DataFrame) -> DataFrame:
    """Return each sender's totals and the id and balance of its latest transaction by event time.

    All aggregates are mergeable, so in a streaming query a late event adds to the totals but
    never overwrites a newer balance. The input must already be deduplicated.
    """
    latest = F.max(struct("event_time", "transaction_id", "new_balance_orig"))
    return (
        transactions.dropna(subset=["name_orig", "event_time"])
        .groupBy("name_orig")
        .agg(
            count("*").alias("txn_count"),
            coalesce(F.sum(when(is_outflow(), col("amount"))), lit(0.0)).alias(
                "outflow"
            ),
            F.min("event_time").alias("first_time"),
            latest["event_time"].alias("last_time"),
            latest["transaction_id"].alias("last_transaction_id"),
            latest["new_balance_orig"].alias("last_balance"),
        )
    )
