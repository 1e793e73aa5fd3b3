"""Data quality audits of the transaction feed for issues that would mislead the rules or break the sinks."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from txnwatch.functions.columns import explode_structs, record, sum_or_zero
from txnwatch.functions.money import HALF_CENT
from txnwatch.functions.times import to_millis
from txnwatch.operators.messages import decode_transactions
from txnwatch.operators.transactions import (
    deduplicate_transactions,
    sender_balance_error,
)
from txnwatch.primitives.lanes import join_group_summary, join_key_counts, salt_bitmask
from txnwatch.primitives.scans import Ordered, max_aggregate
from txnwatch.schemas import ALERT_COLUMN_TYPES, EVENT_COLUMNS, KNOWN_TYPES
from txnwatch.storage import materialize

# Maps each string column of an event to the alert column it is written to.
_EVENT_TO_ALERT_COLUMNS = {
    "transaction_id": "transaction_id",
    "name_orig": "account_orig",
    "name_dest": "account_dest",
    "txn_type": "txn_type",
}


def find_resent_transactions(events: DataFrame) -> DataFrame:
    """Find transactions that duplicate an earlier published one in everything but their id.

    Content hashes are counted first, so full rows are compared only for duplicate hashes.
    """
    content_columns = [name for name in EVENT_COLUMNS if name != "transaction_id"]
    hashed = events.withColumn("hash", xxhash64(*content_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > 1)
    )
    candidates = join_key_counts(hashed, duplicate_hashes, "hash")
    transactions = materialize(
        deduplicate_transactions(candidates, *content_columns, "published_at")
    )
    originals = (
        transactions.groupBy(*content_columns)
        .agg(
            F.min(struct("published_at", "transaction_id")).alias("original"),
            count("*").alias("sendings"),
            salt_bitmask(),
        )
        .filter(col("sendings") > 1)
    )
    return (
        join_group_summary(transactions, originals, content_columns)
        .filter(col("transaction_id") != col("original.transaction_id"))
        .select(
            "transaction_id",
            col("original.transaction_id").alias("original_id"),
            (to_millis("published_at") - to_millis("original.published_at")).alias(
                "delay_ms"
            ),
            "name_orig",
            "amount",
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each topic partition's message count, hottest key and keys that break per-account ordering.

    ``split_keys`` counts keys that also occur in another partition; ``wrong_keys`` counts decodable
    messages whose key is not their sender.
    """
    key = col("msg_key")
    message_count = col("messages")
    has_wrong_key = col("reason").isNull() & ~key.eqNullSafe(col("name_orig"))
    key_stats = (
        decode_transactions(messages)
        .rows.groupBy("topic_partition", key)
        .agg(count("*").alias("messages"), count_if(has_wrong_key).alias("wrong_keys"))
        .withColumn("partitions", count("*").over(Window.partitionBy(key)))
    )
    top_key = F.min(when(key.isNotNull(), record(fewest=-message_count, key=key)))
    return key_stats.groupBy("topic_partition").agg(
        F.sum(message_count).alias("messages"),
        sum_or_zero(message_count, where=key.isNull()).alias("null_keys"),
        count(key).alias("distinct_keys"),
        count_if(key.isNotNull() & (col("partitions") > 1)).alias("split_keys"),
        top_key["key"].alias("top_key"),
        coalesce(-top_key["fewest"], lit(0)).alias("top_key_messages"),
        F.sum("wrong_keys").alias("wrong_keys"),
    )


def build_quality_report(events: DataFrame) -> DataFrame:
    """Count the rows failing each data quality check per publication day. A row can fail several."""
    too_long = (
        length(name) > ALERT_COLUMN_TYPES[target].length
        for name, target in _EVENT_TO_ALERT_COLUMNS.items()
    )
    violations = {
        "null_rows": reduce(
            operator.or_, (col(name).isNull() for name in EVENT_COLUMNS)
        ),
        "unknown_type_rows": ~col("txn_type").isin(*KNOWN_TYPES),
        "long_text_rows": reduce(operator.or_, too_long),
        "bad_amount_rows": col("amount") <= 0,
        "unbalanced_rows": sender_balance_error() > HALF_CENT,
    }
    return events.groupBy(col("published_at").cast("date").alias("published_day")).agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("transaction_id")).alias("repeated_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def _extract_balance_entries(events: DataFrame) -> DataFrame:
    """Unpivot each transaction into sender and receiver balance rows; two zero balances mean not reported."""
    sides = ("orig", "dest")
    fields = ("name", "old_balance", "new_balance")
    entries = explode_structs(
        record(
            side=side_index,
            account=col(f"name_{side}"),
            before=col(f"old_balance_{side}"),
            after=col(f"new_balance_{side}"),
        )
        for side_index, side in enumerate(sides)
    )
    columns = (f"{field}_{side}" for side in sides for field in fields)
    return (
        deduplicate_transactions(events, "event_time", *columns)
        .select("event_time", "transaction_id", entries)
        .dropna()
        .filter((col("before") != 0) | (col("after") != 0))
    )


def balance_breaks(events: DataFrame) -> DataFrame:
    """Find accounts whose balance before a transaction differs from their balance after the previous one.

    A break indicates a balance change that is missing from the feed, which the drain rule cannot detect.
    """
    sort_keys = ["event_time", "transaction_id", "side"]
    entries = Ordered.by(_extract_balance_entries(events), ["account"], sort_keys)
    gap = F.abs(col("before") - col("previous.after"))
    is_break = gap > HALF_CENT
    return (
        entries.running(previous=max_aggregate(struct(*sort_keys, "after")))
        .rows.groupBy("account")
        .agg(
            count("*").alias("entries"),
            count_if(is_break).alias("breaks"),
            F.sum(when(is_break, gap)).alias("gap_total"),
            F.min(when(is_break, col("event_time"))).alias("first_break_time"),
        )
        .filter(col("breaks") > 0)
    )
