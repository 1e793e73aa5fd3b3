"""Throttle alerts to at most one notification per cooldown period for each account and rule.

Whether an alert is sent depends on the last one sent. To avoid processing a whole key in a single
task, each key is partitioned into time blocks and its notification chain is resolved in three passes:

1. per block, compute which alerts would be sent for every possible first notification;
2. per key, fold over the few distinct outcomes to find the cooldown carried into each block;
3. per block, select the alerts to send, starting from that cooldown.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from txnwatch.functions.columns import record
from txnwatch.functions.times import floor_to_interval, from_millis, to_millis
from txnwatch.schemas import LONG, TEXT, TIME, build_schema

COOLDOWN_KEY = ("account_orig", "rule_triggered")

_KEY_FIELDS = dict.fromkeys(COOLDOWN_KEY, TEXT)
NOTIFICATION_SCHEMA = build_schema(
    {"id": LONG, **_KEY_FIELDS, "detected_at": TIME, "held_before": LONG}
)
# Each key's last notification time and the number of alerts suppressed since then.
COOLDOWN_STATE_SCHEMA = build_schema({**_KEY_FIELDS, "sent_ms": LONG, "held": LONG})

_COOLDOWNS_PER_BLOCK = 8
_BLOCK_KEY = (*COOLDOWN_KEY, "block")


def _with_notification_chains(per_timestamp: DataFrame, cooldown_ms: int) -> DataFrame:
    """Add ``chain``: the block's notification times from each timestamp on, assuming it is sent."""
    desc_window = Window.partitionBy(*_BLOCK_KEY).orderBy(desc("ms"))
    after_cooldown = desc_window.rangeBetween(Window.unboundedPreceding, -cooldown_ms)
    extended_chain = array_prepend(
        coalesce(last("chain").over(after_cooldown), array()), col("ms")
    )
    chains = per_timestamp.withColumn("chain", array("ms"))
    for _ in range(_COOLDOWNS_PER_BLOCK - 1):
        chains = chains.withColumn("chain", extended_chain)
    return chains.withColumn("previous_ms", lead("ms").over(desc_window))


def _find_carryover_cooldowns(chains: DataFrame, cooldown_ms: int) -> DataFrame:
    """Return the start time, ``before_ms``, of the cooldown carried into each block, if any."""
    block_size_ms = cooldown_ms * _COOLDOWNS_PER_BLOCK
    # A cooldown from an earlier block can only suppress alerts in this block's first cooldown period.
    can_be_first = (
        coalesce("previous_ms", "block") < greatest("block", "sent_ms") + cooldown_ms
    )
    outcomes = (
        chains.filter(can_be_first)
        .groupBy(
            *COOLDOWN_KEY, "sent_ms", array_max("chain").alias("last_ms"), size("chain")
        )
        .agg(F.max("ms").alias("ms"))
    )

    def merge_outcome(last_sent_times: Column, outcome: Column) -> Column:
        is_suppressed = outcome.ms < element_at(last_sent_times, -1) + cooldown_ms
        return when(is_suppressed, last_sent_times).otherwise(
            array_append(last_sent_times, outcome.last_ms)
        )

    sorted_outcomes = sort_array(
        collect_list(record(ms=col("ms"), last_ms=col("last_ms")))
    )
    return (
        outcomes.groupBy(*COOLDOWN_KEY, "sent_ms")
        .agg(aggregate(sorted_outcomes, array("sent_ms"), merge_outcome).alias("lasts"))
        .select(*COOLDOWN_KEY, explode("lasts").alias("before_ms"))
        .groupBy(
            *COOLDOWN_KEY,
            (floor_to_interval("before_ms", block_size_ms) + block_size_ms).alias(
                "block"
            ),
        )
        .agg(F.max("before_ms").alias("before_ms"))
    )


def compute_cooldowns(
    alerts: DataFrame, state: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Return the cooldowns that the alerts start or fall into, given each key's previous ``state``.

    Each cooldown has the ``id`` of the alert that started it, or null if it came from ``state``.
    """
    cooldown_ms = cooldown // timedelta(milliseconds=1)
    key_columns = list(COOLDOWN_KEY)
    if cooldown_ms <= 0:
        raise ValueError(f"the pause must be at least a millisecond: {cooldown}")
    # Only the first alert per timestamp can be sent, so the others are reduced to a count.
    per_timestamp = (
        alerts.groupBy(*key_columns, to_millis("detected_at").alias("ms"))
        .agg(F.min("id").alias("id"), count("*").alias("count"))
        .withColumn(
            "block", floor_to_interval("ms", cooldown_ms * _COOLDOWNS_PER_BLOCK)
        )
    )
    block_state = (
        per_timestamp.select(*_BLOCK_KEY)
        .distinct()
        .join(state.drop("held"), key_columns)
    )
    chains = _with_notification_chains(
        per_timestamp.join(block_state, list(_BLOCK_KEY), "left"), cooldown_ms
    )

    prior_sent_ms = greatest("before_ms", "sent_ms")
    is_cooldown_expired = coalesce(col("ms") >= prior_sent_ms + cooldown_ms, lit(True))
    sent_times = F.min(when(is_cooldown_expired, col("chain"))).over(
        Window.partitionBy(*_BLOCK_KEY)
    )
    last_sent_ms = array_max(F.filter("sends", lambda sent_ms: sent_ms <= col("ms")))
    is_sent = last_sent_ms.eqNullSafe(col("ms"))
    return (
        chains.join(
            _find_carryover_cooldowns(chains, cooldown_ms), list(_BLOCK_KEY), "left"
        )
        .withColumn("sends", sent_times)
        .select(
            *key_columns,
            coalesce(last_sent_ms, prior_sent_ms).alias("sent_ms"),
            when(is_sent, col("id")).alias("id"),
            (col("count") - is_sent.cast("long")).alias("held"),
        )
        .unionByName(state, allowMissingColumns=True)
        .groupBy(*key_columns, "sent_ms")
        .agg(F.min("id").alias("id"), F.sum("held").alias("held"))
    )


def build_notifications(cooldowns: DataFrame) -> DataFrame:
    """Return the alerts to send, each with the number suppressed since the previous notification."""
    suppressed_count = lag("held", 1, 0).over(
        Window.partitionBy(*COOLDOWN_KEY).orderBy("sent_ms")
    )
    return (
        cooldowns.withColumns(
            {"held_before": suppressed_count, "detected_at": from_millis("sent_ms")}
        )
        .filter(col("id").isNotNull())
        .select(NOTIFICATION_SCHEMA.names)
    )


def get_latest_cooldowns(cooldowns: DataFrame) -> DataFrame:
    """Return each key's latest cooldown, used as state for the next ``compute_cooldowns`` call."""
    return cooldowns.groupBy(*COOLDOWN_KEY).agg(
        F.max("sent_ms").alias("sent_ms"), max_by("held", "sent_ms").alias("held")
    )
