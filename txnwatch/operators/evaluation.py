"""Evaluate the rules against fraud labels at the transaction level."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    try_divide,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import explode_structs, record, sum_or_zero
from txnwatch.functions.times import from_millis, to_millis
from txnwatch.operators.rules import (
    high_amount_alerts,
    union_alerts,
    detect_window_alerts,
    build_window_rules,
)
from txnwatch.operators.tracing import (
    PAIR_INPUT_COLUMNS,
    RULE_FLAG_COLUMNS,
    RULE_INPUT_COLUMNS,
    build_cash_out_legs,
    build_transfer_legs,
    with_rule_flags,
)
from txnwatch.operators.transactions import is_fraud, is_labelled
from txnwatch.primitives.interval_join import JoinSide, interval_join
from txnwatch.primitives.lanes import SaltedRows, join_group_summary, salt_bitmask
from txnwatch.primitives.partners import aggregate_matches
from txnwatch.primitives.scans import max_aggregate, add_cumulative_aggregates
from txnwatch.storage import materialize


def is_flagged_by_any_rule() -> Column:
    return reduce(operator.or_, map(col, RULE_FLAG_COLUMNS.values()))


def compute_precision_recall(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each detector.

    The detectors are the individual rules, all rules combined and the source system's own flag.
    """
    detectors = {
        **{name: col(flag) for name, flag in RULE_FLAG_COLUMNS.items()},
        "ANY_RULE": is_flagged_by_any_rule(),
        "SOURCE_FLAG": col("is_flagged_fraud").eqNullSafe(1),
    }
    fraud_label = is_fraud()
    confusion_matrices = (
        record(
            detector=name,
            true_positives=count_if(is_flagged & fraud_label),
            false_positives=count_if(is_flagged & ~fraud_label),
            false_negatives=count_if(~is_flagged & fraud_label),
            true_negatives=count_if(~is_flagged & ~fraud_label),
        ).alias(f"matrix_{name}")
        for name, is_flagged in detectors.items()
    )
    true_positives = col("true_positives")
    return (
        with_rule_flags(events, "is_fraud", "is_flagged_fraud", rules=rules)
        .filter(is_labelled())
        .agg(*confusion_matrices)
        .select(explode_structs(col(f"matrix_{name}") for name in detectors))
        .withColumn(
            "precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def compute_rule_overlap(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate transaction and fraud counts and amounts for each combination of rule flags."""
    return (
        with_rule_flags(events, "is_fraud", rules=rules)
        .groupBy(*RULE_FLAG_COLUMNS.values())
        .agg(
            count("*").alias("txn_count"),
            count_if(is_fraud()).alias("fraud_count"),
            sum_or_zero("amount").alias("total_amount"),
            sum_or_zero("amount", where=is_fraud()).alias("fraud_amount"),
        )
    )


def with_last_alert_time(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the event time of the sender's latest alert at or before each transaction (as-of join)."""
    join_keys = ["name_orig", "ms"]
    timestamped = transactions.withColumn("ms", to_millis("event_time"))
    lookup_keys = (
        timestamped.dropna(subset=join_keys).groupBy(*join_keys).agg(salt_bitmask())
    )
    alert_times = alerts.dropna(subset=["account_orig", "event_time"]).select(
        col("account_orig").alias("name_orig"),
        to_millis("event_time").alias("ms"),
        col("event_time").alias("alert_time"),
    )
    timeline = materialize(
        lookup_keys.unionByName(alert_times, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("lanes").alias("lanes"), F.max("alert_time").alias("alert_time"))
    )
    last_alert_times = add_cumulative_aggregates(
        timeline,
        ["name_orig"],
        inclusive=True,
        last_alert_time=max_aggregate("alert_time"),
    ).dropna(subset=["lanes", "last_alert_time"])
    return join_group_summary(timestamped, last_alert_times, join_keys, "left").drop(
        "ms", "alert_time"
    )


def _get_latest_pair_alerts(
    transfers: DataFrame, cash_outs: DataFrame, missed_frauds: DataFrame, within_ms: int
) -> DataFrame:
    """Return the TYPE_PATTERN alerts that could be a sender's latest before a missed fraud.

    Pairs are never materialized. Each candidate is a transfer's last matching cash-out up to a
    cutoff: either the end of its time limit or a missed fraud by its sender within that limit.
    There are few such frauds, because RAPID_FIRE flags bursts. Negating the timestamps turns the
    lookup into finding the first match after the cutoff.
    """
    transfer_starts = transfers.select(
        "name_orig", "account", "bar", col("ms").alias("start_ms")
    )
    keyed_by_sender = transfer_starts.withColumns(
        {"receiver": col("account"), "account": col("name_orig")}
    )
    fraud_times = missed_frauds.select(
        col("name_orig").alias("account"), to_millis("event_time").alias("ms")
    )
    fraud_cutoffs = interval_join(
        JoinSide(keyed_by_sender, "start_ms"),
        JoinSide(fraud_times.dropna().distinct(), "ms"),
        within_ms,
        lit(True),
    ).select("name_orig", "receiver", "bar", "start_ms", "ms")
    cutoffs = transfer_starts.withColumn("ms", col("start_ms") + within_ms).union(
        fraud_cutoffs
    )
    time_reversed_sides = (
        df.distinct().withColumns({"ms": -col("ms"), "copies": lit(1)})
        for df in (materialize(cutoffs), cash_outs.select("account", "bar", "ms"))
    )
    last_cash_out_ms = -col("first_answer_ms")
    return (
        aggregate_matches(*time_reversed_sides, within_ms)
        .filter(last_cash_out_ms >= col("start_ms"))
        .select("name_orig", from_millis(last_cash_out_ms))
    )


def _get_prior_alerts(
    events: DataFrame, missed_frauds: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``(account_orig, event_time)`` of alerts, restricted to senders with missed frauds."""
    events = events.select("transaction_id", *RULE_INPUT_COLUMNS)
    salted = SaltedRows(events, "name_orig", by=spark_partition_id())
    sender_events = materialize(
        salted.join(missed_frauds.select("name_orig").distinct(), "left_semi")
    )
    non_pair_alerts = union_alerts(
        high_amount_alerts(sender_events, rules),
        *(
            detect_window_alerts(sender_events, rule)
            for rule in build_window_rules(rules)
        ),
    )
    legs = build_transfer_legs(
        sender_events, rules.cash_out_share
    ), build_cash_out_legs(events)
    pair_alerts = _get_latest_pair_alerts(*legs, missed_frauds, rules.cash_out_ms)
    return non_pair_alerts.select("account_orig", "event_time").union(pair_alerts)


def find_missed_fraud(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return labelled frauds that no rule flagged, with the time of the sender's latest prior alert."""
    missed_frauds = materialize(
        with_rule_flags(events, "is_fraud", rules=rules, only=is_fraud())
        .filter(~is_flagged_by_any_rule())
        .select("transaction_id", *PAIR_INPUT_COLUMNS)
    )
    return with_last_alert_time(
        missed_frauds, _get_prior_alerts(events, missed_frauds, rules)
    )
