"""Measure the impact of late and duplicate delivery on metrics and alerts using stored events."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    when,
)

from txnwatch.config import DEFAULT_DELAY_SECONDS, DEFAULT_RULES, Rules
from txnwatch.functions.columns import record, sum_or_zero
from txnwatch.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_to_interval,
    from_millis,
    to_millis,
)
from txnwatch.operators.rules import (
    Totals,
    WindowRule,
    event_aggregates,
    pane_merge_aggregates,
    build_window_rules,
)
from txnwatch.operators.transactions import deduplicate_transactions, is_fraud
from txnwatch.primitives.hopping import group_by_pane, group_by_window, with_pane
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.primitives.scans import max_aggregate, add_cumulative_aggregates
from txnwatch.storage import materialize

_WINDOW_INPUT_COLUMNS = ("name_orig", "txn_type", "amount", "old_balance_orig")


def _with_max_event_time(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate timestamped transactions and add ``event_ms`` and ``clock_ms``.

    ``clock_ms`` is the maximum event time among all events published strictly earlier. It is set
    for out-of-order events and may be null for the rest.
    """
    timestamped = events.filter(col("event_time").isNotNull()).withColumns(
        {"ms": to_millis("published_at"), "event_ms": to_millis("event_time")}
    )
    per_publish_time = timestamped.groupBy("ms").agg(
        F.min("event_ms").alias("oldest"),
        F.max("event_ms").alias("newest"),
        salt_bitmask(),
    )
    out_of_order = (
        add_cumulative_aggregates(
            per_publish_time, [], clock_ms=max_aggregate("newest")
        )
        .filter(col("oldest") < col("clock_ms"))
        .select("ms", "lanes", "clock_ms")
    )
    transactions = deduplicate_transactions(timestamped, "ms", "event_ms", *columns)
    return join_group_summary(transactions, out_of_order, ["ms"], "left").drop(
        "ms", "transaction_id"
    )


def sweep_watermark_delay(
    events: DataFrame, delays: Sequence[int] = (0, 5, 30, 60, 300, 3_600, 86_400)
) -> DataFrame:
    """Measure the late data that per-minute metrics would drop for each watermark delay in seconds."""

    def aggregate_late_data(delay_seconds: int) -> Column:
        watermark = col("clock_ms") - delay_seconds * SECOND_MS
        is_dropped = floor_to_interval("event_ms", MINUTE_MS) + MINUTE_MS <= watermark
        return record(
            delay_seconds=delay_seconds,
            behind_rows=sum_or_zero("copies", col("event_ms") < watermark),
            dropped_rows=sum_or_zero("copies", is_dropped),
            dropped_frauds=sum_or_zero("copies", is_dropped & is_fraud()),
            dropped_amount=sum_or_zero(col("amount") * col("copies"), is_dropped),
        )

    return (
        _with_max_event_time(events, "amount", "is_fraud")
        .filter(col("clock_ms").isNotNull())
        .agg(array(*map(aggregate_late_data, delays)).alias("delays"))
        .select(inline("delays"))
    )


def _window_key_columns(rule: WindowRule) -> list[Column]:
    return [
        lit(rule.name).alias("rule_triggered"),
        col("name_orig").alias("account_orig"),
        from_millis("window_ms").alias("window_start"),
    ]


def _is_triggered(rule: WindowRule, totals: Totals) -> Column:
    return coalesce(rule.fires(totals), lit(False))


def _compute_late_data_impact(
    transactions: DataFrame, rule: WindowRule, delay_ms: int
) -> DataFrame:
    hop, pane_totals = rule.hop, Totals.named()
    # Floor the watermark to the slide interval and clamp it to the pane's own windows, so that rows
    # that are late for the same windows are aggregated together.
    watermark = floor_to_interval(col("clock_ms") - delay_ms, hop.slide_ms)
    closed_ms = least(greatest(watermark, "pane_ms"), col("pane_ms") + hop.size_ms)
    panes = (
        with_pane(transactions.filter(rule.looks_at), hop)
        .groupBy("name_orig", "pane_ms", closed_ms.alias("closed_ms"))
        .agg(*event_aggregates(col("copies")))
    )
    is_on_time = col("window_ms") + hop.size_ms > col("closed_ms")
    on_time_totals = Totals(
        sum_or_zero(pane_totals.count, is_on_time),
        F.sum(when(is_on_time, pane_totals.amount)),
        F.max(when(is_on_time, pane_totals.balance)),
    )

    def could_differ(block_window: WindowSpec) -> Column:
        has_late_rows = F.max(col("closed_ms") > col("pane_ms")).over(block_window)
        return has_late_rows & rule.could_fire(pane_totals, block_window)

    return (
        group_by_window(panes, hop, could_differ)
        .agg(
            *pane_merge_aggregates(),
            on_time_totals.count.alias("live_count"),
            _is_triggered(rule, on_time_totals).alias("live"),
        )
        .filter(_is_triggered(rule, Totals.named()) != col("live"))
        .select(
            *_window_key_columns(rule),
            when(col("live"), "gained").otherwise("lost").alias("effect"),
            col("txn_count").alias("row_count"),
            (col("txn_count") - col("live_count")).alias("late_rows"),
        )
    )


def compute_late_data_alert_impact(
    events: DataFrame,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find window alerts that a streaming run loses or gains by dropping late rows.

    An alert can be gained when a dropped row had the largest balance or a negative amount.
    """
    transactions = materialize(
        _with_max_event_time(events, "event_time", *_WINDOW_INPUT_COLUMNS)
    )
    delay_ms = delay_seconds * SECOND_MS
    impacts = (
        _compute_late_data_impact(transactions, rule, delay_ms)
        for rule in build_window_rules(rules)
    )
    return reduce(DataFrame.unionByName, impacts)


def _compute_retry_impact(transactions: DataFrame, rule: WindowRule) -> DataFrame:
    panes = group_by_pane(transactions.filter(rule.looks_at), rule.hop).agg(
        *event_aggregates(col("copies")), *event_aggregates(prefix="once_")
    )
    totals = Totals.named()

    def could_differ(block_window: WindowSpec) -> Column:
        has_duplicates = F.max(totals.count > col("once_txn_count")).over(block_window)
        return has_duplicates & rule.could_fire(totals, block_window)

    return (
        group_by_window(panes, rule.hop, could_differ)
        .agg(*pane_merge_aggregates(), *pane_merge_aggregates("once_"))
        .filter(rule.fires(totals) & ~_is_triggered(rule, Totals.named("once_")))
        .select(
            *_window_key_columns(rule),
            col("txn_count").alias("row_count"),
            col("once_txn_count").alias("distinct_count"),
        )
    )


def find_retry_induced_alerts(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find window alerts that would not be raised under exactly-once delivery."""
    transactions = deduplicate_transactions(
        events, "event_time", *_WINDOW_INPUT_COLUMNS
    )
    impacts = (
        _compute_retry_impact(transactions, rule) for rule in build_window_rules(rules)
    )
    return reduce(DataFrame.unionByName, impacts)
