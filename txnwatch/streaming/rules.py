"""Streaming implementations of the fraud rules and per-minute metrics.

Each window is emitted once, when the watermark passes its end, and is then evicted from state. The
watermark only advances between micro-batches, so rows in the same batch never make each other late.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    lit,
    size,
    timestamp_millis,
    unix_millis,
    window,
)

from txnwatch.config import DEFAULT_DELAY_SECONDS, DEFAULT_RULES, Hop, Rules
from txnwatch.functions.times import DAY_MS, MINUTE_MS, from_millis, to_millis
from txnwatch.operators import rules as batch_rules
from txnwatch.operators.metrics import to_metric_rows, metric_aggregates
from txnwatch.operators.rules import Totals, WindowRule
from txnwatch.streaming.screening import windows_column
from txnwatch.streaming.spread import SALTING_PLAN_TYPE, stripes

# Spark's watermark starts at the Unix epoch and would treat all pre-1970 events as late, so event
# time is shifted forward by 2,000 years. Query progress reports show the shifted times.
_EVENT_TIME_OFFSET_MS = 730_485 * DAY_MS


def with_event_time_watermark(
    events: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS
) -> DataFrame:
    """Add the watermarked ``instant`` column that the other functions in this module require.

    The observation reports the event count in the query progress. It also stops a rule's type
    filter from being pushed below the watermark, which events of every type must advance.
    """
    return (
        events.withColumn(
            "instant", timestamp_millis(to_millis("event_time") + _EVENT_TIME_OFFSET_MS)
        )
        .withWatermark("instant", f"{delay_seconds} seconds")
        .observe("transactions", count("*").alias("events"))
    )


def _windows(hop: Hop) -> Column:
    durations_ms = (hop.size_ms, hop.slide_ms, _EVENT_TIME_OFFSET_MS % hop.slide_ms)
    return window("instant", *(f"{ms} milliseconds" for ms in durations_ms))


def _window_start_ms() -> Column:
    return unix_millis("window.start") - _EVENT_TIME_OFFSET_MS


def window_alerts(events: DataFrame, rule: WindowRule) -> DataFrame:
    """Return alerts for a window rule. Spark partially aggregates rows before updating state.

    Events annotated by a ``WindowPrefilter`` are assigned only to their listed windows.
    """
    column_name = windows_column(rule)
    window_starts = (
        col(column_name)
        if column_name in events.columns
        else lit(None).cast("array<long>")
    )
    triggered_df = (
        events.filter(
            rule.looks_at & (window_starts.isNull() | (size(window_starts) > 0))
        )
        .withColumn("window", _windows(rule.hop))
        .filter(
            window_starts.isNull() | array_contains(window_starts, _window_start_ms())
        )
        .groupBy("name_orig", "window")
        .agg(*batch_rules.event_aggregates(), *batch_rules.window_label_aggregates())
        .filter(rule.fires(Totals.named()))
    )
    return batch_rules.to_window_alerts(
        triggered_df, rule, from_millis(_window_start_ms())
    )


def type_pattern_alerts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Emit an alert as soon as both a transfer and its matching cash-out have arrived.

    Rows stay in join state only while they can still match. Hot accounts are salted according to
    the ``spread`` column, if present.
    """
    if "spread" not in events.columns:
        events = events.withColumn("spread", lit(None).cast(SALTING_PLAN_TYPE))
    transfers, cash_outs = batch_rules.build_pair_join_sides(
        events, keep=["instant", "spread"]
    )
    pairs_df = batch_rules.join_cash_out_pairs(
        transfers._replace(stripes=partial(stripes, col("transfer_spread"))),
        cash_outs._replace(stripes=partial(stripes, col("next_spread"))),
        rules,
    )
    # Repeat the time-range condition on the watermarked columns so Spark can evict join state.
    start = col("transfer_instant")
    end = start + expr(f"INTERVAL {rules.cash_out_seconds} SECONDS")
    return batch_rules.to_pair_alerts(
        pairs_df.filter(col("next_instant").between(start, end)), rules
    )


def all_alerts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the union of the alerts from all four rules."""
    return batch_rules.union_alerts(
        batch_rules.high_amount_alerts(events, rules),
        *(
            window_alerts(events, rule)
            for rule in batch_rules.build_window_rules(rules)
        ),
        type_pattern_alerts(events, rules),
    )


def compute_minute_metrics(events: DataFrame) -> DataFrame:
    """Compute metrics over one-minute tumbling windows, emitted as each window closes."""
    grouped = events.groupBy(_windows(Hop(MINUTE_MS, MINUTE_MS)), "txn_type")
    return to_metric_rows(grouped.agg(*metric_aggregates()), _window_start_ms())
