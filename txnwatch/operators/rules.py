"""Batch implementations of the four fraud rules.

Nothing is deduplicated: duplicate events each count, and a burst raises an alert for every
window that covers it. ``txnwatch.streaming.rules`` applies the same definitions to a stream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from txnwatch.config import DEFAULT_RULES, Hop, Rules
from txnwatch.functions.times import from_millis, to_millis, utc_now
from txnwatch.operators.transactions import is_cash_out, is_outflow, is_transfer
from txnwatch.primitives.hopping import group_by_pane, group_by_window
from txnwatch.primitives.interval_join import JoinSide, interval_join
from txnwatch.schemas import (
    ALERT_COLUMNS,
    DRAIN_ACCOUNT,
    HIGH_AMOUNT,
    RAPID_FIRE,
    SPLIT_AMOUNT,
    TYPE_PATTERN,
)

MAX_RISK_SCORE = 100.0

# The txn_type values for window alerts and for transfer/cash-out pair alerts.
WINDOW_TXN_TYPE = "MULTI"
PAIR_TXN_TYPE = "TRANSFER_CASHOUT"

# Floating-point sums depend on summation order, but vary by far less than this factor.
_SUM_TOLERANCE_FACTOR = 1.000001


def _build_alert_columns(rule: str, **overrides: Column | str | float) -> list[Column]:
    """Return the alert columns in schema order, using the input column unless overridden."""
    overrides["rule_triggered"] = rule
    return [lit(overrides.get(name, col(name))).alias(name) for name in ALERT_COLUMNS]


def _amount_risk_score(amount: Column, rules: Rules) -> Column:
    return least(lit(MAX_RISK_SCORE), amount / rules.amount_per_risk_point)


def high_amount_alerts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return an alert for each transfer or cash-out above the threshold. Supports streaming."""
    alert_columns = _build_alert_columns(
        HIGH_AMOUNT,
        account_orig=col("name_orig"),
        account_dest=col("name_dest"),
        risk_score=_amount_risk_score(col("amount"), rules),
    )
    return events.filter(is_high_amount(rules)).select(alert_columns)


def is_high_amount(rules: Rules) -> Column:
    return is_outflow() & (col("amount") > rules.amount_threshold)


@dataclass(frozen=True)
class Totals:
    """Aggregate columns that a window rule evaluates for one sender's window."""

    count: Column
    amount: Column
    balance: Column

    @classmethod
    def named(cls, prefix: str = "") -> "Totals":
        return cls(*(col(prefix + name) for name in ("txn_count", "amount", "balance")))


@dataclass(frozen=True)
class WindowRule:
    """A rule evaluated on the totals of each sender's sliding windows."""

    name: str
    hop: Hop
    looks_at: Column
    fires: Callable[[Totals], Column]
    risk: Callable[[Totals], Column]
    # Pruning predicate over a block of panes or events: false only if no window in it can trigger.
    # Without a window spec it is a plain aggregate, for rows that are grouped by block.
    could_fire: Callable[[Totals, WindowSpec | None], Column]


def _apply_window_spec(window_spec: WindowSpec | None, aggregate: Column) -> Column:
    return aggregate if window_spec is None else aggregate.over(window_spec)


def rapid_fire(rules: Rules = DEFAULT_RULES) -> WindowRule:
    limit = rules.rapid_count_limit
    risk_per_txn = rules.rapid_risk_per_transaction
    return WindowRule(
        RAPID_FIRE,
        rules.rapid_hop,
        looks_at=lit(True),
        fires=lambda window: window.count > limit,
        risk=lambda window: least(
            lit(MAX_RISK_SCORE), window.count * float(risk_per_txn)
        ),
        could_fire=lambda pane, window_spec: _apply_window_spec(
            window_spec, F.sum(pane.count)
        )
        > limit,
    )


def is_draining(amount: Column, balance: Column, min_ratio: Column | float) -> Column:
    return (balance > 0) & (amount > balance * min_ratio)


def drain_account(rules: Rules = DEFAULT_RULES) -> WindowRule:
    def could_fire(pane: Totals, window_spec: WindowSpec) -> Column:
        max_outflow = _apply_window_spec(
            window_spec, F.sum(when(pane.amount > 0, pane.amount))
        )
        min_balance = _apply_window_spec(
            window_spec, F.min(when(pane.balance > 0, pane.balance))
        )
        return max_outflow * _SUM_TOLERANCE_FACTOR > min_balance * rules.drain_share

    return WindowRule(
        DRAIN_ACCOUNT,
        rules.drain_hop,
        looks_at=is_outflow(),
        fires=lambda window: is_draining(
            window.amount, window.balance, rules.drain_share
        ),
        risk=lambda window: lit(float(rules.drain_risk)),
        could_fire=could_fire,
    )


def build_split_amount_rule(rules: Rules = DEFAULT_RULES) -> WindowRule:
    """Build the optional structuring rule, which detects amounts split to evade HIGH_AMOUNT.

    It triggers when outflows at or below the threshold sum to more than the threshold within
    the drain rule's window.
    """
    amount = col("amount")
    threshold = rules.amount_threshold
    return WindowRule(
        SPLIT_AMOUNT,
        rules.drain_hop,
        looks_at=is_outflow() & (amount > 0) & (amount <= threshold),
        fires=lambda window: window.amount > threshold,
        risk=lambda window: _amount_risk_score(window.amount, rules),
        could_fire=lambda pane, window_spec: _apply_window_spec(
            window_spec, F.sum(pane.amount)
        )
        * _SUM_TOLERANCE_FACTOR
        > threshold,
    )


def build_window_rules(rules: Rules = DEFAULT_RULES) -> tuple[WindowRule, WindowRule]:
    return rapid_fire(rules), drain_account(rules)


def event_aggregates(weight: Column | None = None, prefix: str = "") -> list[Column]:
    """Return the ``Totals`` aggregates over events, weighting each row by ``weight``.

    Rows whose weight is null are excluded.
    """
    weight = lit(1) if weight is None else weight
    return [
        F.sum(weight).alias(f"{prefix}txn_count"),
        F.sum(col("amount") * weight).alias(f"{prefix}amount"),
        F.max(when(weight.isNotNull(), col("old_balance_orig"))).alias(
            f"{prefix}balance"
        ),
    ]


def pane_merge_aggregates(prefix: str = "") -> list[Column]:
    """Return the aggregates that merge per-pane ``Totals``."""
    agg_funcs = {"txn_count": F.sum, "amount": F.sum, "balance": F.max}
    return [
        agg_func(prefix + name).alias(prefix + name)
        for name, agg_func in agg_funcs.items()
    ]


def window_label_aggregates() -> list[Column]:
    """Return the aggregates that label a window alert: max transaction id and max event time."""
    return [F.max(name).alias(name) for name in ("transaction_id", "event_time")]


def find_triggered_windows(
    panes: DataFrame, rule: WindowRule, *extra_aggs: Column
) -> DataFrame:
    """Return the windows that trigger the rule, with their totals and any extra aggregates."""
    totals = Totals.named()
    windows = group_by_window(
        panes, rule.hop, lambda window_spec: rule.could_fire(totals, window_spec)
    )
    return windows.agg(*pane_merge_aggregates(), *extra_aggs).filter(rule.fires(totals))


def to_window_alerts(
    windows: DataFrame, rule: WindowRule, window_start: Column
) -> DataFrame:
    """Project triggered windows to the alert schema, followed by ``window_start``."""
    alert_columns = _build_alert_columns(
        rule.name,
        account_orig=col("name_orig"),
        account_dest="",
        txn_type=WINDOW_TXN_TYPE,
        risk_score=rule.risk(Totals.named()),
    )
    return windows.select(*alert_columns, window_start.alias("window_start"))


def detect_window_alerts(events: DataFrame, rule: WindowRule) -> DataFrame:
    """Return an alert for each sender and window that triggers the rule."""
    panes = group_by_pane(events.filter(rule.looks_at), rule.hop).agg(
        *event_aggregates(), *window_label_aggregates()
    )
    triggered_windows = find_triggered_windows(panes, rule, *window_label_aggregates())
    return to_window_alerts(triggered_windows, rule, from_millis("window_ms"))


def detect_rapid_fire_alerts(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect senders with too many transactions, of any type, in a sliding window."""
    return detect_window_alerts(events, rapid_fire(rules))


def drain_account_alerts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect senders whose outflow in a sliding window exceeds a fraction of its max balance."""
    return detect_window_alerts(events, drain_account(rules))


def _build_join_side(
    df: DataFrame, role: str, account_col: str, keep: Sequence[str]
) -> JoinSide:
    """Build a join side keyed by ``account_col``, prefixing the other columns with ``role``."""
    side_df = df.filter(
        col(account_col).isNotNull()
        & col("amount").isNotNull()
        & col("event_time").isNotNull()
    ).select(
        col(account_col).alias("account"),
        col("transaction_id").alias(f"{role}_id"),
        to_millis("event_time").alias(f"{role}_ms"),
        *(col(name).alias(f"{role}_{name}") for name in ("amount", *keep)),
    )
    return JoinSide(side_df, f"{role}_ms")


def build_pair_join_sides(
    events: DataFrame, keep: Sequence[str] = ()
) -> tuple[JoinSide, JoinSide]:
    """Return transfers keyed by receiver and cash-outs keyed by sender, with join key ``account``.

    The ``id``, ``ms``, ``amount`` and ``keep`` columns are prefixed with ``transfer_`` and
    ``next_`` respectively. A transfer's sender is ``transfer_name_orig``.
    """
    return (
        _build_join_side(
            events.filter(is_transfer()), "transfer", "name_dest", ["name_orig", *keep]
        ),
        _build_join_side(events.filter(is_cash_out()), "next", "name_orig", keep),
    )


def join_cash_out_pairs(
    transfers: JoinSide, cash_outs: JoinSide, rules: Rules
) -> DataFrame:
    """Join each transfer to its receiver's cash-outs that meet the time limit and amount ratio."""
    meets_min_amount = (
        col("next_amount") >= col("transfer_amount") * rules.cash_out_share
    )
    return interval_join(transfers, cash_outs, rules.cash_out_ms, meets_min_amount)


def to_pair_alerts(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project transfer/cash-out pairs to the alert schema, followed by ``transfer_id``."""
    alert_columns = _build_alert_columns(
        TYPE_PATTERN,
        transaction_id=col("next_id"),
        account_orig=col("transfer_name_orig"),
        account_dest=col("account"),
        txn_type=PAIR_TXN_TYPE,
        amount=col("transfer_amount") + col("next_amount"),
        risk_score=float(rules.cash_out_risk),
        event_time=from_millis("next_ms"),
    )
    return pairs.select(*alert_columns, "transfer_id")


def detect_type_pattern_alerts(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for each transfer/cash-out pair where the receiver withdraws most of it."""
    return to_pair_alerts(
        join_cash_out_pairs(*build_pair_join_sides(events), rules), rules
    )


def union_alerts(*alert_dfs: DataFrame) -> DataFrame:
    """Union the alerts of several rules, dropping rule-specific columns."""
    return reduce(
        DataFrame.unionByName, (df.select(*ALERT_COLUMNS) for df in alert_dfs)
    )


def all_alerts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the alerts of all four rules."""
    return union_alerts(
        high_amount_alerts(events, rules),
        detect_rapid_fire_alerts(events, rules),
        drain_account_alerts(events, rules),
        detect_type_pattern_alerts(events, rules),
    )


def with_detected_at(alerts: DataFrame) -> DataFrame:
    """Add the current UTC timestamp as ``detected_at``."""
    return alerts.withColumn("detected_at", utc_now())
