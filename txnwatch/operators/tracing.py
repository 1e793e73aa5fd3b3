"""Alert lineage: deterministic alert ids, episodes and contributing transactions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import all_not_null, fingerprint
from txnwatch.functions.times import explode_time_buckets, from_millis, to_millis
from txnwatch.operators.rules import (
    WindowRule,
    event_aggregates,
    find_triggered_windows,
    high_amount_alerts,
    is_high_amount,
    detect_type_pattern_alerts,
    detect_window_alerts,
    build_window_rules,
)
from txnwatch.operators.transactions import (
    deduplicate_transactions,
    is_cash_out,
    is_transfer,
)
from txnwatch.primitives.hopping import group_by_pane, with_pane
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.primitives.partners import aggregate_matches
from txnwatch.primitives.sessions import merge_spans
from txnwatch.schemas import HIGH_AMOUNT, RULE_NAMES, TYPE_PATTERN
from txnwatch.storage import materialize

# Event columns, other than the id, read by the pair rule and by the full rule set.
PAIR_INPUT_COLUMNS = ("txn_type", "amount", "name_orig", "name_dest", "event_time")
RULE_INPUT_COLUMNS = (*PAIR_INPUT_COLUMNS, "old_balance_orig")

# The flag column that ``with_rule_flags`` adds for each rule.
RULE_FLAG_COLUMNS = {name: name.lower() for name in RULE_NAMES}

_RULE_ACCOUNT_KEY = ("rule_triggered", "account_orig")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_non_pair_alert_keys(events: DataFrame, rules: Rules) -> DataFrame:
    """Return the unique key of each distinct alert for all rules except TYPE_PATTERN."""
    window_alerts = (
        detect_window_alerts(events, rule) for rule in build_window_rules(rules)
    )
    return _union_by_name(
        *(
            alerts.select(*_RULE_ACCOUNT_KEY, "window_start")
            for alerts in window_alerts
        ),
        high_amount_alerts(events, rules)
        .select(*_RULE_ACCOUNT_KEY, "transaction_id")
        .distinct(),
    )


def build_alert_ids(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each distinct alert an ``alert_id`` that is stable across reruns and backfills.

    A window alert is keyed by sender and window rather than by transaction id, so its id does
    not change when a late event arrives in the window.
    """
    pair_alerts = detect_type_pattern_alerts(
        deduplicate_transactions(events, *RULE_INPUT_COLUMNS), rules
    )
    alert_keys = _union_by_name(
        get_non_pair_alert_keys(events, rules),
        pair_alerts.select(*_RULE_ACCOUNT_KEY, "transaction_id", "transfer_id"),
    )
    window_ms = to_millis("window_start").alias("window_ms")
    return alert_keys.withColumn(
        "alert_id",
        fingerprint(*_RULE_ACCOUNT_KEY, window_ms, "transaction_id", "transfer_id"),
    )


def explode_panes_to_triggered_windows(panes: DataFrame, rule: WindowRule) -> DataFrame:
    """Return one row per pane and triggered window that contains it.

    Adds ``window_ms``, ``window_count`` (the window's row count) and ``opens_window``, which is
    true only for each window's first pane. A window collects at most one pane per slide interval.
    """
    pane_struct = struct(*(name for name in panes.columns if name != "name_orig"))
    return (
        find_triggered_windows(panes, rule, collect_list(pane_struct).alias("panes"))
        .select(
            "name_orig",
            "window_ms",
            col("txn_count").alias("window_count"),
            array_min("panes.pane_ms").alias("first_ms"),
            inline("panes"),
        )
        .withColumn("opens_window", col("pane_ms") == col("first_ms"))
        .drop("first_ms")
    )


def _build_rule_episodes(events: DataFrame, rule: WindowRule) -> DataFrame:
    window_size_ms = rule.hop.size_ms
    panes = group_by_pane(events.filter(rule.looks_at), rule.hop).agg(
        *event_aggregates()
    )
    # Windows that share a pane overlap, so each pane belongs to exactly one episode.
    spans = (
        explode_panes_to_triggered_windows(panes, rule)
        .groupBy("name_orig", "pane_ms")
        .agg(
            F.min("window_ms").alias("start_ms"),
            (F.max("window_ms") + window_size_ms).alias("end_ms"),
            count_if("opens_window").alias("alert_count"),
            F.max("txn_count").alias("txn_count"),
            F.max("amount").alias("amount"),
        )
    )
    sum_aggs = dict.fromkeys(["alert_count", "txn_count", "amount"], F.sum)
    return merge_spans(spans, ["name_orig"], 2 * window_size_ms, **sum_aggs).select(
        lit(rule.name).alias("rule_triggered"),
        col("name_orig").alias("account_orig"),
        from_millis("start_ms").alias("episode_start"),
        from_millis("end_ms").alias("episode_end"),
        *sum_aggs,
    )


def build_alert_episodes(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge overlapping window alerts into episodes that count each event only once."""
    return _union_by_name(
        *(_build_rule_episodes(events, rule) for rule in build_window_rules(rules))
    )


def _select_flagged_columns(df: DataFrame, rule: str) -> DataFrame:
    rule_triggered = lit(rule).alias("rule_triggered")
    return df.select(
        "transaction_id", rule_triggered, "alert_count", "name_orig", "amount"
    )


def _find_window_alert_transactions(
    transactions: DataFrame, rule: WindowRule, subset: DataFrame | None = None
) -> DataFrame:
    """Return the transactions contributing to the rule's alerts, limited to ``subset`` if given."""
    eligible_txns = transactions.filter(rule.looks_at)
    panes = group_by_pane(eligible_txns, rule.hop).agg(
        *event_aggregates(col("copies")), salt_bitmask()
    )
    pane_bounds = (
        F.min("pane_ms").alias("first_ms"),
        F.max("pane_ms").alias("last_ms"),
    )
    alerted_panes = (
        find_triggered_windows(
            panes, rule, *pane_bounds, bit_or("lanes").alias("lanes")
        )
        .withColumn(
            "pane_ms", explode_time_buckets("first_ms", "last_ms", rule.hop.slide_ms)
        )
        .groupBy("name_orig", "pane_ms")
        .agg(count("*").alias("alert_count"), bit_and("lanes").alias("lanes"))
    )
    candidate_txns = eligible_txns if subset is None else subset.filter(rule.looks_at)
    flagged_txns = join_group_summary(
        with_pane(candidate_txns, rule.hop), alerted_panes, ["name_orig", "pane_ms"]
    )
    return _select_flagged_columns(flagged_txns, rule.name)


def _build_legs(df: DataFrame, account_col: str) -> DataFrame:
    keyed_df = df.withColumns(
        {"account": col(account_col), "ms": to_millis("event_time")}
    )
    return keyed_df.filter(all_not_null(account_col, "event_time", "amount"))


def build_transfer_legs(events: DataFrame, share: Column | float) -> DataFrame:
    """Prepare transfers as the left side of ``aggregate_matches``.

    ``bar`` is the minimum matching cash-out amount: ``share`` times the transfer amount.
    """
    transfers = _build_legs(events.filter(is_transfer()), "name_dest")
    return transfers.withColumn("bar", col("amount") * share)


def build_cash_out_legs(events: DataFrame) -> DataFrame:
    """Prepare cash-outs as the right side of ``aggregate_matches``."""
    return _build_legs(events.filter(is_cash_out()), "name_orig").withColumn(
        "bar", col("amount")
    )


def find_paired_transactions(
    transactions: DataFrame, rules: Rules, *extra_columns: str
) -> DataFrame:
    """Return the distinct transactions in any TYPE_PATTERN pair; see ``aggregate_matches``."""
    columns = ("transaction_id", "account", "ms", "bar", "copies", *extra_columns)
    transfers = build_transfer_legs(transactions, rules.cash_out_share).select(*columns)
    return aggregate_matches(
        transfers, build_cash_out_legs(transactions).select(*columns), rules.cash_out_ms
    )


def find_flagged_transactions(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each transaction that contributes to an alert, with its alert count per rule."""
    transactions = materialize(deduplicate_transactions(events, *RULE_INPUT_COLUMNS))
    high_amount_txns = transactions.filter(is_high_amount(rules)).withColumnRenamed(
        "copies", "alert_count"
    )
    paired_txns = find_paired_transactions(transactions, rules, "name_orig", "amount")
    pair_count = col("copies") * col("partners")
    return _union_by_name(
        _select_flagged_columns(high_amount_txns, HIGH_AMOUNT),
        *(
            _find_window_alert_transactions(transactions, rule)
            for rule in build_window_rules(rules)
        ),
        _select_flagged_columns(
            paired_txns.withColumn("alert_count", pair_count), TYPE_PATTERN
        ),
    )


def with_rule_flags(
    events: DataFrame,
    *extra_columns: str,
    rules: Rules = DEFAULT_RULES,
    only: Column | None = None
) -> DataFrame:
    """Deduplicate transactions and flag, per rule, those that contribute to an alert.

    Keeps the id, ``RULE_INPUT_COLUMNS`` and ``extra_columns``. ``only`` filters the output; the
    rules are still evaluated on all events.
    """
    selected_columns = dict.fromkeys([*RULE_INPUT_COLUMNS, *extra_columns])
    transactions = materialize(deduplicate_transactions(events, *selected_columns))
    filtered_txns = transactions if only is None else transactions.filter(only)
    flagged_by_rule = {
        rule.name: _find_window_alert_transactions(transactions, rule, filtered_txns)
        for rule in build_window_rules(rules)
    }
    flagged_by_rule[TYPE_PATTERN] = find_paired_transactions(transactions, rules)

    flag_columns = [RULE_FLAG_COLUMNS[name] for name in flagged_by_rule]
    flag_dfs = (
        df.select("transaction_id", lit(True).alias(flag_col))
        for flag_col, df in zip(flag_columns, flagged_by_rule.values())
    )
    txn_flags = (
        _union_by_name(*flag_dfs)
        .groupBy("transaction_id")
        .agg(*(F.max(c).alias(c) for c in flag_columns))
    )
    return (
        filtered_txns.withColumn(RULE_FLAG_COLUMNS[HIGH_AMOUNT], is_high_amount(rules))
        .join(txn_flags, "transaction_id", "left")
        .fillna(False, list(RULE_FLAG_COLUMNS.values()))
    )
