"""Backtest rule parameters on historical data without rescanning it for each combination."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import (
    all_not_null,
    explode_literals,
    explode_structs,
    record,
    sum_or_zero,
)
from txnwatch.functions.times import MINUTE_MS, time_literal
from txnwatch.operators.rules import (
    Totals,
    drain_account,
    is_draining,
    event_aggregates,
    pane_merge_aggregates,
    rapid_fire,
)
from txnwatch.operators.tracing import (
    PAIR_INPUT_COLUMNS,
    build_cash_out_legs,
    explode_panes_to_triggered_windows,
    build_transfer_legs,
    get_non_pair_alert_keys,
)
from txnwatch.operators.transactions import (
    deduplicate_transactions,
    is_fraud,
    is_labelled,
    is_outflow,
)
from txnwatch.primitives.hopping import group_by_pane, group_by_window
from txnwatch.primitives.partners import aggregate_matches
from txnwatch.primitives.scans import Ordered, total
from txnwatch.schemas import OUTFLOW_TYPES, TYPE_PATTERN
from txnwatch.storage import materialize


def _sum_by_params(df: DataFrame, param_grid: Mapping[str, Sequence]) -> DataFrame:
    """Sum the non-parameter columns per parameter combination, zero-filling missing combinations."""
    grid_df = df.sparkSession.range(1, numPartitions=1)
    for name, values in param_grid.items():
        grid_df = grid_df.withColumn(name, explode_literals(values))
    measures = [name for name in df.columns if name not in param_grid]
    return (
        df.unionByName(grid_df.drop("id"), allowMissingColumns=True)
        .groupBy(*param_grid)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )


def _get_labelled_outflows(events: DataFrame, *columns: str) -> DataFrame:
    outflows = events.filter(is_outflow() & is_labelled())
    return deduplicate_transactions(
        outflows, "txn_type", "amount", "is_fraud", *columns
    )


def sweep_high_amount(
    events: DataFrame, step: int = 10_000, num_steps: int = 100
) -> DataFrame:
    """Compute alerts and detected fraud per type for thresholds from 0 to ``num_steps * step``."""
    amount = col("amount")
    # Bucket each transaction by the highest threshold it exceeds, or below 0 if it exceeds none.
    bucket_floor = floor(least(greatest(amount / step, lit(0)), lit(num_steps))) * step
    highest_exceeded = when(amount > bucket_floor, bucket_floor).otherwise(
        bucket_floor - step
    )
    counts = _get_labelled_outflows(events).select(
        "txn_type",
        highest_exceeded.alias("threshold"),
        lit(1).alias("flagged"),
        col("is_fraud").alias("frauds_caught"),
        when(is_fraud(), amount).alias("fraud_amount_caught"),
    )
    param_grid = {
        "txn_type": OUTFLOW_TYPES,
        "threshold": range(0, step * num_steps + 1, step),
    }
    type_window = Window.partitionBy("txn_type")
    cumulative_window = type_window.orderBy(desc("threshold"))
    cumulative_columns = ("flagged", "frauds_caught", "fraud_amount_caught")
    return (
        _sum_by_params(counts, param_grid)
        .select(
            *param_grid,
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in cumulative_columns
            ),
            F.sum("frauds_caught").over(type_window).alias("frauds"),
        )
        .filter(col("threshold") >= 0)
        .withColumn("precision", try_divide("frauds_caught", "flagged"))
        .withColumn("recall", try_divide("frauds_caught", "frauds"))
        .drop("frauds")
    )


def sweep_rapid_fire(
    events: DataFrame,
    window_seconds: Sequence[int] = (30, 60, 120),
    count_limits: Sequence[int] = (2, 3, 4, 5, 8),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts, accounts, flagged transactions and frauds per window length and count limit."""
    transactions = deduplicate_transactions(
        events, "name_orig", "event_time", "is_fraud"
    )
    panes = group_by_pane(transactions, rules.rapid_hop).agg(
        F.sum("copies").alias("txn_count"),
        count("*").alias("transactions"),
        count_if(is_fraud()).alias("frauds"),
        *(lit(None).cast("double").alias(unused) for unused in ("amount", "balance")),
    )

    def get_candidate_panes(seconds: int) -> DataFrame:
        loosest_rules = replace(
            rules, rapid_window_seconds=seconds, rapid_count_limit=min(count_limits)
        )
        candidate_panes = explode_panes_to_triggered_windows(
            panes, rapid_fire(loosest_rules)
        )
        return candidate_panes.withColumn("window_seconds", lit(seconds))

    param_grid = {"window_seconds": window_seconds, "count_limit": count_limits}
    per_account = (
        reduce(DataFrame.unionByName, map(get_candidate_panes, window_seconds))
        .withColumn("count_limit", explode_literals(count_limits))
        .filter(col("window_count") > col("count_limit"))
        .groupBy(*param_grid, "name_orig", "pane_ms", "transactions", "frauds")
        .agg(count_if("opens_window").alias("alert_count"))
        .groupBy(*param_grid, "name_orig")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            lit(1).alias("accounts"),
            F.sum("transactions").alias("flagged"),
            F.sum("frauds").alias("frauds_caught"),
        )
    )
    return _sum_by_params(per_account.drop("name_orig"), param_grid)


def sweep_drain_account(
    events: DataFrame,
    share_percents: Sequence[int] = (50, 70, 80, 90, 95),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count alerts, accounts and alerts containing fraud per drain share and balance basis.

    The basis is either the window's ``largest`` balance, as in the rule, or its ``opening`` balance.
    """
    balance = col("old_balance_orig")
    timestamped_balance = when(
        balance.isNotNull(), struct("event_time", "transaction_id", balance)
    )
    loosest_rule = drain_account(replace(rules, drain_share=min(share_percents) / 100))
    panes = group_by_pane(events.filter(loosest_rule.looks_at), loosest_rule.hop).agg(
        *event_aggregates(),
        F.min(timestamped_balance).alias("opening"),
        F.min(when(balance > 0, balance)).alias("least_balance"),
        F.max(is_fraud()).alias("has_fraud"),
    )
    worst_case = replace(Totals.named(), balance=col("least_balance"))
    windows = group_by_window(
        panes, loosest_rule.hop, partial(loosest_rule.could_fire, worst_case)
    ).agg(
        *pane_merge_aggregates(),
        F.min("opening").alias("opening"),
        F.max("has_fraud").alias("has_fraud"),
    )

    balance_by_basis = {
        "largest": col("balance"),
        "opening": col("opening.old_balance_orig"),
    }
    param_grid = {"basis": list(balance_by_basis), "share_percent": share_percents}
    per_account = (
        windows.select(
            "*",
            explode_structs(
                record(basis=k, base=v) for k, v in balance_by_basis.items()
            ),
        )
        .withColumn("share_percent", explode_literals(share_percents))
        .filter(is_draining(col("amount"), col("base"), col("share_percent") / 100))
        .groupBy(*param_grid, "name_orig")
        .agg(
            count("*").alias("alert_count"),
            lit(1).alias("accounts"),
            count_if("has_fraud").alias("fraud_alerts"),
        )
    )
    return _sum_by_params(per_account.drop("name_orig"), param_grid)


def sweep_type_pattern(
    events: DataFrame,
    max_minutes: Sequence[int] = (1, 5, 15),
    share_percents: Sequence[int] = (80, 90, 100),
) -> DataFrame:
    """Count pairs, transfers, fraudulent transfers and receivers per time limit and cash-out share."""
    transfers = build_transfer_legs(
        deduplicate_transactions(events, *PAIR_INPUT_COLUMNS, "is_fraud").withColumn(
            "share_percent", explode_literals(share_percents)
        ),
        share=col("share_percent") / 100,
    ).select(
        "transaction_id", "account", "ms", "bar", "copies", "is_fraud", "share_percent"
    )
    cash_outs = build_cash_out_legs(events).groupBy("account", "ms", "bar").count()

    # Time buckets depend on the time limit, so include the limit in the join key.
    join_sides = (
        side.withColumn("max_minutes", explode_literals(max_minutes)).withColumn(
            "account", concat_ws(":", "account", "max_minutes")
        )
        for side in (transfers, cash_outs.withColumnRenamed("count", "copies"))
    )
    matches = aggregate_matches(
        *join_sides, col("max_minutes").cast("long") * MINUTE_MS
    )
    param_grid = {"max_minutes": max_minutes, "share_percent": share_percents}
    per_receiver = (
        matches.filter("asks")
        .groupBy(*param_grid, "account")
        .agg(
            F.sum(col("copies") * col("partners")).alias("alert_count"),
            count("*").alias("transfers"),
            count_if(is_fraud()).alias("frauds_caught"),
            lit(1).alias("receivers"),
        )
    )
    return _sum_by_params(per_receiver.drop("account"), param_grid)


def _f1_score(
    true_positives: Column, flagged_count: Column, fraud_count: Column
) -> Column:
    return try_divide(true_positives * 2, flagged_count + fraud_count)


def tune_amount_threshold(
    events: DataFrame, test_start: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the threshold with the best training F1 per type and evaluate it on the test set.

    Events before ``test_start`` form the training set, and every training amount is a candidate.
    A single cumulative count over the amounts in descending order scores all candidates.
    ``default_test_f1`` is the test score of the configured threshold.
    """
    amount = col("amount")
    is_training = col("training")
    amount_counts = materialize(
        _get_labelled_outflows(
            events.filter(all_not_null("amount", "event_time")), "event_time"
        )
        .withColumn("training", col("event_time") < time_literal(test_start))
        .groupBy("txn_type", is_training, amount)
        .agg(count("*").alias("count"), count_if(is_fraud()).alias("frauds"))
    )
    # Both tables broadcast below are small: one row per outflow type.
    fraud_totals = (
        amount_counts.filter(is_training & (col("frauds") > 0))
        .groupBy("txn_type")
        .agg(F.sum("frauds").alias("all_frauds"))
    )
    train_f1 = _f1_score(col("caught"), col("flagged"), col("all_frauds"))
    best_thresholds = (
        Ordered.by(amount_counts.filter(is_training), ["txn_type"], [amount.desc()])
        .running(flagged=total("count"), caught=total("frauds"))
        .rows.fillna(0, ["flagged", "caught"])
        .join(broadcast(fraud_totals), "txn_type")
        .groupBy("txn_type")
        .agg(F.max(record(train_f1=train_f1, threshold=amount)).alias("best"))
        .select("txn_type", "best.*")
    )

    def compute_test_f1(threshold: Column | float) -> Column:
        is_flagged = ~is_training & (amount > threshold)
        fraud_count = sum_or_zero("frauds", ~is_training)
        return _f1_score(
            sum_or_zero("frauds", is_flagged),
            sum_or_zero("count", is_flagged),
            fraud_count,
        )

    return (
        amount_counts.join(broadcast(best_thresholds), "txn_type")
        .groupBy("txn_type", "threshold", "train_f1")
        .agg(
            compute_test_f1(col("threshold")).alias("test_f1"),
            compute_test_f1(rules.amount_threshold).alias("default_test_f1"),
        )
    )


def _count_pair_changes(
    events: DataFrame, proposed_rules: Rules, current_rules: Rules
) -> DataFrame:
    """Count kept, lost and gained TYPE_PATTERN pairs per sender without materializing the pairs.

    Pairs are counted under each configuration and under the stricter value of each parameter,
    which gives the kept pairs. The lost and gained counts are derived by subtraction.
    """

    def select_by_setting(before: Column, after: Column, both: Column) -> Column:
        setting = col("setting")
        return (
            when(setting == "before", before)
            .when(setting == "after", after)
            .otherwise(both)
        )

    min_amounts = [
        col("amount") * rules.cash_out_share
        for rules in (current_rules, proposed_rules)
    ]
    time_limits = [
        lit(rules.cash_out_ms).cast("long") for rules in (current_rules, proposed_rules)
    ]
    outflows = materialize(
        deduplicate_transactions(events.filter(is_outflow()), *PAIR_INPUT_COLUMNS)
    )
    transfers, cash_outs = (
        legs.groupBy("account", "ms", "amount", "name_orig")
        .agg(count("*").alias("copies"))
        .withColumn("setting", explode_literals(["before", "after", "both"]))
        .withColumns(
            {"account": concat_ws(":", "account", "setting"), "bar": match_amount}
        )
        for legs, match_amount in (
            (
                build_transfer_legs(outflows, share=1.0),
                select_by_setting(*min_amounts, greatest(*min_amounts)),
            ),
            (build_cash_out_legs(outflows), col("amount")),
        )
    )
    before_count, after_count, kept_count = (
        sum_or_zero(col("copies") * col("partners"), col("setting") == setting)
        for setting in ("before", "after", "both")
    )
    return (
        aggregate_matches(
            transfers, cash_outs, select_by_setting(*time_limits, least(*time_limits))
        )
        .filter("asks")
        .groupBy(col("name_orig").alias("account_orig"))
        .agg(
            kept_count.alias("kept"),
            (before_count - kept_count).alias("lost"),
            (after_count - kept_count).alias("gained"),
        )
        .withColumn("rule_triggered", lit(TYPE_PATTERN))
    )


def compute_rule_change_impact(
    events: DataFrame, proposed_rules: Rules, current_rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the distinct alerts that a configuration change would keep, lose and gain per rule.

    ``accounts_cleared`` counts accounts that would have no alerts left for the rule, and
    ``accounts_added`` counts those that would get their first.
    """

    def get_alert_keys(rules: Rules, is_proposed: bool) -> DataFrame:
        return get_non_pair_alert_keys(events, rules).withColumn(
            "is_proposed", lit(is_proposed)
        )

    in_current = col("before")
    in_proposed = col("after")
    kept_count, lost_count, gained_count = (
        col(name) for name in ("kept", "lost", "gained")
    )
    return (
        get_alert_keys(current_rules, False)
        .unionByName(get_alert_keys(proposed_rules, True))
        .groupBy("rule_triggered", "account_orig", "window_start", "transaction_id")
        .agg(
            (~F.min("is_proposed")).alias("before"), F.max("is_proposed").alias("after")
        )
        .groupBy("rule_triggered", "account_orig")
        .agg(
            count_if(in_current & in_proposed).alias("kept"),
            count_if(~in_proposed).alias("lost"),
            count_if(~in_current).alias("gained"),
        )
        .unionByName(_count_pair_changes(events, proposed_rules, current_rules))
        .groupBy("rule_triggered")
        .agg(
            *(F.sum(name).alias(name) for name in ("kept", "lost", "gained")),
            count_if(kept_count + gained_count == 0).alias("accounts_cleared"),
            count_if(kept_count + lost_count == 0).alias("accounts_added"),
        )
    )
