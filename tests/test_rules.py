"""Boundary tests for the four rules and the per-minute metrics. Each sender is one test case."""

from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_cash_out,
    column,
    make_event,
    make_df,
    get_physical_plan,
    transfer,
)
from txnwatch import Rules
from txnwatch.operators import rules, tracing
from txnwatch.operators.metrics import compute_minute_metrics
from txnwatch.sources.tables import EVENTS


def count_alerts_by_sender(alerts) -> dict:
    return Counter(row["account_orig"] for row in alerts.collect())


def test_high_amount_uses_exclusive_threshold_and_exact_outflow_type(spark):
    events = [
        transfer("at threshold", "B", amount=200_000.0),
        transfer("a cent above", "B", amount=200_000.01),
        make_cash_out("no time", None, 300_000.0),
        make_cash_out("no amount", amount=None),
        make_event("payment", amount=300_000.0),
        make_event("lower case", txn_type="transfer", amount=300_000.0),
        make_event("no type", txn_type=None, amount=300_000.0),
        *[make_cash_out("retried", amount=300_000.0)] * 2,
    ]
    alerts = rules.high_amount_alerts(make_df(spark, events))
    assert count_alerts_by_sender(alerts) == {
        "a cent above": 1,
        "no time": 1,
        "retried": 2,
    }
    assert column(alerts, "risk_score") == [100.0] * 4


def test_rapid_fire_alerts_once_per_window_containing_burst(spark):
    bursts = {
        "three": [0, 0, 0],
        "four at once": [0, 0, 0, 0],
        "a full minute apart": [0, 20, 40, 60],
        "just inside": [0, 20, 40, 59.999],
        "one without time": [0, 0, 0, None],
        None: [5, 5, 5, 5],
    }
    events = [
        make_event(sender, time) for sender, times in bursts.items() for time in times
    ]
    alerts = rules.detect_rapid_fire_alerts(make_df(spark, events))
    assert count_alerts_by_sender(alerts) == {
        "four at once": 6,
        "just inside": 1,
        None: 6,
    }


def test_window_alert_uses_max_transaction_id_and_latest_event_time(spark):
    burst = [("9", 0, 1.0), ("10", 20, None), ("11", 40, 2.0), ("12", 59, 4.0)]
    events = [
        make_event("A", time, amount=amount, transaction_id=id_)
        for id_, time, amount in burst
    ]
    assert_same_rows(
        rules.detect_rapid_fire_alerts(make_df(spark, events)),
        [("9", "A", "", "MULTI", 7.0, "RAPID_FIRE", 80.0, at(59), at(0))],
    )


def test_drain_compares_outflow_with_max_positive_balance(spark):
    def make_outflow(sender, amount, balance, seconds=0):
        return make_cash_out(sender, seconds, amount, old_balance_orig=balance)

    events = [
        make_outflow("exactly 80%", 800, 1000),
        make_outflow("above 80%", 801, 1000),
        *(
            make_outflow(f"balance {balance}", 801, balance)
            for balance in (0, -5, None)
        ),
        *(make_outflow("largest counts", *args) for args in ((500, 1000), (200, 200))),
        *(
            make_outflow("outlasts largest", *args)
            for args in ((500, 1000, 0), (200, 200, 60))
        ),
        *(make_outflow("refunded", amount, 1000) for amount in (900, -200)),
        make_event("payment", amount=5000, old_balance_orig=1000),
    ]
    alerts = rules.drain_account_alerts(make_df(spark, events))
    assert count_alerts_by_sender(alerts) == {"above 80%": 10, "outlasts largest": 1}


def test_type_pattern_time_bounds_and_amount_ratio_are_inclusive(spark):
    cash_outs = {
        "same instant": [(0, 90)],
        "five minutes": [(300, 90)],
        "a millisecond late": [(300.001, 90)],
        "a millisecond early": [(-0.001, 90)],
        "too little": [(1, 89.99)],
        "twice": [(1, 90), (2, 500)],
    }
    events = [transfer(case, f"mule {case}") for case in cash_outs]
    events += [
        make_cash_out(f"mule {case}", *args)
        for case, case_args in cash_outs.items()
        for args in case_args
    ]
    events += [transfer("to self", "to self"), make_cash_out("to self")]
    events += [transfer("to nobody", None), make_cash_out(None)]
    alerts = rules.detect_type_pattern_alerts(make_df(spark, events))
    expected = {"same instant": 1, "five minutes": 1, "twice": 2, "to self": 1}
    assert count_alerts_by_sender(alerts) == expected


def test_thresholds_and_windows_are_configurable(spark):
    events = make_df(
        spark,
        [
            transfer("A", "B", 0, old_balance_orig=150),
            make_event("A", 100),
            make_cash_out("B", 900, 50),
        ],
    )
    custom_rules = Rules(
        amount_threshold=60,
        amount_per_risk_point=10,
        rapid_window_seconds=120,
        rapid_slide_seconds=120,
        rapid_count_limit=1,
        drain_window_seconds=60,
        drain_share=0.5,
        cash_out_seconds=900,
        cash_out_share=0.5,
    )
    assert rules.all_alerts(events).isEmpty()
    assert_same_rows(
        rules.all_alerts(events, custom_rules).select(
            "rule_triggered", "risk_score", "amount"
        ),
        [
            ("HIGH_AMOUNT", 10.0, 100.0),
            ("RAPID_FIRE", 40.0, 101.0),
            ("DRAIN_ACCOUNT", 90.0, 100.0),
            ("TYPE_PATTERN", 85.0, 150.0),
        ],
    )


@pytest.mark.parametrize(
    "settings",
    [{"rapid_slide_seconds": 7}, {"drain_share": 0}, {"cash_out_seconds": -1}],
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_minute_window_end_is_exclusive(spark):
    events = [
        make_event("A", 59.999, is_fraud=1),
        make_event("A", 60, amount=None),
        make_event("A", None),
    ]
    assert_same_rows(
        compute_minute_metrics(make_df(spark, events)),
        [
            (at(0), at(60), "PAYMENT", 1, 1.0, 1),
            (at(60), at(120), "PAYMENT", 1, None, 0),
        ],
    )


def test_alert_ids_are_stable_with_late_events_and_distinguish_null_from_empty(spark):
    events = [make_event(sender, 5) for sender in (None, "") for _ in range(4)]
    ids_before = column(tracing.build_alert_ids(make_df(spark, events)), "alert_id")
    ids_after = column(
        tracing.build_alert_ids(make_df(spark, [make_event("", 6), *events])),
        "alert_id",
    )
    assert ids_before == ids_after
    assert len(set(ids_before)) == 12 and max(map(len, ids_before)) <= 64


def test_high_amount_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(rules.high_amount_alerts(EVENTS.read(spark, sample_dir)))
    assert "GreaterThan(amount,200000.0)" in plan
    assert "Exchange" not in plan and "balance" not in plan


def test_rule_plans_avoid_nested_loop_joins_and_python_udfs(spark, sample_dir):
    plan = get_physical_plan(rules.all_alerts(EVENTS.read(spark, sample_dir)))
    for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plan
