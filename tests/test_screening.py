"""Check that prefiltering idle windows saves state and changes no alerts. All data is synthetic."""

import random
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import lit

from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    FileStreamSource,
    at,
    make_cash_out,
    column,
    make_event,
    make_df,
    message,
)
from txnwatch.operators import rules as batch_rules
from txnwatch.plans import streams
from txnwatch.plans.streams_sql import DETECT_FRAUD_RESTART_SQL
from txnwatch.schemas import MESSAGE_SCHEMA
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.streaming import rules
from txnwatch.streaming.detector import Detector, RuleStream
from txnwatch.streaming.ordering import EventTimeSorter
from txnwatch.streaming.runtime import Run, append_to_files
from txnwatch.streaming.screening import WindowPrefilter

BACKGROUND_EVENT_COUNT = 20_000


def measure_burst_state_bytes(spark, folder: str, query) -> int:
    """Run a query on one burst among many low-activity senders and return its state size in bytes."""
    events = [make_event(f"A{n}", n) for n in range(BACKGROUND_EVENT_COUNT)] + [
        make_event("burst", 500)
    ] * 4
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_root.iterdir())
    alerts = query(spark, write_tables(folder, {"txn_events": events}))
    assert column(alerts, "account_orig") == ["burst"] * 6
    changelogs = (
        path
        for new_dir in set(checkpoint_root.iterdir()) - existing_dirs
        for path in new_dir.rglob("*.changelog")
    )
    return sum(path.stat().st_size for path in changelogs)


def test_low_activity_senders_add_no_state_for_any_rule(spark, folder):
    assert (
        0
        < measure_burst_state_bytes(spark, folder, streams.stream_all_alerts)
        < 200_000
    )


def test_low_activity_senders_add_no_rapid_fire_state(spark, folder):
    assert (
        0
        < measure_burst_state_bytes(spark, folder, streams.stream_rapid_fire)
        < 200_000
    )


def test_windows_spanning_blocks_and_micro_batches_retain_all_events(spark, folder):
    rng = random.Random(5)
    outflows = [
        make_cash_out(
            rng.choice([None, "", "A", "A", "A", "A", f"B{rng.randrange(40)}"]),
            10 * rng.randrange(1200) - rng.choice([0, 0.001]),
            rng.choice([None, -60.0, 1.0, 30.0, 90.0]),
            old_balance_orig=rng.choice([None, 0.0, 100.0, 100.0, 5000.0]),
        )
        for _ in range(900)
    ]
    events = [
        *sorted(outflows, key=lambda row: row["event_time"]),
        make_event("clock", 20_000),
    ]
    source = FileStreamSource(spark, folder)
    job = RuleStream(
        source.stream,
        rules.all_alerts,
        folder,
        windows=batch_rules.build_window_rules(),
    )
    for batch in (events[:400], events[400:403], events[403:]):
        source.deliver(batch)
        job.start(Run(f"{folder}/checkpoint"))
    assert_same_rows(job.read(), batch_rules.all_alerts(make_df(spark, events)))
    alert_counts = Counter(column(job.read(), "rule_triggered"))
    assert min(alert_counts["RAPID_FIRE"], alert_counts["DRAIN_ACCOUNT"]) > 50


def test_late_events_do_not_reopen_filtered_windows_while_detection_lags(spark, folder):
    source = FileStreamSource(spark, folder)
    rule = batch_rules.rapid_fire()
    quarantine = Quarantine(spark, f"{folder}/late")
    prefilter = WindowPrefilter([rule], lit(True))
    sorter = EventTimeSorter(
        source.stream, f"{folder}/ordered", quarantine, screen=prefilter
    )
    bursts = [make_event("A", 1), make_event("B", 1000)] * 4
    for batch in (
        [make_event("A", 0), make_event("B", 1000)],
        [*bursts, make_event("clock", 2000)],
    ):
        source.deliver(batch)
        sorter.start(Run(f"{folder}/order")).awaitTermination()
    alerts = rules.window_alerts(rules.with_event_time_watermark(sorter.stream()), rule)
    append_to_files(
        alerts, f"{folder}/alerts", Run(f"{folder}/detect")
    ).awaitTermination()
    actual_df = spark.read.parquet(f"{folder}/alerts").select("account_orig", "amount")
    assert_same_rows(actual_df, [("B", 5.0)] * 6)


def test_rejected_message_does_not_close_windows(spark, folder):
    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    rejected = message(make_event("broken on purpose", 9000, amount=12345.5))
    rejected["payload"] = rejected["payload"].replace("12345.5", "1e999")
    for last_message in (rejected, message(make_event("clock", 1000))):
        source.deliver(
            [message(make_event("A", 0)), message(make_event("A", 1)), last_message]
        )
        Detector(source.stream, outputs, f"{folder}/checkpoint").run_available()
    assert column(outputs.alert_table.read(), "rule_triggered") == ["RAPID_FIRE"] * 6


def test_restarted_detector_stores_no_state_for_low_activity_windows(spark, folder):
    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    detector = Detector(source.stream, outputs, f"{folder}/checkpoint")
    background_events = [make_event(f"A{n}", n) for n in range(4000)]
    half_burst = [make_event("burst", 1999)] * 2
    late_events, state_metrics = [make_event("A500", 500)] * 4, []
    for batch in (
        [*background_events[:2000], *half_burst],
        [*late_events, *half_burst, *background_events[2000:]],
    ):
        source.deliver([*map(message, batch)])
        for progress in detector.run_available().queries["detect"].recentProgress:
            state_metrics += progress["stateOperators"]
    assert column(outputs.alert_table.read(), "account_orig") == ["burst"] * 6
    assert sum(metrics["numRowsUpdated"] for metrics in state_metrics) < len(
        background_events
    )


def test_restarted_detector_retains_windows_with_edge_case_and_duplicate_events(
    spark, folder
):
    events = [
        make_cash_out(sender, seconds, amount, old_balance_orig=100.0)
        for sender in (None, "", "A")
        for seconds in (None, 0, 5999, 6001, 12_000)
        for amount in (None, 45.0)
    ]
    messages = [
        *map(message, [*events, *events, make_event("clock", 20_000)]),
        {"payload": ""},
        {},
    ]
    data_dir = write_tables(folder, {"txn_messages": messages})
    totals = streams.detect_fraud_restart(spark, data_dir, stop_at=at(6000))
    assert_matches_sql(totals, DETECT_FRAUD_RESTART_SQL, data_dir)
    assert {"RAPID_FIRE", "DRAIN_ACCOUNT"} <= set(column(totals, "label"))
