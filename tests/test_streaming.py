"""Streaming tests for late data, restarts and failures. All data and outages are synthetic."""

import os
import random
import threading
from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    CSV_HEADER,
    FileStreamSource,
    alert,
    at,
    make_cash_out,
    column,
    get_parquet_mtimes,
    make_event,
    make_df,
    message,
    transfer,
)
from txnwatch import Rules
from txnwatch.jobs.dashboard import PANELS, Dashboard
from txnwatch.operators.rules import rapid_fire, detect_type_pattern_alerts
from txnwatch.plans.streams import detect_fraud_live
from txnwatch.plans.streams_sql import DETECT_FRAUD_RESTART_SQL, DETECT_FRAUD_SQL
from txnwatch.schemas import (
    ALERT_COLUMNS,
    MESSAGE_SCHEMA,
    STORED_ALERT_SCHEMA,
    TEXT,
    build_schema,
)
from txnwatch.sinks.outputs import Outputs
from txnwatch.sources.json_lines import stream_json_lines
from txnwatch.sources.replay import Replay
from txnwatch.sources.tables import ALERT_HISTORY, EVENT_MESSAGES
from txnwatch.streaming import rules
from txnwatch.streaming.dashboard import IncrementalDashboard, start_dashboard_refresh
from txnwatch.streaming.detector import Detector, RuleStream
from txnwatch.streaming.ingest import DeduplicatedEventTable, LedgerWatcher
from txnwatch.streaming.metrics import AuditedMetrics
from txnwatch.streaming.ordering import Slicing
from txnwatch.streaming.runtime import Run, append_to_files, parse_batch_id
from txnwatch.streaming.spread import HotAccountTracker


@pytest.fixture
def counting_state(spark):
    """Return a session whose streaming queries report state store row counts."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    return session


class FailingTopic:
    def publish(self, messages, load_id):
        raise ConnectionError("made-up outage")


def test_detector_resumes_after_stop_and_partial_batch_write(spark, folder):
    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    detector = Detector(source.stream, outputs, f"{folder}/checkpoint")

    source.deliver(
        [
            *map(
                message,
                [
                    make_event("busy", 0),
                    make_event("busy", 1),
                    transfer("A", "mule", 2),
                ],
            )
        ]
    )
    detector.run_available()
    assert outputs.alert_table.read().isEmpty()

    next_batch = [
        make_event("busy", 3),
        make_event("busy", 4),
        make_cash_out("mule", 5),
        make_event("clock", 1000),
    ]
    source.deliver([*map(message, next_batch), {"payload": "cut off on purpose {"}])
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(
            detector, outputs=replace(outputs, alert_topic=FailingTopic())
        ).run_available()
    assert column(outputs.alert_table.read(), "rule_triggered") == ["TYPE_PATTERN"]

    detector.run_available()
    alerts = outputs.alert_table.read()
    assert Counter(column(alerts, "rule_triggered")) == {
        "TYPE_PATTERN": 1,
        "RAPID_FIRE": 6,
    }
    assert column(alerts, "id") == list(range(1, 8))
    assert outputs.alert_topic.read().count() == 7
    assert column(outputs.metric_table.read(), "txn_count") == [1, 1, 4]
    assert column(outputs.bad_input.read(build_schema({"reason": TEXT})), "reason") == [
        "malformed"
    ]

    mtimes_before = get_parquet_mtimes(f"{folder}/out")
    detector.run_available()
    assert get_parquet_mtimes(f"{folder}/out") == mtimes_before


def test_sliced_backlog_resumes_without_gaps_or_duplicates(spark, folder, awkward_dir):
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    messages = EVENT_MESSAGES
    slice_config = Slicing(
        1, rows_per_file=messages.read(spark, awkward_dir).count() // 4 + 1
    )
    stream = messages.stream(spark, awkward_dir)
    detector = Detector(stream, outputs, f"{folder}/checkpoint", slicing=slice_config)

    class MidStreamFailingTopic:
        def publish(self, alerts, load_id):
            topic = (
                outputs.alert_topic if parse_batch_id(load_id) < 2 else FailingTopic()
            )
            return topic.publish(alerts, load_id)

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        replace(
            detector, outputs=replace(outputs, alert_topic=MidStreamFailingTopic())
        ).run_available()
    resumed_progress = detector.run_available().queries["detect"].recentProgress
    assert [progress["batchId"] for progress in resumed_progress][:2] == [2, 3]

    alerts = outputs.alert_table.read()
    assert_matches_sql(alerts.select(*ALERT_COLUMNS), DETECT_FRAUD_SQL, awkward_dir)
    assert_matches_sql(outputs.totals(), DETECT_FRAUD_RESTART_SQL, awkward_dir)


def test_slicing_reduces_state_size_without_changing_alerts(counting_state, folder):
    events = [make_event(f"A{n // 5}", 3 * n) for n in range(400)]
    random.Random(1).shuffle(events)
    source = FileStreamSource(counting_state, folder)
    for batch in (events[:200], events[200:]):
        source.deliver(batch)

    def run_rule_stream(name: str, slicing: Slicing):
        rule = partial(rules.window_alerts, rule=rapid_fire())
        job = RuleStream(source.stream, rule, f"{folder}/{name}", False, slicing)
        progress = (
            job.start(Run(f"{folder}/{name}/checkpoint"))
            .queries["detect"]
            .recentProgress
        )
        return job.read(), max(
            update["stateOperators"][0]["numRowsTotal"] for update in progress
        )

    unsliced_alerts, unsliced_state_rows = run_rule_stream("whole", Slicing())
    sliced_alerts, sliced_state_rows = run_rule_stream(
        "sliced", Slicing(bytes_per_core=1, rows_per_file=50)
    )
    assert_same_rows(sliced_alerts, unsliced_alerts)
    assert unsliced_alerts.count() > 300 and sliced_state_rows < unsliced_state_rows / 3


def test_events_at_or_before_unix_epoch_are_not_late(spark, folder):
    def make_message_at(row: dict, *date_parts: int) -> dict:
        return message({**row, "event_time": datetime(*date_parts)})

    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    burst = [make_message_at(make_event("burst"), 1969, 7, 20) for _ in range(4)]
    pair = [
        make_message_at(row, 1970, 1, 1)
        for row in (transfer("A", "mule"), make_cash_out("mule"))
    ]
    source.deliver([*burst, *pair, message(make_event("clock"))])
    Detector(source.stream, outputs, f"{folder}/checkpoint").run_available()
    alert_counts = Counter(column(outputs.alert_table.read(), "rule_triggered"))
    assert alert_counts == {"RAPID_FIRE": 6, "TYPE_PATTERN": 1}
    assert column(outputs.metric_table.read(), "window_start")[0] == datetime(
        1969, 7, 20
    )
    assert column(outputs.metric_table.read(), "txn_count") == [1, 1, 4]


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_reads_files_with_old_modification_time(spark, tmp_path, kind):
    source = FileStreamSource(spark, str(tmp_path), MESSAGE_SCHEMA)
    stream = (
        source.stream
        if kind == "parquet"
        else stream_json_lines(spark, f"{tmp_path}/inbox")
    )
    for payload, days_old in (("new", 0), ("old", 400)):
        path = tmp_path / "inbox" / payload
        if kind == "parquet":
            pq.write_table(pa.table({"payload": [payload]}), path)
        else:
            path.write_text(payload)
        os.utime(path, (0, path.stat().st_mtime - days_old * 86_400))
        append_to_files(
            stream, f"{tmp_path}/landed", Run(f"{tmp_path}/saved")
        ).awaitTermination()
    assert column(spark.read.parquet(f"{tmp_path}/landed"), "payload") == ["new", "old"]


def test_live_detector_excludes_late_events_only_from_closed_windows(spark, folder):
    on_time_events = [
        *(make_event("burst", 0) for _ in range(4)),
        make_event("clock", 1000),
    ]
    late_events = [
        *(make_event("late burst", 0) for _ in range(4)),
        make_cash_out("late and large", 0, 1e6),
    ]
    messages = [
        {**message(row), "published_at": at(arrival)}
        for arrival, rows in ((1000, on_time_events), (2000, late_events))
        for row in rows
    ]
    alerts = detect_fraud_live(spark, write_tables(folder, {"txn_messages": messages}))
    assert Counter(column(alerts, "account_orig")) == {"burst": 6, "late and large": 1}
    assert not spark.streams.active


@pytest.mark.parametrize(
    "slicing", [Slicing(), Slicing(bytes_per_core=1, rows_per_file=1)]
)
def test_late_event_reporting_is_independent_of_slice_size(spark, folder, slicing):
    source = FileStreamSource(spark, folder)
    rule = partial(rules.window_alerts, rule=rapid_fire(Rules(rapid_count_limit=0)))
    job = RuleStream(source.stream, rule, folder, False, slicing)
    for event_times in ([100, 0], [1, 95, 96, None]):
        source.deliver([make_event("A", event_time) for event_time in event_times])
        job.start(Run(f"{folder}/checkpoint"))
    assert column(spark.read.parquet(f"{folder}/late_events"), "event_time") == [
        at(1),
        at(95),
    ]
    assert column(job.read(), "event_time") == [at(0)] * 6


def test_rules_evict_expired_state(counting_state, folder):
    source = FileStreamSource(counting_state, folder)
    pairs = [
        row
        for n in range(100)
        for row in (transfer("A", "hot", n), make_cash_out("hot", n))
    ]
    source.deliver([*pairs, make_event("clock", 5000)])
    job = RuleStream(source.stream, rules.all_alerts, folder)
    query = job.start(Run(f"{folder}/checkpoint")).queries["detect"]

    assert (
        Counter(column(job.read(), "rule_triggered"))["TYPE_PATTERN"] == 100 * 101 // 2
    )
    # Only the last event's six open windows remain in state.
    assert (
        sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"])
        == 6
    )


def test_running_detector_salts_account_that_becomes_hot_key(spark, folder):
    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    hot_key_transfers = [transfer(f"A{n}", "hot", 10 * n) for n in range(1, 120)]
    batches = [
        [transfer("A0", "hot", 0)],
        [*hot_key_transfers, *(make_cash_out("hot", n) for n in (200, 700))],
    ]
    batches.append([make_cash_out("hot", 1200)])
    with Detector(source.stream, outputs, f"{folder}/checkpoint").start(0) as running:
        for rows in batches:
            source.deliver([*map(message, rows)])
            running.catch_up()

    expected = detect_type_pattern_alerts(make_df(spark, sum(batches, [])))
    assert column(outputs.alert_table.read(), "account_orig") == column(
        expected, "account_orig"
    )
    marked_events = spark.read.option("recursiveFileLookup", True).parquet(
        f"{folder}/checkpoint/ordered"
    )
    assert max(column(marked_events.selectExpr("inline(spread)"), "receiver")) > 1
    state_metadata = spark.read.format("state-metadata").load(
        f"{folder}/checkpoint/detect"
    )
    join_operator_id = state_metadata.filter(
        "operatorName = 'symmetricHashJoin'"
    ).first()["operatorId"]
    reader = spark.read.format("statestore").options(
        operatorId=join_operator_id, joinSide="left"
    )
    assert (
        len(set(column(reader.load(f"{folder}/checkpoint/detect"), "partition_id"))) > 1
    )


def test_salt_counts_are_per_join_side_and_fixed_for_open_time_bucket(spark, folder):
    def get_salt_counts(rows: list[dict], load_id: str) -> dict:
        marked_rows = (
            HotAccountTracker(spark, folder)
            .mark(make_df(spark, rows), 0, load_id)
            .collect()
        )
        return {
            row.name_orig: [tuple(entry)[2:] for entry in row.spread or []]
            for row in marked_rows
        }

    rows = [make_cash_out("agent"), transfer("A", "mule"), make_event("shopper")] * 40
    expected = {"agent": [(None, 2)], "A": [(2, None)], "shopper": []}
    assert get_salt_counts(rows, "first") == get_salt_counts(rows, "first") == expected
    assert get_salt_counts([*rows[:3], *[make_cash_out("other", 1)] * 90], "next") == {
        **expected,
        "other": [],
    }


def test_late_rows_are_dropped_from_metrics_counted_and_stored(spark, folder):
    source = FileStreamSource(spark, folder)
    job = AuditedMetrics(spark, folder)
    for event_times in ([185, 0, 30], [10, 11, 179.999, 180, 400]):
        source.deliver([make_event("A", event_time) for event_time in event_times])
        job.start(source.stream, Run(f"{folder}/checkpoint")).awaitTermination()
    minute_counts = job.minutes.read().select("window_start", "txn_count")
    assert_same_rows(minute_counts, [(at(0), 2), (at(180), 2)])
    assert job.dropped_rows() == 3
    assert column(job.late_events.read(), "event_time") == [at(10), at(11), at(179.999)]


def test_incremental_dashboard_matches_full_refresh(spark, folder, awkward_dir):
    history = ALERT_HISTORY.read(spark, awkward_dir)
    dashboard = IncrementalDashboard(spark, folder)
    out_of_order_replay = Replay(history, history["id"] % 3, deliveries=3)
    out_of_order_replay.feed(
        lambda alerts: dashboard.start(alerts, Run(f"{folder}/checkpoint"))
    )
    for name, panel in PANELS.items():
        assert_same_rows(
            spark.read.parquet(f"{dashboard.latest()}/{name}"), panel(history)
        )
    assert len(dashboard.folders()) == 4
    assert (
        dashboard.panel("headline").schema["total_alerts"].metadata["label"]
        == "Total Alerts"
    )


def test_dashboard_polls_database_table_and_publishes_only_on_change(spark, folder):
    class FakeJdbcTable:
        rows, polls = [alert(id=5)], threading.Semaphore(0)

        def read(self):
            self.polls.release()
            return make_df(spark, self.rows, STORED_ALERT_SCHEMA)

    def get_total_alerts_after_poll() -> int:
        while FakeJdbcTable.polls.acquire(blocking=False):
            pass
        assert all(FakeJdbcTable.polls.acquire(timeout=120) for _ in range(3))
        return dashboard.panel("headline").first()["total_alerts"]

    dashboard = Dashboard(spark, folder)
    with start_dashboard_refresh(spark, FakeJdbcTable(), folder, every_seconds=0.1):
        assert get_total_alerts_after_poll() == 1
        FakeJdbcTable.rows = [alert(id=5), alert(id=2)]
        assert get_total_alerts_after_poll() == 2
    assert len(dashboard.folders()) == 2


def test_transactions_are_written_exactly_once_regardless_of_lateness(spark, folder):
    source = FileStreamSource(spark, folder)
    table = DeduplicatedEventTable(spark, f"{folder}/landed")
    retried = make_event("retried", None)
    very_late = make_event("very late", -(10**6), published_at=at(1))
    late_batch = [make_event("two hours behind", 10**6 - 7200), retried, very_late]
    for batch in (
        [retried] * 3,
        [retried, very_late, make_event("clock", 10**6)],
        late_batch,
    ):
        source.deliver(batch)
        table.start(source.stream, Run(f"{folder}/checkpoint")).awaitTermination()
    expected_senders = ["clock", "retried", "two hours behind", "very late"]
    assert column(table.read(), "name_orig") == expected_senders


def test_each_csv_file_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    valid_line = "216,PAYMENT,1,A,0,0,B,0,0,0,0"
    input_dir.mkdir()
    watcher = LedgerWatcher(spark, str(tmp_path))
    for name, lines in (
        ("a.csv", [valid_line, "", "broken", valid_line]),
        ("b.csv", []),
    ):
        (input_dir / name).write_text("\n".join([CSV_HEADER, *lines]))
        watcher.start(str(input_dir), Run(f"{tmp_path}/checkpoint")).awaitTermination()
    assert column(watcher.transactions.read(), "line_no") == [2, 5]
    assert_same_rows(
        watcher.load_records.read().drop("load_id"),
        [("a.csv", 2, 1, 4, at(0), at(0)), ("b.csv", 0, 0, None, None, None)],
    )
