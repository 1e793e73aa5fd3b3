"""Tests for the ordering stage's input scan count and output rows. All test data is synthetic."""

from pathlib import Path

from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql
from tests.rows import (
    FileStreamSource,
    at,
    make_cash_out,
    column,
    make_event,
    message,
    transfer,
)
from txnwatch.operators.transactions import is_outflow
from txnwatch.plans.streams import stream_type_pattern
from txnwatch.plans.streams_sql import STREAM_TYPE_PATTERN_SQL
from txnwatch.schemas import MESSAGE_SCHEMA
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.streaming.detector import Detector, RuleStream
from txnwatch.streaming.ordering import EventTimeSorter
from txnwatch.streaming.rules import type_pattern_alerts
from txnwatch.streaming.runtime import Run, Stages
from txnwatch.streaming.spread import HotAccountTracker


def count_input_rows(stages: Stages, query_name: str) -> int:
    return sum(
        progress["numInputRows"]
        for progress in stages.queries[query_name].recentProgress
    )


def test_detector_computes_event_times_and_hot_accounts_in_one_scan(spark, folder):
    source = FileStreamSource(spark, folder, MESSAGE_SCHEMA)
    outputs = Outputs.in_folder(spark, f"{folder}/out")
    events = [transfer("A", "mule", 0), make_cash_out("mule", 1), make_event("B", 2)]
    source.deliver([*map(message, events)])
    stages = Detector(source.stream, outputs, f"{folder}/checkpoint").run_available()
    assert column(outputs.alert_table.read(), "rule_triggered") == ["TYPE_PATTERN"]
    # The other four scans are one per window rule and two for the sort.
    assert count_input_rows(stages, "order") == 5 * len(events)


def test_late_events_are_detected_with_and_without_accounts_to_track(spark, folder):
    source = FileStreamSource(spark, folder)
    quarantine = Quarantine(spark, f"{folder}/late")
    hot_accounts = HotAccountTracker(spark, f"{folder}/hot")
    sorter = EventTimeSorter(
        source.stream, f"{folder}/ordered", quarantine, hot_accounts=hot_accounts
    )
    for batch in (
        [],
        [make_cash_out("A", None)],
        [make_cash_out("A", 0), make_event(None, 100, txn_type=None)],
        [*[make_event("A", 95)] * 2, make_event("A", 96), make_cash_out(None, 200)],
        [transfer("A", "", 196), make_event("A", 195)],
    ):
        source.deliver(batch)
        sorter.start(Run(f"{folder}/checkpoint")).awaitTermination()
    assert column(quarantine.read(source.stream.schema), "event_time") == [
        at(95),
        at(95),
        at(195),
    ]


def test_type_pattern_stream_sorts_only_outflows_and_latest_event_per_batch(
    spark, folder
):
    outflows = [
        row
        for account in (None, "", "mule")
        for row in (
            transfer(None, account, 40),
            transfer("A", account, None),
            make_cash_out(account, 60),
            make_cash_out(account, 61, None),
        )
    ] * 2
    non_outflows = [
        make_event("mule", n, txn_type="PAYMENT" if n % 2 else None) for n in range(100)
    ]
    data_dir = write_tables(folder, {"txn_events": [*outflows, *non_outflows]})
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_root.glob("*/ordered"))
    alerts = stream_type_pattern(spark, data_dir, stop_at=at(50))
    assert_matches_sql(alerts, STREAM_TYPE_PATTERN_SQL, data_dir)
    assert column(alerts, "account_dest") == [""] * 4 + ["mule"] * 4

    (ordered_dir,) = set(checkpoint_root.glob("*/ordered")) - existing_dirs
    ordered_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(ordered_dir)
    )
    assert ordered_df.count() == len(outflows) + 2


def test_filtered_events_still_advance_watermark_and_are_reported_late(spark, folder):
    source = FileStreamSource(spark, folder)
    job = RuleStream(source.stream, type_pattern_alerts, folder, looks_at=is_outflow())
    late_events = [
        transfer("A", "late", 10),
        make_cash_out("late", 11),
        make_event("shopper", 12),
    ]
    for batch in (
        [make_event("no time", None)],
        [
            transfer("A", "mule", 0),
            transfer("B", "mule", 900),
            make_event("clock", 1000),
        ],
        [*late_events, make_cash_out("mule", 990), make_cash_out("mule", 999)],
    ):
        source.deliver(batch)
        job.start(Run(f"{folder}/checkpoint"))
    assert column(job.read(), "event_time") == [at(999)]
    late_df = spark.read.parquet(f"{folder}/late_events")
    assert column(late_df, "event_time") == [at(10), at(11), at(12), at(990)]
