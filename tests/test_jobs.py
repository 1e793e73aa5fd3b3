"""Test the persisted output and idempotency of batch jobs."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import assert_same_rows
from tests.rows import (
    START,
    alert,
    at,
    make_cash_out,
    column,
    get_parquet_mtimes,
    make_event,
    make_df,
    transfer,
)
from txnwatch import storage
from txnwatch.jobs import alerts as alert_jobs
from txnwatch.jobs.archive import archive_by_account, read_account
from txnwatch.jobs.dashboard import PANELS, Dashboard
from txnwatch.jobs.metrics import merge_late_metrics
from txnwatch.operators import reports, rules
from txnwatch.schemas import LONG, STORED_ALERT_SCHEMA, build_schema
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.tables import AlertTable
from txnwatch.sources.tables import ALERT_HISTORY, ALERT_MESSAGES, EVENTS

DAY_SECONDS = 86_400


def test_append_alerts_preserves_existing_rows_and_is_idempotent(
    spark, folder, awkward_dir
):
    history_df = ALERT_HISTORY.read(spark, awkward_dir)
    events_df = EVENTS.read(spark, awkward_dir)
    outputs = Outputs.in_folder(spark, folder)
    outputs.alert_table.adopt(history_df, "old")
    alert_jobs.append_alerts(events_df, outputs, "new")
    mtimes = get_parquet_mtimes(folder)
    alert_jobs.append_alerts(events_df, outputs, "new")
    assert get_parquet_mtimes(folder) == mtimes

    alerts_df = outputs.alert_table.read()
    assert_same_rows(
        alerts_df.filter("load_id = 'old'").select(history_df.columns), history_df
    )
    new_ids = column(alerts_df.filter("load_id = 'new'"), "id")
    assert new_ids[0] > column(history_df, "id")[-1]
    quarantined_count = outputs.bad_alerts.read(build_schema({})).count()
    assert (
        quarantined_count
        and len(set(new_ids)) + quarantined_count == rules.all_alerts(events_df).count()
    )


def test_merge_alert_topic_is_idempotent_for_inserts_and_quarantine(
    spark, folder, awkward_dir
):
    outputs = Outputs.in_folder(spark, folder)
    messages_df = ALERT_MESSAGES.read(spark, awkward_dir)
    inserted_counts = [
        alert_jobs.merge_alert_topic(batch_df, outputs.alert_table, outputs.bad_input)
        for batch_df in (
            messages_df.filter("msg_offset < 600"),
            messages_df,
            messages_df,
        )
    ]
    assert all(inserted_counts[:2]) and inserted_counts[2] == 0
    rejected_offsets = column(
        outputs.bad_input.read(build_schema({"msg_offset": LONG})), "msg_offset"
    )
    assert rejected_offsets and len(rejected_offsets) == len(set(rejected_offsets))


def test_interrupted_archival_completes_on_retry_and_ids_are_not_reused(
    spark, folder, monkeypatch
):
    table = AlertTable(spark, f"{folder}/table")
    archive = AlertTable(spark, f"{folder}/archive")
    for load in range(3):
        rows = [
            alert(seconds=day * DAY_SECONDS, id=3 * load + day + 1) for day in range(3)
        ]
        table.adopt(make_df(spark, rows, STORED_ALERT_SCHEMA), f"load-{load}")

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "write_text", raise_connection_error)
        alert_jobs.archive_expired_alerts(table, archive, at(DAY_SECONDS))
    snapshot_df = table.read()
    alert_jobs.archive_expired_alerts(table, archive, at(DAY_SECONDS))
    assert column(snapshot_df, "id") == list(range(1, 10))
    assert column(archive.read(), "id") == [1, 4, 7]
    assert column(table.read(), "id") == [2, 3, 5, 6, 8, 9]
    assert len(table.read().inputFiles()) == 2

    alert_jobs.archive_expired_alerts(table, archive, at(3 * DAY_SECONDS))
    for load in ("load-2", "load-3"):
        table.append(make_df(spark, [alert()], STORED_ALERT_SCHEMA), load)
    assert column(archive.read(), "id") == list(range(1, 10))
    assert column(table.read(), "id") == [10]


def test_backfill_reads_across_midnight_and_overwrites_only_target_partition(
    spark, folder
):
    table = alert_jobs.daily_alert_table(spark, folder)
    initial_events = [
        make_cash_out("withdrawn later", 50, 1e6),
        make_cash_out("next day", DAY_SECONDS, 1e6),
    ]
    table.replace_days(rules.all_alerts(make_df(spark, initial_events)))
    next_day_mtimes = get_parquet_mtimes(table.day_folders()["2026-04-11"])

    late_events = [
        transfer("victim", "mule", -10),
        make_cash_out("mule", 10),
        make_cash_out("new", DAY_SECONDS + 1, 1e6),
    ]
    for events, expected_senders in (
        (late_events, ["next day", "victim"]),
        ([], ["next day"]),
    ):
        alert_jobs.backfill_day(make_df(spark, events), table, START.date())
        assert column(table.read(), "account_orig") == expected_senders
        assert get_parquet_mtimes(table.day_folders()["2026-04-11"]) == next_day_mtimes


def test_late_events_are_upserted_into_minute_windows_exactly_once(spark, folder):
    outputs = Outputs.in_folder(spark, folder)
    merge_late_metrics(
        make_df(spark, [make_event("A", 0), make_event("A", 60)]), outputs, "first"
    )
    late_df = make_df(
        spark,
        [
            make_event("A", 1, amount=0.005),
            make_event("A", 120),
            make_event("A", 0, None),
        ],
    )
    for _ in range(2):
        merged_df = merge_late_metrics(late_df, outputs, "late")
        assert_same_rows(
            merged_df.select("window_start", "txn_count", "total_amount", "action"),
            [
                (at(0), 2, Decimal("1.01"), "updated"),
                (at(60), 1, Decimal("1.00"), "kept"),
                (at(120), 1, Decimal("1.00"), "inserted"),
            ],
        )


def test_dashboard_refresh_replaces_every_panel(spark, folder, awkward_dir):
    dashboard = Dashboard(spark, folder)
    history_df = ALERT_HISTORY.read(spark, awkward_dir)
    dashboard.refresh(history_df.limit(0))
    assert dashboard.panel("headline").collect() == [(0, "green", None, 0, 0)]
    dashboard.refresh(history_df)
    for name, build_panel in PANELS.items():
        assert_same_rows(dashboard.panel(name), build_panel(history_df))


def test_avg_risk_avoids_double_rounding(spark):
    scores_df = spark.range(100_000).select(
        lit("R").alias("rule_triggered"),
        when(col("id") == 0, Decimal("79.94"))
        .otherwise(Decimal("79.95"))
        .alias("risk_score"),
    )
    assert reports.avg_risk_by_rule(scores_df).collect() == [
        ("R", Decimal("79.9"), "orange", 1)
    ]


def test_report_range_excludes_start_and_includes_end(spark):
    alerts_df = make_df(
        spark,
        [alert(seconds=offset) for offset in (-20, -10, -9, 0, 1)],
        STORED_ALERT_SCHEMA,
    )
    summary_df = reports.summarize_recent_rules(
        alerts_df, end=START, span=timedelta(seconds=10)
    )
    assert summary_df.select("alert_count", "previous_count").collect() == [(2, 1)]


def test_hot_account_rows_are_sorted_across_files_in_one_bucket(
    spark, folder, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive_by_account(EVENTS.read(session, awkward_dir), f"{folder}/archive")

    locations_by_account = {}
    for path in sorted(map(Path, get_parquet_mtimes(folder))):
        for row in pq.ParquetFile(path).read().to_pylist():
            locations_by_account.setdefault(row["name_orig"], []).append(
                (path, row["account_position"])
            )
    for locations in locations_by_account.values():
        assert len({path.parent for path, _ in locations}) == 1
        assert [position for _, position in locations] == list(
            range(1, len(locations) + 1)
        )
    assert len({path for path, _ in locations_by_account["HOT"]}) > 1
    assert read_account(spark, f"{folder}/archive", None).count() == len(
        locations_by_account[None]
    )
