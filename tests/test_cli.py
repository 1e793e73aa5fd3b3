"""End-to-end CLI tests, from CSV files to the dashboard, using valid and malformed synthetic input."""

import pytest

from tests.rows import CSV_HEADER, column
from txnwatch.cli import main
from txnwatch.jobs.dashboard import Dashboard
from txnwatch.plans import build_catalog
from txnwatch.sources.tables import EVENTS
from txnwatch.streaming.dashboard import IncrementalDashboard

LEDGER_CSV = f"""{CSV_HEADER}
1,TRANSFER,1000,victim,1000,0,mule,0,1000,1,0
1,CASH_OUT,950,mule,5000,4050,agent,0,0,1,0
1,PAYMENT,not a number,other,0,0,shop,0,0,0,0
2,PAYMENT,5,other,10,5,shop,0,0,0,0
"""
EXPECTED_ALERT_COUNTS = {"HIGH_AMOUNT": 1, "DRAIN_ACCOUNT": 10, "TYPE_PATTERN": 1}


@pytest.fixture
def ledger(tmp_path) -> str:
    (tmp_path / "ledger").mkdir()
    (tmp_path / "ledger" / "april.csv").write_text(LEDGER_CSV)
    return str(tmp_path / "ledger")


@pytest.fixture
def run(spark, folder):
    return lambda *args: main([*args, "--output", folder])


def alerts_by_rule(spark, folder: str) -> dict:
    return dict(
        Dashboard(spark, f"{folder}/dashboard").panel("alerts_by_rule").collect()
    )


def test_publish_then_detect_then_report(spark, run, ledger, folder, capsys):
    topic_args = ("--topic", f"{folder}/transactions")
    assert run("publish", "--ledger", ledger, *topic_args, "--load-id", "april") == 0
    assert run("detect", *topic_args, "--once", "--amount-threshold", "999") == 0
    assert run("catch-up") == 0
    assert run("dashboard") == 0
    assert capsys.readouterr().out.startswith(
        "sent 3 transactions\ninserted 0 alerts\n"
    )
    assert alerts_by_rule(spark, folder) == EXPECTED_ALERT_COUNTS


def test_history_batch_feeds_all_downstream_commands(spark, run, ledger, folder):
    assert (
        run(
            "history", "--ledger", ledger, "--load-id", "a", "--amount-threshold", "999"
        )
        == 0
    )
    assert alerts_by_rule(spark, folder) == EXPECTED_ALERT_COUNTS

    assert run("live-dashboard", "--once") == 0
    live_dashboard = IncrementalDashboard(spark, f"{folder}/live_dashboard")
    assert (
        dict(live_dashboard.panel("alerts_by_rule").collect()) == EXPECTED_ALERT_COUNTS
    )

    assert run("notify", "--once") == 0
    assert column(
        spark.read.parquet(f"{folder}/notifications"), "rule_triggered"
    ) == sorted(EXPECTED_ALERT_COUNTS)

    assert run("compact", "--to", f"{folder}/compacted") == 0
    assert column(spark.read.parquet(f"{folder}/compacted"), "id") == list(range(1, 13))

    assert (
        run(
            "sql",
            "SELECT sum(txn_count) AS n FROM txn_metrics",
            "--save",
            f"{folder}/n",
        )
        == 0
    )
    assert column(spark.read.parquet(f"{folder}/n"), "n") == [3]


def test_record_cap_publishes_only_first_records(spark, run, ledger, folder):
    publish_args = ("--topic", f"{folder}/topic", "--load-id", "a")
    assert run("publish", "--ledger", ledger, *publish_args, "--record-cap", "2") == 0
    assert column(spark.read.parquet(f"{folder}/topic"), "msg_key") == [
        "mule",
        "victim",
    ]


def test_publish_fails_on_missing_input_or_malformed_row_in_strict_mode(
    run, ledger, folder, capsys
):
    publish_args = ("--topic", f"{folder}/topic", "--load-id", "a")
    assert run("publish", "--ledger", f"{folder}/nothing", *publish_args) == 1
    assert "no ledger at" in capsys.readouterr().err
    assert run("publish", "--ledger", ledger, *publish_args, "--strict") == 1
    assert "not a number" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, table",
    [
        (["append-alerts", "--load-id", "a"], "alerts"),
        (["merge-metrics", "--load-id", "a"], "metrics"),
        (["backfill", "--day", "2026-04-11"], "daily_alerts"),
    ],
)
def test_commands_on_stored_events_write_output_table(
    run, awkward_dir, tmp_path, command, table
):
    assert run(*command, "--events", EVENTS.path(awkward_dir)) == 0
    assert any((tmp_path / table).rglob("*.parquet"))


def test_trained_model_scores_json_lines_directory(spark, run, awkward_dir, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.json").write_text(
        '{"transaction_id": "t"}\n{"cut off on purpose\n'
    )
    assert run("train", "--events", EVENTS.path(awkward_dir)) == 0
    assert run("score", "--topic", f"{tmp_path}/export", "--json-lines", "--once") == 0
    assert column(spark.read.parquet(f"{tmp_path}/scores"), "transaction_id") == ["t"]
    (source_file,) = column(
        spark.read.parquet(f"{tmp_path}/quarantine/input"), "msg_key"
    )
    assert source_file.endswith("a.json")


def test_watch_ingests_files_from_directory(spark, run, ledger, folder):
    assert run("watch", "--ledger", ledger, "--once") == 0
    assert column(spark.read.parquet(f"{folder}/transactions"), "line_no") == [2, 3, 5]


def test_queries_can_be_listed_and_saved(spark, sample_dir, folder, capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        build_catalog()
    )
    assert (
        main(
            ["query", "recent_alerts", "--data", sample_dir, "--save", f"{folder}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/out").count() == 50


def test_ddl_includes_defaults_and_indexes(capsys):
    assert main(["ddl"]) == 0
    statements = capsys.readouterr().out
    assert "detected_at timestamp NOT NULL DEFAULT (now()" in statements
    assert "fraud_count bigint NOT NULL DEFAULT 0" in statements
    assert "ON txn_metrics (window_start, window_end)" in statements
