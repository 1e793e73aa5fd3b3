"""Tests that state partitions follow the core count on a cluster. All test data is synthetic."""

from pathlib import Path

import pytest

from tests.awkward_data import write_tables
from tests.rows import at, make_cash_out, column, message, transfer
from txnwatch.plans import streams
from txnwatch.streaming.runtime import get_state_partition_count


@pytest.fixture
def cluster(spark, folder, monkeypatch):
    """Return a session that simulates a small cluster with many shuffle partitions."""
    monkeypatch.setattr("txnwatch.streaming.runtime.is_single_machine", lambda _: False)
    monkeypatch.setattr("txnwatch.storage._shared_root", lambda _: f"{folder}/shared")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    return session


@pytest.fixture
def pair_dir(folder) -> str:
    events = [transfer("A", "mule", 0), make_cash_out("mule", 2)]
    messages = [{**message(row), "published_at": row["published_at"]} for row in events]
    return write_tables(folder, {"txn_events": events, "txn_messages": messages})


def count_state_partitions(folder: str) -> int:
    return len(
        {path.name for path in Path(folder).glob("shared/*/detect/state/*/[0-9]*")}
    )


def test_state_partition_count_is_capped_at_shuffle_partitions(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    assert get_state_partition_count(cluster) == 2


def test_detector_limits_state_partitions(cluster, pair_dir):
    assert column(streams.detect_fraud(cluster, pair_dir), "rule_triggered") == [
        "TYPE_PATTERN"
    ]
    assert count_state_partitions(pair_dir) == 8


def test_restarted_detector_limits_state_partitions(cluster, pair_dir):
    totals = streams.detect_fraud_restart(cluster, pair_dir, stop_at=at(1))
    assert column(totals, "sink") == ["alert_table", "alert_topic"]
    assert column(totals, "row_count") == [1, 1]
    assert count_state_partitions(pair_dir) == 8


def test_live_detector_limits_state_partitions(cluster, pair_dir):
    alerts = streams.detect_fraud_live(cluster, pair_dir)
    assert column(alerts, "rule_triggered") == ["TYPE_PATTERN"]
    assert count_state_partitions(pair_dir) == 8


def test_type_pattern_stream_limits_state_partitions(cluster, pair_dir):
    alerts = streams.stream_type_pattern(cluster, pair_dir, stop_at=at(1))
    assert column(alerts, "account_dest") == ["mule"]
    assert count_state_partitions(pair_dir) == 8
