"""Check that writes to tables, topics and shared storage are atomic and idempotent."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.compare import assert_same_rows
from tests.rows import DETECTED_ALERT_SCHEMA, START, alert, column, make_df
from txnwatch import storage
from txnwatch.operators.alert_upkeep import find_missing_alerts
from txnwatch.operators.reports import summarize_recent_rules
from txnwatch.schemas import LONG, TEXT, build_schema
from txnwatch.sinks.jdbc import ALERT_TABLE_DEFINITION, JdbcTable
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import RejectedRowError
from txnwatch.sinks.tables import AppendTable
from txnwatch.sinks.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from txnwatch.sinks.versions import UpsertTable

DAY_SECONDS = 86_400


def test_invalid_alerts_are_quarantined_with_first_constraint_violation(spark, folder):
    alerts = [
        alert(amount=1.005, txn_type="\U0001f600" * 16),
        alert(txn_type="T" * 17, amount=None),
        alert(account=None),
        alert(amount=1e13),
    ]
    outputs = Outputs.in_folder(spark, folder)
    outputs.store_alerts(make_df(spark, alerts, DETECTED_ALERT_SCHEMA), "a")
    assert column(outputs.alert_table.read(), "amount") == [Decimal("1.01")]
    assert_same_rows(
        outputs.bad_alerts.read(build_schema({"reason": TEXT, "bad_field": TEXT})).drop(
            "load_id"
        ),
        [
            ("too_long", "txn_type"),
            ("null_value", "account_orig"),
            ("out_of_range", "amount"),
        ],
    )


def test_strict_mode_fails_before_writing(spark, folder):
    outputs = Outputs.in_folder(spark, folder, strict=True)
    with pytest.raises(RejectedRowError, match="account_orig"):
        outputs.store_alerts(
            make_df(spark, [alert(), alert(account=None)], DETECTED_ALERT_SCHEMA), "a"
        )
    assert outputs.alert_table.read().isEmpty()


def test_ids_stay_unique_across_retried_loads_and_alternating_writers(spark, folder):
    writer_1 = Outputs.in_folder(spark, folder)
    writer_2 = Outputs.in_folder(spark, folder)
    alerts = make_df(spark, [alert()] * 3, DETECTED_ALERT_SCHEMA)
    for outputs, load_id in (
        (writer_1, "a"),
        (writer_1, "b"),
        (writer_2, "a"),
        (writer_2, "c"),
        (writer_1, "d"),
    ):
        outputs.store_alerts(alerts, load_id)
    assert column(writer_1.alert_table.read(), "id") == list(range(1, 13))


def test_reading_recent_days_prunes_older_partitions(spark, folder):
    outputs = Outputs.in_folder(spark, folder)
    outputs.store_alerts(
        make_df(
            spark, [alert("A"), alert("B", -5 * DAY_SECONDS)], DETECTED_ALERT_SCHEMA
        ),
        "a",
    )
    (old_file,) = Path(folder).rglob("detected_day=2026-04-05/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    old_file.write_bytes(b"corrupted on purpose")
    alerts_df = outputs.alert_table.read()
    recent_df = alerts_df.filter("detected_day = '2026-04-10'")
    assert column(recent_df, "account_orig") == ["A"]
    assert column(summarize_recent_rules(alerts_df, end=START), "alert_count") == [1]
    assert find_missing_alerts(alerts_df, recent_df).isEmpty()


def test_failed_load_commits_nothing_and_can_be_retried(spark, folder):
    table = AppendTable(spark, folder, build_schema({"id": LONG}))
    with pytest.raises(PySparkException):
        table.append(spark.range(100).filter(assert_true(col("id") < 99).isNull()), "a")
    assert table.read().isEmpty()
    table.append(spark.range(100), "a")
    assert table.read().count() == 100


def test_load_id_with_path_traversal_is_rejected(spark, folder):
    with pytest.raises(ValueError):
        AppendTable(spark, folder, build_schema({"id": LONG})).append(
            spark.range(1), "../a"
        )


def test_upserts_are_consistent_across_snapshots_and_retries(spark, folder):
    schema = build_schema({"key": LONG, "value": LONG})
    table = UpsertTable(spark, folder, schema, ["key"])
    expected = {}
    table.VERSIONS_PER_SNAPSHOT = 3
    for load_no in (0, 1, 2, 3, 3, 4):
        changes = {load_no % 2: load_no, 10 + load_no: None}
        rows = [{"key": key, "value": value} for key, value in changes.items()]
        table.upsert(make_df(spark, rows, schema), f"load-{load_no}")
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before="load-1").collect()) == {0: 0, 10: None}


def test_folder_topic_offsets_continue_across_loads(spark, folder):
    topic = FolderTopic(spark, folder, partitions=3)
    messages = spark.range(3).selectExpr(
        "'k' msg_key", "string(id) payload", "4 - 2 * id position"
    )
    assert [topic.publish(messages, load_id) for load_id in "aab"] == [3, 0, 3]
    assert [row["payload"] for row in topic.read().orderBy("msg_offset").collect()] == [
        *"210210"
    ]


def test_messages_convert_to_and_from_kafka_records(spark):
    messages = spark.range(2).selectExpr(
        "'é' msg_key",
        "string(id) payload",
        "1 - id position",
        "map('line', '7') headers",
    )
    records = to_kafka_records(messages)
    assert records.collect() == [("é", value, [("line", b"7")]) for value in "10"]

    received = records.limit(1).select(
        *(col(name).cast("binary") for name in ("key", "value")),
        lit(2).alias("partition"),
        lit(5).alias("offset"),
        lit(datetime(2026, 4, 1, tzinfo=UTC)).alias("timestamp"),
    )
    assert from_kafka_records(received).collect() == [
        (2, 5, datetime(2026, 4, 1), "é", "1")
    ]


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", "events", {"kafka.linger.ms": "5"})
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.sink_options().items() >= {
        ("kafka.acks", "all"),
        ("kafka.linger.ms", "5"),
    }


def test_retried_jdbc_load_inserts_only_missing_rows(spark):
    stored_rows = [alert("A"), alert("earlier", -DAY_SECONDS)]

    class InMemoryJdbcTable(JdbcTable):
        def scan(self, **options):
            return make_df(spark, stored_rows, DETECTED_ALERT_SCHEMA)

        def insert(self, df):
            stored_rows.extend(row.asDict() for row in df.collect())

    batch_df = make_df(
        spark, [alert("A"), alert("A"), alert("B")], DETECTED_ALERT_SCHEMA
    )
    for _ in range(2):
        InMemoryJdbcTable(spark, "unused", ALERT_TABLE_DEFINITION).append(batch_df, "a")
        assert sorted(row["account_orig"] for row in stored_rows) == [
            "A",
            "A",
            "B",
            "earlier",
        ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_root = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_root in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )
    with storage.temporary_folder(spark, "test") as path:
        assert Path(path).parent == Path(checkpoint_root) and Path(path).is_dir()
    assert not Path(path).exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_unique_directory(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "test"
        )


def test_existing_output_is_never_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        storage.write_atomically(spark, folder, spark.range(1).write.parquet)
