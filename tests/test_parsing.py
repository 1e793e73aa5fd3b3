"""Tests for CSV and JSON parsing. All data is synthetic, and malformed inputs are intentional."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.awkward_data import write_tables
from tests.compare import assert_same_rows
from tests.rows import CSV_HEADER, alert, column, make_df
from txnwatch.jobs.ledger import ingest_ledger
from txnwatch.operators.ledger import (
    take_first_records,
    take_lines_up_to_cap,
    parse_ledger,
)
from txnwatch.operators.messages import conform_alert_messages, decode_transactions
from txnwatch.plans import detection, ingest
from txnwatch.schemas import (
    ALERT_COLUMNS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    LEDGER_FIELDS,
    LEDGER_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    TEXT,
    build_schema,
)
from txnwatch.sources.ledger import read_ledger
from txnwatch.sources.tables import EVENTS
from txnwatch.streaming.ingest import LedgerWatcher
from txnwatch.streaming.runtime import Run


def ledger(spark, *texts: str):
    lines = enumerate([CSV_HEADER, *texts], start=1)
    rows = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]
    return parse_ledger(make_df(spark, rows, LEDGER_LINE_SCHEMA))


def topic(spark, payloads):
    rows = [
        {"msg_offset": offset, "payload": text} for offset, text in enumerate(payloads)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def test_csv_handles_quotes_padding_exponents_and_extra_fields(spark):
    parsed = ledger(spark, ' 25 ,,"1.5E2"," C""1,x",0,.5,M1,-1.,+2,0,1,extra', "", None)
    (record,) = parsed.accepted.drop("file_name", "transaction_id").collect()
    assert record[:-1] == (2, 25, "", 150.0, ' C"1,x', 0.0, 0.5, "M1", -1.0, 2.0, 0, 1)
    assert record["event_time"] == datetime(2026, 4, 2, 1)
    assert parsed.rejected.isEmpty()


def test_csv_errors_report_first_invalid_field(spark):
    errors = {
        CSV_HEADER: ("bad_number", "step"),
        "1.0,T,x,A,0,0,B,0,0,0,0": ("bad_number", "step"),
        "2147483648,T,1,A,0,0,B,0,0,0,0": ("bad_number", "step"),
        "1,T,1,A,0,0,B,0,0,0,": ("bad_number", "isFlaggedFraud"),
        "1,T,1,A,0,0,B,0,0,0": ("too_few_fields", None),
        '1,T,1,"A,B",0,0,B,0,0,0': ("too_few_fields", None),
    }
    for amount in ("", "NaN", "Infinity", "1e999", '"1,250"', "1d", "0x10"):
        errors[f"1,T,{amount},A,0,0,B,0,0,0,0"] = ("bad_number", "amount")
    rejected = ledger(spark, *errors).rejected.select(
        "line_text", "reason", "bad_field"
    )
    assert_same_rows(rejected, [(line, *error) for line, error in errors.items()])


@pytest.mark.parametrize(
    "cap, expected", [(2, [3, 4]), (0, [3, 4, 5]), (10**6, [3, 4, 5])]
)
def test_rejected_lines_do_not_count_toward_record_cap(spark, cap, expected):
    records = ledger(spark, "broken", *["1,T,1,A,0,0,B,0,0,0,0"] * 3).accepted
    capped_df = take_first_records(records, cap).select("record_no", "line_no")
    assert_same_rows(capped_df, enumerate(expected, start=1))


def test_capped_run_skips_any_number_of_malformed_lines(spark, folder):
    texts = enumerate(["broken"] * 20 + ["1,T,1,A,0,0,B,0,0,0,0"] * 300, start=1)
    lines = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in texts
    ]
    capped_df = ingest.csv_record_cap(
        spark, write_tables(folder, {"txn_csv_lines": lines}), cap=2
    )
    assert column(capped_df, "line_no") == [21, 22]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        CSV_HEADER,
        *(f"line {line_no}" if line_no % 9 else "" for line_no in range(2, 3001)),
    ]
    (tmp_path / "a +%é.csv").write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    expected = [
        ("a +%é.csv", line_no, text) for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(read_ledger(session, str(tmp_path)).drop("places"), expected)


@pytest.mark.parametrize("cap, bad_lines", [(2, [3]), (3, [3, 5]), (60_000, [3, 5, 7])])
def test_capped_run_does_not_validate_lines_after_last_record(spark, cap, bad_lines):
    texts = enumerate([CSV_HEADER, *["1,T,1,A,0,0,B,0,0,0,0", "broken"] * 3], start=1)
    lines = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in texts
    ]
    parsed = parse_ledger(
        take_lines_up_to_cap(make_df(spark, lines, LEDGER_LINE_SCHEMA), cap)
    )
    assert column(parsed.rejected, "line_no") == bad_lines


def test_large_record_cap_is_exact(spark):
    is_valid = col("id") % 1000 != 0
    text = when(is_valid, "1,T,1,A,0,0,B,0,0,0,0").otherwise("broken")
    lines = (
        spark.range(1, 70_000)
        .select(lit("f"), "id", text)
        .toDF(*LEDGER_LINE_SCHEMA.names)
    )
    parsed = parse_ledger(take_lines_up_to_cap(lines, 60_000))
    assert column(parsed.rejected, "line_no") == list(range(1000, 61_000, 1000))


@pytest.mark.parametrize("reader", ["batch", "watcher"])
def test_batch_and_streaming_readers_resolve_fields_by_header(spark, tmp_path, reader):
    values = dict(zip(CSV_HEADER.split(","), "1,T,2.5,A,3,4,B,5,6,1,0".split(",")))
    names = sorted(values, key=lambda name: name == "nameOrig")
    files = {
        "standard.csv": [CSV_HEADER, ",".join(values.values())],
        "reordered.csv": [
            ",".join(['"a, note"', "amount", *names]),
            ",".join(["", "shadowed", *map(values.get, names)]),
            ",".join(["", "", *map(values.get, names[:-1])]),
        ],
        "other.csv": [CSV_HEADER.lower(), ",".join(values.values())],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), "utf-8-sig")
    watcher = LedgerWatcher(spark, str(tmp_path))
    if reader == "watcher":
        watcher.start(
            f"{tmp_path}/in", Run(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    else:
        ingest_ledger(
            spark, f"{tmp_path}/in", watcher.transactions.path, watcher.bad_lines, "a"
        )

    records = watcher.transactions.read().select(
        *(field.column for field in LEDGER_FIELDS)
    )
    assert_same_rows(records, [(1, "T", 2.5, "A", 3.0, 4.0, "B", 5.0, 6.0, 1, 0)] * 2)
    rejected = watcher.bad_lines.read(build_schema({"file_name": TEXT, "reason": TEXT}))
    expected_errors = [("other.csv", "bad_header"), ("reordered.csv", "too_few_fields")]
    assert_same_rows(rejected.drop("load_id"), expected_errors)


def test_read_ledger_raises_on_missing_files_and_duplicate_file_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_ledger(spark, str(tmp_path))
    for day in ("1", "2"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "same.csv").write_text(CSV_HEADER)
    with pytest.raises(ValueError, match="several files"):
        read_ledger(spark, f"{tmp_path}/*/same.csv")


def test_json_errors_are_classified_by_reason(spark):
    payloads_by_reason = {
        None: [
            "{}",
            ' {"Amount": "x", "more": {"step": []}} ',
            '{"amount": 7, "step": null}',
        ],
        "empty": [None, "", " \t\n"],
        "malformed": [
            "null",
            "4",
            "[{}]",
            '{"step": 1',
            "{} x",
            "{}{}",
            "{},{}",
            "{'step': 1}",
        ],
        "bad_value": [
            '{"step": 1.0}',
            '{"step": 2147483648}',
            '{"amount": "12"}',
            '{"amount": "NaN"}',
            '{"amount": 1e999}',
            '{"amount": ""}',
            '{"event_time": "2026-02-30T00:00:00"}',
            '{"event_time": "2026-04-15T24:00:00"}',
            '{"event_time": "2026-04-15T08:00:00Z"}',
            '{"event_time": "2026-04-15"}',
        ],
    }
    cases = [
        (text, reason) for reason, texts in payloads_by_reason.items() for text in texts
    ]
    decoded = decode_transactions(topic(spark, [text for text, _ in cases])).rows
    actual = [(cases[row["msg_offset"]][0], row["reason"]) for row in decoded.collect()]
    assert_same_rows(actual, cases)


def test_timestamps_are_truncated_to_milliseconds_even_in_dst_gap(spark):
    messages = topic(spark, ['{"event_time": "2026-03-08T02:30:00.9999"}'])
    timestamps = column(decode_transactions(messages).accepted, "event_time")
    assert timestamps == [datetime(2026, 3, 8, 2, 30, 0, 999_000)]


def test_alert_timestamps_accept_iso_formats_without_time_zone(spark):
    valid_times = {
        "2026-04-05T10": datetime(2026, 4, 5, 10),
        "2026-04-05T10:01": datetime(2026, 4, 5, 10, 1),
        "2026-04-05T10:01:02,5": datetime(2026, 4, 5, 10, 1, 2, 500_000),
        "20260405T100103.1234567": datetime(2026, 4, 5, 10, 1, 3, 123_456),
    }
    invalid_times = [
        "2026-04-05",
        "2026-04-05T10:01Z",
        "2026-04-05T1001",
        "2026-02-30T10:01",
    ]
    alerts = (alert(event_time=text) for text in [*valid_times, *invalid_times])
    payloads = [json.dumps(row, default=datetime.isoformat) for row in alerts]
    validated = conform_alert_messages(topic(spark, payloads))
    assert column(validated.accepted, "event_time") == list(valid_times.values())
    assert column(validated.rejected, "reason") == ["unreadable"] * len(invalid_times)


def test_alert_amounts_are_rounded_from_exact_decimal_literal(spark):
    rounded = {
        "1.005": "1.01",
        "1.0049999999999999": "1.00",
        "-2.675": "-2.68",
        "1e2": "100",
    }
    template = json.dumps(alert(amount="?"), default=datetime.isoformat)
    payloads = [
        template.replace('"?"', text) for text in [*rounded, "9999999999999.995"]
    ]
    validated = conform_alert_messages(topic(spark, payloads))
    assert column(validated.accepted, "amount") == sorted(
        map(Decimal, rounded.values())
    )
    assert_same_rows(validated.rejected, [(4, payloads[4], "out_of_range", "amount")])


def test_published_transactions_match_ledger_and_preserve_order_per_account(
    spark, awkward_dir
):
    records = sorted(
        ingest.csv_ingest(spark, awkward_dir).collect(), key=lambda row: row[:2]
    )
    messages = (
        ingest.publish_transactions(spark, awkward_dir).orderBy("msg_offset").collect()
    )

    assert [row[:2] for row in messages] == [row[:2] for row in records]
    for message, record in zip(messages, records):
        expected = {field.wire_name: record[field.column] for field in EVENT_FIELDS}
        expected["event_time"] = record["event_time"].isoformat()
        assert json.loads(message["payload"]) == expected
        assert message["msg_key"] == record["name_orig"]
    assert len({row["transaction_id"] for row in records}) == len(records)
    assert len({row["msg_offset"] for row in messages}) == len(records)
    key_partitions = {(row["msg_key"], row["topic_partition"]) for row in messages}
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == {0, 1, 2}


def test_events_round_trip_through_json(spark, awkward_dir):
    payloads = column(ingest.json_encode(spark, awkward_dir), "payload")
    dfs = decode_transactions(topic(spark, payloads)).accepted, EVENTS.read(
        spark, awkward_dir
    )
    assert_same_rows(*(df.select(*EVENT_COLUMNS) for df in dfs))


def test_published_alerts_preserve_all_values(spark, awkward_dir):
    for row in detection.publish_alerts(spark, awkward_dir).collect():
        fields = json.loads(row["payload"])
        assert datetime.fromisoformat(fields.pop("detected_at")).tzinfo is None
        fields["event_time"] = fields["event_time"] and datetime.fromisoformat(
            fields["event_time"]
        )
        assert fields == {name: row[name] for name in ALERT_COLUMNS}
