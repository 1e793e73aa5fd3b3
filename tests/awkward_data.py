"""Small synthetic input tables in which edge cases are frequent.

A few accounts transact within minutes of a few midnights, on a ten-second grid with a millisecond
of jitter, so ties and exact window, interval and day boundaries are common. Amounts are multiples
of 0.25, so their sums are exact in any order. Text is deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txnwatch.schemas import EVENT_FIELDS, LEDGER_FIELDS, RULE_NAMES
from txnwatch.sources.tables import INPUT_TABLES

# The last two sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_ACCOUNTS = ["", "c1", "C1 ", 'C"2,x', "L" * 33, "Ｃ", "\U0001f600"]
_RARE_TYPES = ["PAYMENT", "CASH_IN", "DEBIT", "transfer", "", "T" * 17]
_TYPES = ["TRANSFER"] * 6 + ["CASH_OUT"] * 5 + _RARE_TYPES
_AMOUNTS = [
    0.0,
    -100.0,
    -90.0,
    0.25,
    80.0,
    90.0,
    100.0,
    800.0,
    1e4,
    2e5,
    200_000.25,
    2e6,
]
_BALANCES = [0.0, -5.0, 100.0, 125.0, 1_000.0, 1_000.0, 250_000.0, 5e6]
_MIDNIGHTS = [datetime(2026, 4, day) for day in (11, 12, 13)]


def _ms(count: int) -> timedelta:
    return timedelta(milliseconds=count)


def _random_account(rng: random.Random) -> str:
    if rng.random() < 1 / 3:
        return "HOT"
    return (
        rng.choice(_EDGE_CASE_ACCOUNTS)
        if rng.random() < 0.2
        else f"C{rng.randrange(40)}"
    )


def _moment(
    rng: random.Random, base_times: list[datetime], steps: int = 120
) -> datetime:
    grid_time = rng.choice(base_times) + _ms(rng.randint(-steps, steps) * 10_000)
    return grid_time + _ms(rng.choice([0, 0, -1, 1]))


def _generate_events(
    rng: random.Random, count: int, base_times: list[datetime]
) -> list[dict]:
    rows = []
    for event_index in range(count):
        event_time = _moment(rng, base_times)
        row = {
            "step": 1,
            "txn_type": rng.choice(_TYPES),
            "amount": 2.0**44 if rng.random() < 0.01 else rng.choice(_AMOUNTS),
            "name_orig": _random_account(rng),
            "name_dest": _random_account(rng),
            **{
                f.column: rng.choice(_BALANCES)
                for f in LEDGER_FIELDS
                if "balance" in f.column
            },
            "is_fraud": rng.choice([0] * 12 + [1, 1, 2]),
            "is_flagged_fraud": rng.choice([0, 0, 0, 1]),
            "event_time": event_time,
        }
        row = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        for attempt in range(rng.choice([1] * 12 + [2, 3])):
            delay = _ms(rng.choice([0, 0, 0, 5_000, 15_000, 65_000, 700_000, -5_000]))
            txn_id = f"{rng.randrange(100)}-{event_index}-{attempt}" + "x" * rng.choice(
                [0] * 30 + [64]
            )
            event = {
                **row,
                "transaction_id": txn_id,
                "published_at": event_time + delay,
            }
            rows += [event] * rng.choice([1] * 10 + [2, 4])
    rng.shuffle(rows)
    return rows


def _generate_payload(
    rng: random.Random, fields: dict, corruptions: dict
) -> str | None:
    if rng.random() < 0.1:
        name = rng.choice(list(corruptions))
        fields = {**fields, name: rng.choice(corruptions[name])}
    if rng.random() < 0.05:
        fields = {**dict(list(fields.items())[1:]), "extra": {"amount": [1]}}
    text = json.dumps(
        fields, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        " \n",
        "null",
        "42",
        text[:-9],
        f"[{text}]",
        f"{text} x",
        text * 2,
    ]
    return rng.choice(malformed) if rng.random() < 0.06 else text


def _generate_event_messages(rng: random.Random) -> list[dict]:
    corruptions = {
        "step": [1.5, "1", 2**31, True],
        "amount": ["12", [1], 7],
        "event_time": [
            "2026-04-31T00:00:00",
            "2026-04-15 08:00:00",
            "2026-04-15T23:59:59.9999",
            5,
        ],
    }
    return [
        {
            "msg_offset": offset,
            "topic_partition": (
                len(row["name_orig"] or "") % 3 if rng.random() < 0.95 else 1
            ),
            "published_at": row["published_at"],
            "msg_key": (
                row["name_orig"] if rng.random() < 0.9 else rng.choice([None, "C1"])
            ),
            "payload": _generate_payload(
                rng, {f.wire_name: row[f.column] for f in EVENT_FIELDS}, corruptions
            ),
        }
        for offset, row in enumerate(
            _generate_events(rng, 350, [datetime(2026, 4, 16)])
        )
    ]


def _generate_ledger_line(rng: random.Random, row: dict) -> str | None:
    values = {**row, "step": rng.randint(1, 12)}
    fields = [
        "" if values[f.column] is None else str(values[f.column]) for f in LEDGER_FIELDS
    ]
    if rng.random() < 0.2:
        edge_cases = [
            " 7 ",
            "1e2",
            "+1",
            ".5",
            "NaN",
            "1e999",
            "1,250",
            "1d",
            "0x1p3",
            str(2**31),
        ]
        fields[rng.choice([0, 2, 4, 10])] = rng.choice(edge_cases)
    fields = rng.choice(
        [fields] * 20 + [fields[:10], fields[:3], [*fields, ""], [*fields, "x"]]
    )
    quote_all = rng.random() < 0.1
    quoted = (
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set('",')
            else field
        )
        for field in fields
    )
    return rng.choice([",".join(quoted)] * 30 + [None, "", " "])


def _generate_ledger_lines(rng: random.Random) -> list[dict]:
    header = ",".join(field.wire_name for field in LEDGER_FIELDS)
    lines = []
    for name, count in (("b.csv", 400), ("a +%20é.csv", 90), ("header_only.csv", 0)):
        texts = [
            _generate_ledger_line(rng, row)
            for row in _generate_events(rng, count, _MIDNIGHTS)
        ]
        lines.append({"file_name": name, "line_no": 1, "line_text": header})
        for index, text in enumerate([*texts, header] if texts else []):
            lines.append(
                {
                    "file_name": name,
                    "line_no": 2 + index + index // 50,
                    "line_text": text,
                }
            )
    rng.shuffle(lines)
    return lines


def _alerts(rng: random.Random, count: int, days: range) -> list[dict]:
    rows = []
    for _ in range(count):
        event_time = _moment(rng, [datetime(2026, 4, day) for day in days], steps=0)
        event_time += timedelta(minutes=5 * rng.randint(-12, 12))
        row = {
            "transaction_id": f"t{rng.randrange(60)}",
            "account_orig": _random_account(rng)[:32],
            "account_dest": _random_account(rng)[:32],
            "txn_type": "MULTI",
            "amount": Decimal(str(rng.choice(_AMOUNTS))),
            "rule_triggered": rng.choice([*RULE_NAMES, *RULE_NAMES, "high_amount"]),
            "risk_score": Decimal(rng.choice(["80", "85.05", "100", "49.95", "-3.33"])),
            "event_time": event_time,
        }
        for _ in range(rng.choice([1, 1, 2, 3])):
            latency = _ms(rng.choice([0, 0, 1, -70_000, 600_000]))
            rows.append({**row, "detected_at": event_time + latency})
    return rows


def _generate_alert_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    corruptions = {
        "amount": [1.005, -2.675, 9999999999999.994, 1e13, "5", None],
        "risk_score": [999.994, 999.995, None],
        "txn_type": ["T" * 17, "\U0001f600" * 16, None],
        "event_time": ["2026-04-31T00:00:00", "2026-04-03T00:00:00Z", None],
    }
    recent_alerts = [
        row for row in history if row["detected_at"] > datetime(2026, 4, 3)
    ]
    alerts = rng.choices(recent_alerts, k=len(recent_alerts)) + _alerts(
        rng, 150, range(3, 6)
    )
    return [
        {
            "msg_offset": 3 * offset,
            "published_at": row["detected_at"],
            "payload": _generate_payload(
                rng,
                {k: float(v) if isinstance(v, Decimal) else v for k, v in row.items()},
                corruptions,
            ),
        }
        for offset, row in enumerate(alerts)
    ]


def _generate_metric_history(rng: random.Random) -> list[dict]:
    window_starts = [
        _MIDNIGHTS[0] + timedelta(minutes=rng.randint(-30, 5)) for _ in range(120)
    ]
    return [
        {
            "id": 7 * index,
            "window_start": start,
            "window_end": start + timedelta(minutes=1),
            "txn_type": rng.choice(["TRANSFER", "CASH_OUT", ""]),
            "txn_count": rng.randint(1, 9),
            "total_amount": Decimal(rng.randint(0, 10**6)) / 100,
            "fraud_count": rng.randint(0, 2),
            "created_at": rng.choice([datetime(2026, 4, 11), datetime(2999, 1, 1)]),
        }
        for index, start in enumerate(window_starts)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _alerts(rng, 400, range(1, 4))
    ids = rng.sample(range(10 * len(history)), len(history))
    return {
        "txn_events": _generate_events(rng, 900, _MIDNIGHTS),
        "txn_messages": _generate_event_messages(rng),
        "txn_csv_lines": _generate_ledger_lines(rng),
        "alert_history": [
            {**row, "id": alert_id} for alert_id, row in zip(ids, history)
        ],
        "alert_messages": _generate_alert_messages(rng, history),
        "metric_history": _generate_metric_history(rng),
    }


def write_tables(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, table.path(folder))
    return folder
