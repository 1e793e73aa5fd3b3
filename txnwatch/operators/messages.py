"""Encode and decode transactions and alerts as JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, transform, when
from pyspark.sql.types import DecimalType

from txnwatch.functions.columns import evaluate_once
from txnwatch.functions.json_text import (
    round_cents_from_literal,
    parse_json_object,
    to_json_object,
)
from txnwatch.functions.times import format_iso_time, parse_iso_time, normalize_iso_time
from txnwatch.operators.checked import Checked, validate_constraints
from txnwatch.schemas import (
    ALERT_COLUMN_TYPES,
    DETECTED_ALERT_COLUMNS,
    DOUBLE,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    TEXT,
    TIME,
)

MESSAGE_POSITION_COLUMNS = ("topic_partition", "msg_offset")

_WIRE_TYPES = {f.wire_name: TEXT if f.kind == TIME else f.kind for f in EVENT_FIELDS}
_ALERT_DECIMAL_COLUMNS = [
    name for name, dtype in ALERT_COLUMN_TYPES.items() if isinstance(dtype, DecimalType)
]
_ALERT_TIMESTAMP_COLUMNS = [
    name for name, dtype in ALERT_COLUMN_TYPES.items() if dtype == TIME
]


def encode_transactions(
    events: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Encode events as ``msg_key`` and ``payload``, keyed by sender to preserve per-account ordering."""
    fields = (
        (format_iso_time(f.column) if f.kind == TIME else col(f.column)).alias(
            f.wire_name
        )
        for f in EVENT_FIELDS
    )
    return events.select(
        col("name_orig").alias("msg_key"),
        to_json_object(*fields).alias("payload"),
        *passthrough_columns
    )


def decode_event_time(payload: Column) -> Column:
    """Extract a transaction message's event time, or null if it is missing or cannot be decoded."""
    raw_event_time = array(parse_json_object(payload, _WIRE_TYPES)["event_time"])
    return transform(
        raw_event_time, lambda text: parse_iso_time(text, fraction_digits=3)
    )[0]


def decode_transactions(messages: DataFrame) -> Checked:
    """Decode topic messages into typed events; missing fields become null, invalid ones reject the message.

    The rejection reason is empty, malformed (not exactly one JSON object) or bad_value.
    """
    payload, body = col("payload"), col("body")
    values = {field.column: body[field.wire_name] for field in EVENT_FIELDS}
    raw_event_time = values.pop("event_time")

    max_abs_value = greatest(
        *(F.abs(values[f.column]) for f in EVENT_FIELDS if f.kind == DOUBLE)
    )
    is_finite = ~max_abs_value.eqNullSafe(float("inf"))
    is_valid = (
        body.isNotNull()
        & is_finite
        & (raw_event_time.isNull() | col("event_time").isNotNull())
    )
    rejection_reason = (
        when(payload.isNull() | payload.rlike(r"\A\s*\z"), "empty")
        .when(parse_json_object(payload, {}).isNull(), "malformed")
        .otherwise("bad_value")
    )
    rows = (
        messages.select(*MESSAGE_POSITION_COLUMNS, "msg_key", payload)
        .withColumn("body", evaluate_once(parse_json_object(payload, _WIRE_TYPES)))
        .withColumn(
            "event_time",
            evaluate_once(parse_iso_time(raw_event_time, fraction_digits=3)),
        )
        .withColumns({**values, "reason": when(~is_valid, rejection_reason)})
        # The raw payload is only needed downstream for rejected messages.
        .withColumn("payload", when(~is_valid, payload))
        .drop("body")
    )
    return Checked(
        rows,
        accepted_columns=[*MESSAGE_POSITION_COLUMNS, *EVENT_COLUMNS],
        rejected_columns=[*MESSAGE_POSITION_COLUMNS, "msg_key", "payload", "reason"],
    )


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode detected alerts as messages with a null key. No value is rounded, truncated or omitted."""
    return alerts.select(
        lit(None).cast(TEXT).alias("msg_key"),
        to_json_object(*DETECTED_ALERT_COLUMNS).alias("payload"),
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode each alert message into its nine unvalidated fields and a ``readable`` flag."""
    body = col("body")
    wire_types = {
        name: DOUBLE if name in _ALERT_DECIMAL_COLUMNS else TEXT
        for name in ALERT_COLUMN_TYPES
    }
    rows = messages.select(
        "msg_offset",
        "payload",
        evaluate_once(parse_json_object(col("payload"), wire_types)).alias("body"),
    )
    is_readable = body.isNotNull()
    for name in _ALERT_TIMESTAMP_COLUMNS:
        rows = rows.withColumn(name, evaluate_once(normalize_iso_time(body[name])))
        rows = rows.withColumn(
            name, evaluate_once(parse_iso_time(col(name), fraction_digits=6))
        )
        is_readable &= body[name].isNull() | col(name).isNotNull()
    values = (
        name if name in _ALERT_TIMESTAMP_COLUMNS else body[name].alias(name)
        for name in wire_types
    )
    return rows.select("msg_offset", "payload", *values, is_readable.alias("readable"))


def conform_alert_messages(messages: DataFrame) -> Checked:
    """Cast alert messages to the alert table's schema and reject those that violate its constraints.

    A message that cannot be decoded has the reason unreadable; for the other reasons see
    ``validate_constraints``.
    """
    alerts = decode_alerts(messages)
    for name in _ALERT_DECIMAL_COLUMNS:
        rounded = round_cents_from_literal(col("payload"), name, col(name))
        alerts = alerts.withColumn(name, evaluate_once(rounded))
    is_readable = col("readable")
    rows = validate_constraints(alerts, ALERT_COLUMN_TYPES).rows.withColumns(
        {
            **{
                name: col(name).try_cast(ALERT_COLUMN_TYPES[name])
                for name in _ALERT_DECIMAL_COLUMNS
            },
            "reason": when(is_readable, col("reason")).otherwise("unreadable"),
            "bad_field": when(is_readable, col("bad_field")),
        }
    )
    return Checked(
        rows.withColumn("payload", when(col("reason").isNotNull(), col("payload"))),
        accepted_columns=["msg_offset", *DETECTED_ALERT_COLUMNS],
        rejected_columns=["msg_offset", "payload", "reason", "bad_field"],
    )
