"""Explicit schemas for transactions, alerts, metrics and messages. Schemas are never inferred."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

# Timestamps are timezone-naive and interpreted as UTC.
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIME = DoubleType(), TimestampNTZType()

# Transaction types.
CASH_IN = "CASH_IN"
CASH_OUT = "CASH_OUT"
TRANSFER = "TRANSFER"
PAYMENT = "PAYMENT"
DEBIT = "DEBIT"
KNOWN_TYPES = (CASH_IN, CASH_OUT, TRANSFER, PAYMENT, DEBIT)
OUTFLOW_TYPES = (TRANSFER, CASH_OUT)

# Rule names, as stored in an alert's rule_triggered.
HIGH_AMOUNT = "HIGH_AMOUNT"
RAPID_FIRE = "RAPID_FIRE"
DRAIN_ACCOUNT = "DRAIN_ACCOUNT"
TYPE_PATTERN = "TYPE_PATTERN"
RULE_NAMES = (HIGH_AMOUNT, RAPID_FIRE, DRAIN_ACCOUNT, TYPE_PATTERN)
# An optional rule that the detector does not run.
SPLIT_AMOUNT = "SPLIT_AMOUNT"


class TransactionField(NamedTuple):
    """A transaction field: its name in CSV and JSON, its column name and its data type."""

    wire_name: str
    column: str
    kind: DataType


# The fields of a ledger CSV file, in file order.
LEDGER_FIELDS = (
    TransactionField("step", "step", INT),
    TransactionField("type", "txn_type", TEXT),
    TransactionField("amount", "amount", DOUBLE),
    TransactionField("nameOrig", "name_orig", TEXT),
    TransactionField("oldbalanceOrg", "old_balance_orig", DOUBLE),
    TransactionField("newbalanceOrig", "new_balance_orig", DOUBLE),
    TransactionField("nameDest", "name_dest", TEXT),
    TransactionField("oldbalanceDest", "old_balance_dest", DOUBLE),
    TransactionField("newbalanceDest", "new_balance_dest", DOUBLE),
    TransactionField("isFraud", "is_fraud", INT),
    TransactionField("isFlaggedFraud", "is_flagged_fraud", INT),
)
EVENT_FIELDS = (
    TransactionField("transaction_id", "transaction_id", TEXT),
    *LEDGER_FIELDS,
    TransactionField("event_time", "event_time", TIME),
)
EVENT_COLUMNS = tuple(field.column for field in EVENT_FIELDS)

# Column types of the alert and metric tables. All of these columns are NOT NULL.
ALERT_COLUMN_TYPES = {
    "transaction_id": VarcharType(64),
    "account_orig": VarcharType(32),
    "account_dest": VarcharType(32),
    "txn_type": VarcharType(16),
    "amount": DecimalType(15, 2),
    "rule_triggered": VarcharType(64),
    "risk_score": DecimalType(5, 2),
    "event_time": TIME,
    "detected_at": TIME,
}
METRIC_COLUMN_TYPES = {
    "window_start": TIME,
    "window_end": TIME,
    "txn_type": VarcharType(16),
    "txn_count": LONG,
    "total_amount": DecimalType(18, 2),
    "fraud_count": LONG,
}
DETECTED_ALERT_COLUMNS = tuple(ALERT_COLUMN_TYPES)
ALERT_COLUMNS = tuple(name for name in ALERT_COLUMN_TYPES if name != "detected_at")
METRIC_COLUMNS = tuple(METRIC_COLUMN_TYPES)


def build_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema from the given column types, converting ``VarcharType`` to ``StringType``."""
    return StructType(
        [
            StructField(name, TEXT if isinstance(data_type, VarcharType) else data_type)
            for name, data_type in column_types.items()
        ]
    )


_EVENT_COLUMN_TYPES = {field.column: field.kind for field in EVENT_FIELDS}
_LINE_POSITION_TYPES = {"file_name": TEXT, "line_no": LONG}

PUBLISHED_EVENT_SCHEMA = build_schema({**_EVENT_COLUMN_TYPES, "published_at": TIME})
LEDGER_LINE_SCHEMA = build_schema({**_LINE_POSITION_TYPES, "line_text": TEXT})
LEDGER_EVENT_SCHEMA = build_schema({**_LINE_POSITION_TYPES, **_EVENT_COLUMN_TYPES})
RAISED_ALERT_SCHEMA = build_schema(
    {name: ALERT_COLUMN_TYPES[name] for name in ALERT_COLUMNS}
    | {"amount": DOUBLE, "risk_score": DOUBLE}
)
STORED_ALERT_SCHEMA = build_schema({"id": LONG, **ALERT_COLUMN_TYPES, "details": TEXT})
STORED_METRIC_SCHEMA = build_schema(
    {"id": LONG, **METRIC_COLUMN_TYPES, "created_at": TIME}
)
MESSAGE_SCHEMA = build_schema(
    {
        "topic_partition": INT,
        "msg_offset": LONG,
        "published_at": TIME,
        "msg_key": TEXT,
        "payload": TEXT,
    }
)
