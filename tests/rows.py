"""Test helpers for building small sets of synthetic events and alerts."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnwatch.schemas import (
    EVENT_FIELDS,
    LEDGER_FIELDS,
    PUBLISHED_EVENT_SCHEMA,
    RAISED_ALERT_SCHEMA,
    TIME,
)
from txnwatch.sources.tables import stream_parquet

START = datetime(2026, 4, 10)
CSV_HEADER = ",".join(field.wire_name for field in LEDGER_FIELDS)
DETECTED_ALERT_SCHEMA = StructType(list(RAISED_ALERT_SCHEMA)).add("detected_at", TIME)


def at(seconds: float | None) -> datetime | None:
    return (
        None
        if seconds is None
        else START + timedelta(milliseconds=round(seconds * 1000))
    )


def make_event(sender, seconds=0, txn_type="PAYMENT", amount=1.0, **overrides) -> dict:
    return {
        "transaction_id": uuid.uuid4().hex,
        "txn_type": txn_type,
        "amount": amount,
        "name_orig": sender,
        "name_dest": "shop",
        "is_fraud": 0,
        "event_time": at(seconds),
        "published_at": at(seconds or 0),
        **overrides,
    }


def transfer(sender, receiver, seconds=0, amount=100.0, **overrides) -> dict:
    return make_event(
        sender, seconds, "TRANSFER", amount, name_dest=receiver, **overrides
    )


def make_cash_out(sender, seconds=0, amount=100.0, **overrides) -> dict:
    return make_event(sender, seconds, "CASH_OUT", amount, **overrides)


def alert(account="A", seconds=0, **overrides) -> dict:
    return {
        "transaction_id": "t",
        "account_orig": account,
        "account_dest": "",
        "txn_type": "MULTI",
        "amount": 1,
        "rule_triggered": "RAPID_FIRE",
        "risk_score": 80,
        "event_time": at(seconds),
        "detected_at": at(seconds),
        **overrides,
    }


def message(row: dict) -> dict:
    fields = {field.wire_name: row.get(field.column) for field in EVENT_FIELDS}
    return {
        "msg_key": row["name_orig"],
        "payload": json.dumps(fields, default=datetime.isoformat),
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = PUBLISHED_EVENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def column(df: DataFrame, name: str) -> list:
    return sorted(row[0] for row in df.select(name).collect())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


class FileStreamSource:
    """A directory-backed Parquet streaming source that tests can append rows to."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = PUBLISHED_EVENT_SCHEMA,
    ):
        self._path = Path(folder, "inbox")
        self._schema = to_arrow_schema(schema)
        self._path.mkdir()
        self.stream = stream_parquet(spark, str(self._path), schema)

    def deliver(self, rows: list[dict]) -> None:
        staging_path = self._path / "_incoming"
        pq.write_table(pa.Table.from_pylist(rows, self._schema), staging_path)
        staging_path.rename(self._path / f"{uuid.uuid4().hex}.parquet")
