"""Streaming jobs that maintain up-to-date per-account aggregates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from txnwatch.operators.behaviour import aggregate_sender_state
from txnwatch.operators.messages import conform_alert_messages
from txnwatch.operators.reports import compute_account_totals
from txnwatch.operators.sketches import HEAVY_HITTER_SCHEMA, find_heavy_hitters
from txnwatch.schemas import (
    DOUBLE,
    LONG,
    PUBLISHED_EVENT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from txnwatch.session import cached
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.versions import SnapshotTable, UpsertTable
from txnwatch.sources.tables import BYTES_PER_CORE
from txnwatch.streaming.ingest import DeduplicatedEventTable
from txnwatch.streaming.runtime import Run, Stages, fan_out, for_each_batch

_SENDER_INPUT_COLUMNS = (
    "transaction_id",
    "txn_type",
    "amount",
    "name_orig",
    "new_balance_orig",
    "event_time",
    "published_at",
)


class SenderRecords(UpsertTable):
    """One current record per sender, correct despite late and duplicate events."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            "name_orig": TEXT,
            "txn_count": LONG,
            "outflow": DOUBLE,
            "first_time": TIME,
            "last_time": TIME,
            "last_transaction_id": TEXT,
            "last_balance": DOUBLE,
        }
        super().__init__(
            spark, f"{path}/records", build_schema(columns), key=["name_orig"]
        )
        input_schema = StructType(
            [PUBLISHED_EVENT_SCHEMA[name] for name in _SENDER_INPUT_COLUMNS]
        )
        self._landed = DeduplicatedEventTable(
            spark, f"{path}/transactions", input_schema
        )

    def start(self, events: DataFrame, run: Run) -> Stages:
        """Deduplicate events and upsert the senders that changed in each micro-batch."""
        sender_state = aggregate_sender_state(self._landed.stream(BYTES_PER_CORE))
        return Stages(
            run,
            land=partial(self._landed.start, events),
            upsert=partial(fan_out, [(sender_state, [self.upsert])], mode="update"),
        )


class AlertTotals(UpsertTable):
    """Running alert totals per account, so that a dashboard need not rescan all alerts."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            "account_orig": TEXT,
            "alert_count": LONG,
            "high_amount_alerts": LONG,
            "drain_account_alerts": LONG,
            "total_amount": DecimalType(25, 2),
            "max_risk": DecimalType(5, 2),
            "last_detected_at": TIME,
        }
        super().__init__(spark, path, build_schema(columns), key=["account_orig"])

    def start(
        self, messages: DataFrame, quarantine: Quarantine, run: Run
    ) -> StreamingQuery:
        """Consume the alert topic and upsert the accounts that changed in each micro-batch."""
        validated = conform_alert_messages(messages)
        routes = [
            (compute_account_totals(validated.accepted), [self.upsert]),
            (validated.rejected, [quarantine.add]),
        ]
        return fan_out(routes, run, "update")


class HeavyHitterTracker(SnapshotTable):
    """Tracks the stream's heavy-hitter senders and receivers, using two sketches as state."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HEAVY_HITTER_SCHEMA)

    def start(self, events: DataFrame, run: Run) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            # count() forces a state commit even when a retried micro-batch skips the write.
            with cached(batch_df):
                batch_df.count()
                self.replace(batch_df, load_id)

        return for_each_batch(find_heavy_hitters(events), write_batch, run, "complete")
