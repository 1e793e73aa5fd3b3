"""Streaming jobs for per-minute metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from txnwatch.config import DEFAULT_DELAY_SECONDS
from txnwatch.functions.columns import sum_or_zero
from txnwatch.functions.times import MINUTE_MS, SECOND_MS, floor_to_interval, to_millis
from txnwatch.schemas import (
    DOUBLE,
    INT,
    LONG,
    METRIC_COLUMN_TYPES,
    TEXT,
    TIME,
    build_schema,
)
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.tables import AppendTable
from txnwatch.streaming.rules import compute_minute_metrics, with_event_time_watermark
from txnwatch.streaming.runtime import Run, parse_batch_id, fan_out

log = logging.getLogger(__name__)

_MINUTE_METRIC_SCHEMA = build_schema(METRIC_COLUMN_TYPES | {"total_amount": DOUBLE})
_LATE_EVENT_SCHEMA = build_schema(
    {"event_time": TIME, "txn_type": TEXT, "amount": DOUBLE, "is_fraud": INT}
)
_BATCH_RECORD_SCHEMA = build_schema(
    {"batch": LONG, "latest_ms": LONG, "dropped_rows": LONG}
)


def store_minute_metrics(
    events: DataFrame,
    outputs: Outputs,
    run: Run,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> StreamingQuery:
    """Append each one-minute window to the metrics table once it closes."""
    metrics_df = compute_minute_metrics(
        with_event_time_watermark(events, delay_seconds)
    )
    return fan_out([(metrics_df, [outputs.store_metrics])], run)


class AuditedMetrics:
    """Computes per-minute metrics and an exact count of the late rows dropped by the watermark.

    Spark counts late rows after partial aggregation, so its metric counts groups. This job counts
    individual rows and stores them in ``late_events`` for ``jobs.metrics.merge_late_metrics``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay_seconds: int = DEFAULT_DELAY_SECONDS,
    ):
        self.minutes = AppendTable(spark, f"{folder}/minutes", _MINUTE_METRIC_SCHEMA)
        self.late_events = AppendTable(
            spark, f"{folder}/late_events", _LATE_EVENT_SCHEMA
        )
        self.batches = AppendTable(spark, f"{folder}/batches", _BATCH_RECORD_SCHEMA)
        self._delay_seconds = delay_seconds

    def start(self, events: DataFrame, run: Run) -> StreamingQuery:
        routes = [
            (
                compute_minute_metrics(
                    with_event_time_watermark(events, self._delay_seconds)
                ),
                [self.minutes.append],
            ),
            (events.select(_LATE_EVENT_SCHEMA.names), [self._record_batch]),
        ]
        return fan_out(routes, run)

    def dropped_rows(self) -> int:
        return self.batches.read().agg(sum_or_zero("dropped_rows")).first()[0]

    def _record_batch(self, events: DataFrame, load_id: str) -> None:
        # Spark drops late rows using the previous micro-batch's watermark, which is derived from
        # the event times of all batches up to batch_id - 2.
        batch_id = parse_batch_id(load_id)
        prior_batches_df = self.batches.read().filter(col("batch") <= batch_id - 2)
        latest_ms = lit(prior_batches_df.agg(F.max("latest_ms")).first()[0]).cast(
            "long"
        )
        window_end_ms = (
            floor_to_interval(to_millis("event_time"), MINUTE_MS) + MINUTE_MS
        )
        is_late = window_end_ms <= latest_ms - self._delay_seconds * SECOND_MS

        summary_df = events.agg(
            lit(batch_id).cast("long").alias("batch"),
            to_millis(F.max("event_time")).alias("latest_ms"),
            count_if(is_late).alias("dropped_rows"),
        )
        if dropped_count := summary_df.first()["dropped_rows"]:
            log.warning("micro-batch %d dropped %d late rows", batch_id, dropped_count)
            self.late_events.append(events.filter(is_late), load_id)
        self.batches.append(summary_df, load_id)
