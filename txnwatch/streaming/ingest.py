"""Streaming ingestion jobs: load ledger CSV files as they arrive, and deduplicate events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnwatch.functions.times import time_literal
from txnwatch.operators.ledger import load_records, parse_ledger, with_field_indices
from txnwatch.schemas import (
    LEDGER_EVENT_SCHEMA,
    LONG,
    PUBLISHED_EVENT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from txnwatch.session import cached, run_concurrently
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AppendTable
from txnwatch.sources.ledger import (
    add_scan_order,
    add_line_numbers,
    compute_split_offsets,
    stream_ledger,
)
from txnwatch.streaming.runtime import Run, for_each_batch

_LOAD_RECORD_SCHEMA = build_schema(
    {
        "file_name": TEXT,
        "accepted": LONG,
        "rejected": LONG,
        "first_bad_line": LONG,
        "first_event_time": TIME,
        "last_event_time": TIME,
    }
)


class LedgerWatcher:
    """Loads each CSV file that arrives in a directory exactly once, and writes an audit record."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self._spark = spark
        self.transactions = AppendTable(
            spark, f"{folder}/transactions", LEDGER_EVENT_SCHEMA
        )
        self.load_records = AppendTable(
            spark, f"{folder}/load_records", _LOAD_RECORD_SCHEMA
        )
        self.bad_lines = Quarantine(spark, f"{folder}/quarantine/lines", strict)

    def start(self, input_dir: str, run: Run) -> StreamingQuery:
        """Start watching ``input_dir``. Files must be added atomically, e.g. by renaming."""
        return for_each_batch(stream_ledger(self._spark, input_dir), self._load, run)

    def _load(self, raw_lines: DataFrame, load_id: str) -> None:
        with cached(add_scan_order(raw_lines)) as scanned_lines, cached(
            compute_split_offsets(scanned_lines)
        ) as split_offsets:
            if not split_offsets.count():
                return
            parsed = parse_ledger(
                with_field_indices(add_line_numbers(scanned_lines, split_offsets))
            )
            with cached(parsed.rows):
                valid_df = self.bad_lines.screen(parsed, load_id)
                run_concurrently(
                    self._spark,
                    [
                        partial(self.transactions.append, valid_df, load_id),
                        partial(
                            self.load_records.append,
                            load_records(scanned_lines, parsed),
                            load_id,
                        ),
                    ],
                )


class DeduplicatedEventTable(AppendTable):
    """A table that keeps only the first copy of each transaction, however late duplicates arrive.

    Duplicates share the same ``published_at``, so each micro-batch is anti-joined only against the
    stored IDs in its own days and time range, using partition pruning and Parquet statistics. No
    streaming state is kept, and no event is dropped as late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = PUBLISHED_EVENT_SCHEMA,
    ):
        super().__init__(spark, path, schema, day="published_day")

    def start(self, events: DataFrame, run: Run) -> StreamingQuery:
        """Ingest events, projected to the table's columns. ``published_at`` must not be null."""
        return for_each_batch(events.select(self.schema.names), self._land, run)

    def _land(self, batch_df: DataFrame, load_id: str) -> None:
        time_col = col("published_at")
        day_col = col("published_day")
        dated_df = batch_df.withColumn("published_day", time_col.cast("date"))
        min_time, max_time, days = dated_df.agg(
            F.min(time_col), F.max(time_col), collect_set(day_col)
        ).first()
        new_events = dated_df.dropDuplicates(["transaction_id"])
        if days:
            in_batch_range = day_col.isin(days) & time_col.between(
                time_literal(min_time), time_literal(max_time)
            )
            new_events = new_events.join(
                self.read().filter(in_batch_range), "transaction_id", "left_anti"
            )
        self.append(new_events, load_id)
