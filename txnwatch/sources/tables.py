"""Batch and streaming readers for Parquet tables with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from txnwatch.schemas import (
    LEDGER_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PUBLISHED_EVENT_SCHEMA,
    STORED_ALERT_SCHEMA,
    STORED_METRIC_SCHEMA,
)

# Default micro-batch size per core for stages that can process their input incrementally.
BYTES_PER_CORE = 32 << 20


def create_file_stream_reader(
    spark: SparkSession, bytes_per_core: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that never skips files because of their age.

    Each micro-batch reads ``bytes_per_core`` per cluster core, in whole files. Without that
    limit, all available files form a single micro-batch, within which no row is late.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if bytes_per_core is None:
        return reader
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", bytes_per_core * num_cores)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_core: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory."""
    reader = create_file_stream_reader(spark, bytes_per_core)
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(path)


@dataclass(frozen=True)
class InputTable:
    """An input table stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_core: int | None = None
    ) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema, bytes_per_core)


EVENTS = InputTable("txn_events", PUBLISHED_EVENT_SCHEMA)
EVENT_MESSAGES = InputTable("txn_messages", MESSAGE_SCHEMA)
LEDGER_LINES = InputTable("txn_csv_lines", LEDGER_LINE_SCHEMA)
ALERT_HISTORY = InputTable("alert_history", STORED_ALERT_SCHEMA)
ALERT_MESSAGES = InputTable("alert_messages", MESSAGE_SCHEMA)
METRIC_HISTORY = InputTable("metric_history", STORED_METRIC_SCHEMA)

INPUT_TABLES = (
    EVENTS,
    EVENT_MESSAGES,
    LEDGER_LINES,
    ALERT_HISTORY,
    ALERT_MESSAGES,
    METRIC_HISTORY,
)
