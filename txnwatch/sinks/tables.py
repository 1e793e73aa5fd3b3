"""Append-only Parquet tables with exactly-once writes per load ID.

Each load is a ``load_id=...`` partition committed by an atomic rename, so a plain
``spark.read.parquet`` never sees a partial load, and retrying a load is a no-op. Each table
supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from txnwatch import storage
from txnwatch.functions.times import utc_now
from txnwatch.primitives.numbering import add_sequential_ids
from txnwatch.schemas import STORED_ALERT_SCHEMA, STORED_METRIC_SCHEMA, TEXT
from txnwatch.session import cached
from txnwatch.sources.tables import stream_parquet


class TableSink(Protocol):
    def append(self, df: DataFrame, load_id: str) -> object:
        """Append the rows. Must be idempotent: retrying a failed load must not duplicate them."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


def validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", load_id):
        raise ValueError(
            f"a load id consists of letters, digits, '.', '_' and '-': {load_id!r}"
        )
    return load_id


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


class AppendTable:
    """A table partitioned by load ID and, optionally, by a date column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._days = [StructField(day, DateType())] if day else []

    def has(self, load_id: str) -> bool:
        return storage.exists(self.spark, self._folder(load_id))

    def append(self, df: DataFrame, load_id: str) -> None:
        if not self.has(load_id):
            self._write(df, load_id)

    def read(self) -> DataFrame:
        """Read the table with its partition columns; return an empty DataFrame if it is missing."""
        schema = StructType([*self.schema, StructField("load_id", TEXT), *self._days])
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def stream(self, bytes_per_core: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over all existing and future loads."""
        table_dir = storage.make_directory(self.spark, self.path)
        return stream_parquet(self.spark, table_dir, self.schema, bytes_per_core)

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load without listing the files of other loads."""
        return self.spark.read.schema(self.schema).parquet(self._folder(load_id))

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/load_id={validate_load_id(load_id)}"

    def _write(self, df: DataFrame, load_id: str) -> None:
        partition_cols = [field.name for field in self._days]
        writer = df.select(*self.schema.names, *partition_cols).write.partitionBy(
            partition_cols
        )
        storage.write_atomically(self.spark, self._folder(load_id), writer.parquet)


class AutoIncrementTable(AppendTable):
    """A table that assigns appended rows sequential IDs above its current maximum."""

    serial = "id"

    # The cached next ID, and the table directory's entry count at the time it was cached.
    _next_number, _entries_seen = 1, 0

    def append(self, df: DataFrame, load_id: str) -> int:
        """Assign IDs in the rows' current order and write them; return the number of rows added."""
        if self.has(load_id):
            return 0
        start_id = self._first_free_number()
        with cached(df):
            numbered_df, row_count = add_sequential_ids(df, self.serial, start_id)
            self._write(self._completed(numbered_df), load_id)
        self._next_number, self._entries_seen = (
            start_id + row_count,
            self._entries_seen + 1,
        )
        return row_count

    def _first_free_number(self) -> int:
        """Return the next ID, scanning the table only if it has loads this instance did not number."""
        entry_count = storage.count_entries(self.spark, self.path)
        if entry_count != self._entries_seen:
            self._next_number, self._entries_seen = (
                self._highest_number() + 1,
                entry_count,
            )
        return self._next_number

    def _highest_number(self) -> int:
        return max(self.read().agg(F.max(self.serial)).first()[0] or 0, 0)

    def _completed(self, df: DataFrame) -> DataFrame:
        """Subclass hook that adds generated columns and sorts the rows for writing."""
        return df


class Compaction(NamedTuple):
    """Compaction metadata: its sequence number, the loads it replaces and their maximum ID."""

    number: int = 0
    loads: Sequence[str] = ()
    highest_id: int = 0


class AlertTable(AutoIncrementTable):
    """Stored alerts, partitioned by ``detected_day`` and sorted by rule and account within files.

    Partition pruning and Parquet statistics take the place of indexes on those three columns.

    Compaction (``merge``) replaces the existing loads with one hidden directory. The old files
    remain until the storage operator removes them, so a compacted table must be read through
    ``read``.
    """

    _LAYOUT = ("detected_day", "rule_triggered", "account_orig", "id")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_ALERT_SCHEMA, day="detected_day")

    def has(self, load_id: str) -> bool:
        return super().has(load_id) or load_id in self.last_merge().loads

    def read(self) -> DataFrame:
        compaction = self.last_merge()
        return (
            self._read_since(compaction, self._loads())
            if compaction.number
            else super().read()
        )

    def last_merge(self) -> Compaction:
        if not (
            compaction_dirs := storage.list_directory(
                self.spark, f"{self.path}/_merges"
            )
        ):
            return Compaction()
        metadata_json = storage.read_text(
            self.spark, f"{self.path}/_merges/{compaction_dirs[-1]}/_merge.json"
        )
        return Compaction(**json.loads(metadata_json))

    def merge(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the table, atomically replacing existing loads with the output of ``transform``.

        Loads that arrive during compaction are unaffected. A replaced load still counts as
        written, and its IDs are never reused.
        """
        previous = self.last_merge()
        load_ids = self._loads()
        compaction = Compaction(
            previous.number + 1,
            sorted({*previous.loads, *load_ids}),
            self._highest_number(),
        )

        def write_compaction(output_dir: str) -> None:
            AlertTable(self.spark, output_dir).adopt(
                transform(self._read_since(previous, load_ids)), "merged"
            )
            storage.write_text(
                self.spark,
                f"{output_dir}/_merge.json",
                json.dumps(compaction._asdict()),
            )

        storage.write_atomically(
            self.spark, self._merge_folder(compaction), write_compaction
        )

    def adopt(self, df: DataFrame, load_id: str = "adopted") -> "AlertTable":
        """Import alerts that already have IDs, range-partitioned by the ``_LAYOUT`` columns.

        The ID is the last sort key, so a hot account is split across several adjacent files.
        """
        if not self.has(load_id):
            partitioned_df = self._with_day(df).repartitionByRange(*self._LAYOUT)
            self._write(partitioned_df.sortWithinPartitions(*self._LAYOUT), load_id)
        return self

    def _loads(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in storage.list_directory(self.spark, self.path)
        ]

    def _merge_folder(self, compaction: Compaction) -> str:
        return f"{self.path}/_merges/{compaction.number:010d}"

    def _read_since(self, compaction: Compaction, load_ids: list[str]) -> DataFrame:
        compacted_df = AlertTable(self.spark, self._merge_folder(compaction)).read()
        if not (new_load_ids := set(load_ids).difference(compaction.loads)):
            return compacted_df
        reader = self.spark.read.schema(compacted_df.schema).option(
            "basePath", self.path
        )
        return compacted_df.unionByName(
            reader.parquet(*map(self._folder, new_load_ids))
        )

    def _highest_number(self) -> int:
        return max(super()._highest_number(), self.last_merge().highest_id)

    def _completed(self, df: DataFrame) -> DataFrame:
        output_df = self._with_day(df).withColumn("details", lit(None).cast(TEXT))
        return output_df.sortWithinPartitions(*self._LAYOUT)

    @staticmethod
    def _with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("detected_day", col("detected_at").cast("date"))


class MetricTable(AutoIncrementTable):
    """Per-minute metrics, partitioned by ``window_day``. Later rows for a minute take precedence."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_METRIC_SCHEMA, day="window_day")

    def append(self, df: DataFrame, load_id: str) -> int:
        return super().append(self._gathered_by_day(df), load_id)

    def adopt(self, df: DataFrame, load_id: str = "adopted") -> "MetricTable":
        """Import metric rows that already have IDs and ``created_at`` timestamps."""
        if not self.has(load_id):
            self._write(self._completed(self._gathered_by_day(df)), load_id)
        return self

    def _completed(self, df: DataFrame) -> DataFrame:
        if "created_at" not in df.columns:
            df = df.withColumn("created_at", utc_now())
        return df.sortWithinPartitions("window_day", "window_start")

    @staticmethod
    def _gathered_by_day(df: DataFrame) -> DataFrame:
        """Add ``window_day`` and rebalance on it to avoid one small file per task per day."""
        dated_df = df.withColumn("window_day", col("window_start").cast("date"))
        return dated_df.hint("rebalance", "window_day")
