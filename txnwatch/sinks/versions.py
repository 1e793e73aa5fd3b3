"""Versioned tables: each write creates a new version directory, and readers use the latest.

Versions are immutable, so failed or in-progress writes are never visible and active readers keep
their files. Old versions are retained until the storage administrator removes them.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from txnwatch import storage
from txnwatch.sinks.tables import validate_load_id, create_empty_df


class VersionStore:
    """A directory of versions, each in a subdirectory named ``<number>-<load id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def folders(self, before: str | None = None) -> list[str]:
        """List version paths, oldest first, optionally only those preceding load ID ``before``."""
        names = [
            name
            for name in storage.list_directory(self.spark, self.path)
            if name[:10].isdigit()
        ]
        load_ids = [name.partition("-")[2] for name in names]
        end = load_ids.index(before) if before in load_ids else None
        return [f"{self.path}/{name}" for name in names[:end]]

    def latest(self) -> str:
        if not (version_dirs := self.folders()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return version_dirs[-1]

    def publish(
        self, write_fn: Callable[[str], None], load_id: str | None = None
    ) -> str:
        """Write a new version with ``write_fn`` and return its path. Idempotent per ``load_id``."""
        load_id = validate_load_id(load_id or uuid.uuid4().hex)
        version_dir = f"{self.path}/{len(self.folders(before=load_id)):010d}-{load_id}"
        if not storage.exists(self.spark, version_dir):
            storage.write_atomically(self.spark, version_dir, write_fn)
        return version_dir


class SnapshotTable(VersionStore):
    """A table in which each write is a full snapshot that replaces the previous one."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, rows: DataFrame, load_id: str | None = None) -> None:
        self.publish(rows.write.parquet, load_id)

    def read(self) -> DataFrame:
        if not (version_dirs := self.folders()):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(version_dirs[-1])


class DailyPartitionedTable(VersionStore):
    """A table partitioned by ``event_time`` date, whose partitions are replaced independently."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def replace_days(self, rows: DataFrame, even_if_empty: Sequence[date] = ()) -> None:
        """Replace only the partitions present in ``rows`` or listed in ``even_if_empty``."""

        def write_partitions(version_dir: str) -> None:
            dated_df = self._with_day(rows).filter(col("event_day").isNotNull())
            dated_df.hint("rebalance", "event_day").write.partitionBy(
                "event_day"
            ).parquet(version_dir)
            for day in even_if_empty:
                storage.make_directory(
                    self.spark, f"{version_dir}/event_day={day.isoformat()}"
                )

        self.publish(write_partitions)

    def day_folders(self) -> dict[str, str]:
        """Map each ISO date to the path of its latest partition."""
        return {
            name.partition("=")[2]: f"{version_dir}/{name}"
            for version_dir in self.folders()
            for name in storage.list_directory(self.spark, version_dir)
        }

    def read(self, *days: date) -> DataFrame:
        """Read the given days (all by default), with ``event_day`` as the first column."""
        requested_days = {day.isoformat() for day in days}
        partition_dirs = [
            path
            for day, path in self.day_folders().items()
            if not days or day in requested_days
        ]
        if not partition_dirs:
            return self._with_day(create_empty_df(self.spark, self.schema))
        return self._with_day(
            self.spark.read.schema(self.schema).parquet(*partition_dirs)
        )

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            col("event_time").cast("date").alias("event_day"), *self.schema.names
        )


class UpsertTable(VersionStore):
    """A merge-on-read table with one row per key, where each write stores only the changed rows.

    Versions are periodically compacted into a full snapshot, so a reader merges only a few.
    """

    VERSIONS_PER_SNAPSHOT = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path)
        self.schema, self.key = schema, key

    def upsert(self, rows: DataFrame, load_id: str) -> None:
        previous_dirs = self.folders(before=load_id)
        if previous_dirs and len(previous_dirs) % self.VERSIONS_PER_SNAPSHOT == 0:
            rows = self._newest([*self._since_snapshot(previous_dirs), rows])
        self.publish(rows.select(self.schema.names).write.parquet, load_id)

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to load ID ``before``.

        If ``among`` is given, return only the rows whose keys appear in it.
        """
        versions = self._since_snapshot(self.folders(before))
        if among is not None:
            keys_df = among.select(*self.key).distinct()
            versions = [
                df.join(keys_df, list(self.key), "left_semi") for df in versions
            ]
        return self._newest(versions)

    def _since_snapshot(self, version_dirs: list[str]) -> list[DataFrame]:
        num_deltas = (len(version_dirs) - 1) % self.VERSIONS_PER_SNAPSHOT
        return [
            self.spark.read.schema(self.schema).parquet(d)
            for d in version_dirs[-num_deltas - 1 :]
        ]

    def _newest(self, versions: list[DataFrame]) -> DataFrame:
        if len(versions) < 2:
            return versions[0] if versions else create_empty_df(self.spark, self.schema)
        value_columns = [name for name in self.schema.names if name not in self.key]
        versioned_dfs = (
            df.withColumn("version", lit(n)) for n, df in enumerate(versions)
        )
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self.key)
            .agg(*(max_by(name, "version").alias(name) for name in value_columns))
            .select(self.schema.names)
        )
