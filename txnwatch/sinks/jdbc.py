"""JDBC sinks for the alert and metric tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from txnwatch.functions.times import time_literal
from txnwatch.schemas import ALERT_COLUMN_TYPES, METRIC_COLUMN_TYPES, TIME
from txnwatch.storage import temporary_folder


@dataclass(frozen=True)
class TableDefinition:
    """A database table's Spark-written columns, database-populated columns and indexes.

    The first index must start with a timestamp column that is stable across retries of a load.
    """

    name: str
    limits: Mapping[str, DataType]
    defaults: Mapping[str, str]
    filled_in: str
    indexes: Sequence[Sequence[str]]

    @property
    def time_column(self) -> str:
        return self.indexes[0][0]

    def create_statements(self) -> list[str]:
        """Return PostgreSQL DDL that creates the table and its indexes if they do not exist."""
        column_defs = (
            f"{name} {'timestamp' if data_type == TIME else data_type.simpleString()} NOT NULL"
            + (f" DEFAULT {self.defaults[name]}" if name in self.defaults else "")
            for name, data_type in self.limits.items()
        )
        id_column_def = "id bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        columns_sql = ",\n    ".join([id_column_def, *column_defs, self.filled_in])
        return [f"CREATE TABLE IF NOT EXISTS {self.name} (\n    {columns_sql}\n);"] + [
            f"CREATE INDEX IF NOT EXISTS {self.name}_by_{index_cols[0]} ON {self.name} ({', '.join(index_cols)});"
            for index_cols in self.indexes
        ]


_UTC_NOW_SQL = "(now() AT TIME ZONE 'UTC')"

ALERT_TABLE_DEFINITION = TableDefinition(
    "fraud_alerts",
    ALERT_COLUMN_TYPES,
    defaults={"detected_at": _UTC_NOW_SQL},
    filled_in="details jsonb",
    indexes=[["detected_at"], ["account_orig"], ["rule_triggered"]],
)
METRIC_TABLE_DEFINITION = TableDefinition(
    "txn_metrics",
    METRIC_COLUMN_TYPES,
    defaults={"fraud_count": "0"},
    filled_in=f"created_at timestamp NOT NULL DEFAULT {_UTC_NOW_SQL}",
    indexes=[["window_start", "window_end"]],
)


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table. ``options``, including credentials, go to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    layout: TableDefinition
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection_options(self) -> dict[str, str]:
        default_options = {
            "preferTimestampNTZ": "true",
            "numPartitions": "16",
            "batchsize": "10000",
        }
        return {
            "url": self.url,
            "dbtable": self.layout.name,
            **default_options,
            **self.options,
        }

    def scan(self, **options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.connection_options() | options)
            .load()
        )

    def read(self) -> DataFrame:
        """Read all rows up to the current maximum ID, partitioned by ID range."""
        bounds_query = f"(SELECT min(id) AS low, max(id) AS high FROM {self.layout.name}) AS bounds"
        min_id, max_id = (
            bound or 0 for bound in self.scan(dbtable=bounds_query).first()
        )
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": str(min_id),
            "upperBound": str(max_id),
        }
        return self.scan(**partition_options, fetchsize="10000").filter(
            col("id") <= max_id
        )

    def insert(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self.connection_options()).mode(
            "append"
        ).save()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Insert the rows idempotently, skipping any already written by an interrupted attempt."""
        time_col = col(self.layout.time_column)
        min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
        if min_time is None:
            return
        in_range = time_col.between(time_literal(min_time), time_literal(max_time))
        existing_df = self.scan().filter(in_range).select(df.columns)
        if existing_df.isEmpty():
            self.insert(df)
            return
        # Materialize the missing rows first, since inserting modifies the table they are compared to.
        with temporary_folder(self.spark, "missing") as staging_dir:
            df.exceptAll(existing_df).write.mode("append").parquet(staging_dir)
            self.insert(self.spark.read.schema(df.schema).parquet(staging_dir))
