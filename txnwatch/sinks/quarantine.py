"""Quarantine (dead-letter) storage for rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnwatch.operators.checked import Checked
from txnwatch.sinks.tables import AppendTable


class RejectedRowError(ValueError):
    """Raised when a row is rejected in strict mode."""


class Quarantine:
    """Stores rejected rows with their reason, once per load; in strict mode it raises instead."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = False):
        self.spark = spark
        self.path = path
        self.strict = strict

    def add(self, rejected_df: DataFrame, load_id: str) -> None:
        table = AppendTable(self.spark, self.path, rejected_df.schema)
        if table.has(load_id) or rejected_df.isEmpty():
            return
        if self.strict:
            raise RejectedRowError(f"rejected row: {rejected_df.toJSON().first()}")
        table.append(rejected_df, load_id)

    def screen(self, validation_result: Checked, load_id: str) -> DataFrame:
        """Quarantine the rejected rows and return the accepted ones."""
        self.add(validation_result.rejected, load_id)
        return validation_result.accepted

    def read(self, schema: StructType) -> DataFrame:
        """Read the quarantined rows with the given schema, plus their ``load_id``."""
        return AppendTable(self.spark, self.path, schema).read()
