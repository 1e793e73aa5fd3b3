"""Helpers that create isolated sinks for plans that write output."""

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators.checked import Checked
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.storage import create_unique_directory

# A plan processes its entire input as a single load.
LOAD_ID = "batch"


def create_outputs(spark: SparkSession) -> Outputs:
    return Outputs.in_folder(spark, create_unique_directory(spark, "outputs"))


def create_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(spark, create_unique_directory(spark, "quarantine"))


def quarantine_rejects(validation_result: Checked) -> DataFrame:
    """Write the rejected rows to a new quarantine and read them back."""
    quarantine = create_quarantine(validation_result.rows.sparkSession)
    quarantine.add(validation_result.rejected, LOAD_ID)
    return quarantine.read(validation_result.rejected.schema).drop("load_id")
