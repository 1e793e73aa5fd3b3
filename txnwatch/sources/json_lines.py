"""Streaming source for JSON Lines files with one message per line, such as a topic export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnwatch.functions.times import from_instant
from txnwatch.schemas import INT, LONG
from txnwatch.sources.tables import BYTES_PER_CORE, create_file_stream_reader


def stream_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of existing and new files in a directory, using the topic message schema.

    Partition and offset are null. The key is the file path, so rejected lines can be traced.
    """
    lines = create_file_stream_reader(spark, BYTES_PER_CORE).text(folder)
    return lines.select(
        lit(None).cast(INT).alias("topic_partition"),
        lit(None).cast(LONG).alias("msg_offset"),
        from_instant("_metadata.file_modification_time").alias("published_at"),
        col("_metadata.file_path").alias("msg_key"),
        col("value").alias("payload"),
    )
