"""Message topics: Kafka, and a file-backed implementation for running without a broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_entries, pmod, transform, xxhash64
from pyspark.sql.types import MapType, StructField, StructType

from txnwatch.functions.columns import record
from txnwatch.functions.times import from_instant, utc_now
from txnwatch.schemas import MESSAGE_SCHEMA, TEXT
from txnwatch.session import cached
from txnwatch.sinks.tables import AutoIncrementTable
from txnwatch.sources.tables import BYTES_PER_CORE

_HEADERS_TYPE = MapType(TEXT, TEXT)
_MESSAGES_PER_CORE = 250_000


class Topic(Protocol):
    def publish(self, messages: DataFrame, load_id: str) -> int:
        """Publish ``msg_key``, ``payload`` and an optional ``headers`` map; return the count sent.

        Messages with the same key go to the same partition. They are ordered by the optional
        ``position`` column, a zero-based index that is unique within the load.
        """

    def read(self) -> DataFrame:
        """Return the topic's current messages, with the columns of ``schemas.MESSAGE_SCHEMA``."""

    def stream(self) -> DataFrame:
        """Stream existing and future messages in micro-batches of bounded size."""


def _add_null_headers(messages: DataFrame) -> DataFrame:
    if "headers" in messages.columns:
        return messages
    return messages.withColumn("headers", lit(None).cast(_HEADERS_TYPE))


class FolderTopic(AutoIncrementTable):
    """A topic backed by a table. Each load is published exactly once.

    All partitions share one offset sequence, so offsets are not contiguous within a partition,
    and neither a partition nor a hot key has to be processed by a single task.
    """

    serial = "msg_offset"

    def __init__(self, spark: SparkSession, path: str, partitions: int = 1):
        super().__init__(
            spark,
            path,
            StructType([*MESSAGE_SCHEMA, StructField("headers", _HEADERS_TYPE)]),
        )
        self.partitions = partitions

    def publish(self, messages: DataFrame, load_id: str) -> int:
        if "position" not in messages.columns or self.has(load_id):
            return self.append(messages, load_id)
        offset = col("position") + self._first_free_number()
        self._write(self._completed(messages.withColumn(self.serial, offset)), load_id)
        return self.read_load(load_id).count()

    def stream(self, bytes_per_core: int | None = BYTES_PER_CORE) -> DataFrame:
        return super().stream(bytes_per_core)

    def _completed(self, df: DataFrame) -> DataFrame:
        partition = pmod(xxhash64("msg_key"), lit(self.partitions)).cast("int")
        metadata_columns = {"topic_partition": partition, "published_at": utc_now()}
        return _add_null_headers(df).withColumns(metadata_columns)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or ``kafka.linger.ms``.
    Delivery is at-least-once: retrying a failed load can publish duplicate messages.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        defaults = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def sink_options(self) -> dict[str, str]:
        defaults = {
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def read(self) -> DataFrame:
        records = (
            self.spark.read.format("kafka").options(**self.source_options()).load()
        )
        return from_kafka_records(records)

    def stream(self) -> DataFrame:
        max_offsets = _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        options = {"maxOffsetsPerTrigger": str(max_offsets), **self.source_options()}
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, load_id: str) -> int:
        with cached(messages):
            records = to_kafka_records(messages)
            records.write.format("kafka").options(**self.sink_options()).save()
            return messages.count()


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        from_instant("timestamp").alias("published_at"),
        col("key").cast(TEXT).alias("msg_key"),
        col("value").cast(TEXT).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink.

    Kafka only preserves order per producer, so a key's ordered messages are sent from one task.
    """
    if "position" in messages.columns:
        messages = messages.repartition("msg_key").sortWithinPartitions("position")
    headers = transform(
        map_entries("headers"),
        lambda h: record(key=h["key"], value=h["value"].cast("binary")),
    )
    return _add_null_headers(messages).select(
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        headers.alias("headers"),
    )
