"""Replay a stored table as a stream, to run a streaming job over historical data."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from txnwatch import storage
from txnwatch.functions.times import to_millis
from txnwatch.sources.tables import stream_parquet


class Replay:
    """Replays a table's rows, unchanged, to ``stream`` in a fixed number of batches."""

    def __init__(self, rows: DataFrame, batch_index: Column, deliveries: int):
        """Stage the rows by ``batch_index``, which must be in the range ``[0, deliveries)``."""
        self._spark = rows.sparkSession
        self._deliveries = deliveries
        temp_dir = storage.create_temp_directory(self._spark, "replay")
        self._waiting = f"{temp_dir}/waiting"
        self._delivered = storage.make_directory(self._spark, f"{temp_dir}/delivered")
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting
        )
        self.stream = stream_parquet(self._spark, self._delivered, rows.schema)

    @classmethod
    def split(cls, rows: DataFrame, condition: Column) -> "Replay":
        """Create a two-batch replay: the rows matching ``condition``, then the rest."""
        return cls(rows, when(condition, 0).otherwise(1), 2)

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, time_column: str, deliveries: int = 3
    ) -> "Replay":
        """Create a replay of roughly equal-sized batches, ordered by a non-null time column."""
        probabilities = [i / deliveries for i in range(1, deliveries)]
        boundaries = rows.select(to_millis(time_column).alias("ms")).approxQuantile(
            "ms", probabilities, 0.01
        )
        exceeds_flags = (
            (to_millis(time_column) > boundary).cast("int") for boundary in boundaries
        )
        return cls(rows, sum(exceeds_flags, lit(0)), deliveries)

    def __iter__(self) -> Iterator[int]:
        """Release one batch to the stream per iteration and yield its index."""
        for batch_index in range(self._deliveries):
            staged_dir = f"{self._waiting}/delivery={batch_index}"
            if storage.exists(self._spark, staged_dir):
                storage.rename(
                    self._spark, staged_dir, f"{self._delivered}/{batch_index}"
                )
            yield batch_index

    def feed(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run a query to completion after each batch, so that it resumes from its checkpoint."""
        for _ in self:
            start_query(self.stream).awaitTermination()
