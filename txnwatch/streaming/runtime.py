"""Helpers for running streaming queries: triggers, state store settings and multi-sink fan-out."""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnwatch import storage
from txnwatch.session import configured, is_single_machine, run_concurrently

# RocksDB keeps state on executor disks and checkpoints only the changelog, so state can exceed
# memory. Tracking the total row count would cost an extra lookup per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark retains state deltas for 100 micro-batches and shuffle files until garbage
# collection, so both would accumulate over a backlog. Recovery needs only the last micro-batch.
_DISK_DEFAULTS = {
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "4",
    "spark.sql.streaming.stateStore.maintenanceInterval": "15s",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# On a local filesystem the default checkpoint file manager forks shell processes for every file.
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# A query may start before its executors register, and its state partition count is then fixed.
_MIN_CLUSTER_CORES = 8

# Called with a micro-batch and its load ID, which stays the same when the batch is retried.
BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    Without ``every_seconds``, the query processes all available input and stops. Otherwise it
    triggers at that interval until stopped. Progress is checkpointed after every micro-batch.
    """

    checkpoint: str
    every_seconds: float | None = None

    def stage(self, name: str) -> "Run":
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class Stages:
    """A pipeline of chained queries, started in order, each checkpointed under its stage name.

    With an available-now trigger, each query finishes before the next starts. When used as a
    context manager, all queries are stopped on exit.
    """

    def __init__(self, run: Run, **query_factories: Callable[[Run], StreamingQuery]):
        self.queries: dict[str, StreamingQuery] = {}
        try:
            for name, start_query in query_factories.items():
                self.queries[name] = start_query(run.stage(name))
                if run.every_seconds is None:
                    self.queries[name].awaitTermination()
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every stage has processed all currently available input."""
        for query in self.queries.values():
            # The first call can return early if a source poll began before the input arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until any stage terminates, and raise its exception if it failed."""
        while all(query.isActive for query in self.queries.values()):
            time.sleep(1)
        self.stop()
        for query in self.queries.values():
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count: one per core, as micro-batch size also scales with cores.

    State partitions are never coalesced, and every stateful task reports a metric for each
    partition of each state store, so the data sent to the driver per micro-batch grows
    quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return cores
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(cores, _MIN_CLUSTER_CORES), max_partitions)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    if run.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(run.every_seconds * 1000)} milliseconds"
        )
    defaults = _STATE_DEFAULTS | _DISK_DEFAULTS
    if is_single_machine(spark):
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = _LOCAL_FILE_MANAGER
    overrides = {"spark.sql.shuffle.partitions": str(get_state_partition_count(spark))}
    with configured(spark, defaults, overrides):
        return writer.option("checkpointLocation", run.checkpoint).start()


def append_to_files(rows: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append a stream to a Parquet directory using Spark's exactly-once file sink."""
    return _start_query(
        rows.sparkSession, rows.writeStream.format("parquet").option("path", path), run
    )


def parse_batch_id(load_id: str) -> int:
    """Extract the micro-batch ID from a load ID."""
    return int(load_id.rpartition("-")[2])


def for_each_batch(
    rows: DataFrame, write: BatchWriter, run: Run, mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls ``write`` with each micro-batch and its load ID.

    The load ID includes the query ID, which is stored in the checkpoint. A restarted query reuses
    its load IDs, while a new query writing to the same table is never mistaken for a retry.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch_df, f"{query_id}-{batch_id:010d}")

    return _start_query(
        rows.sparkSession,
        rows.writeStream.outputMode(mode).foreachBatch(process_batch),
        run,
    )


def fan_out(
    routes: list[tuple[DataFrame, list[BatchWriter]]],
    run: Run,
    mode: str = "append",
    finish: Callable[[str], object] | None = None,
) -> StreamingQuery:
    """Run several streams as a single query and route each stream's rows to its own writers.

    The streams share one checkpoint and one watermark, and a micro-batch commits only when all
    writers succeed. Each batch is first staged in shared storage, so stateful operators run once
    regardless of the number of writers, even if an executor is lost between writes. Writers are
    skipped when their stream has no rows. ``finish`` is called with the load ID after all writes.
    """
    route_names = [f"route_{index}" for index in range(len(routes))]
    tagged_dfs = (
        df.select(lit(name).alias("route"), struct("*").alias(name))
        for name, (df, _) in zip(route_names, routes)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )

    def write_routes(batch_df: DataFrame, load_id: str) -> None:
        # Use the caller's session because AQE is disabled in a stateful query's own session.
        spark = union_df.sparkSession
        with storage.temporary_folder(spark, "batch") as staging_dir:
            batch_df.write.mode("append").partitionBy("route").parquet(staging_dir)
            write_tasks = []
            for name, (_, writers) in zip(route_names, routes):
                if storage.exists(spark, path := f"{staging_dir}/route={name}"):
                    route_df = spark.read.schema(batch_df.select(name).schema).parquet(
                        path
                    )
                    write_tasks += [
                        partial(writer, route_df.select(f"{name}.*"), load_id)
                        for writer in writers
                    ]
            run_concurrently(spark, write_tasks)
        if finish:
            finish(load_id)

    return for_each_batch(union_df, write_routes, run, mode)
