"""A stage that sorts a stream by event time and re-emits it in bounded micro-batches.

A stateful query that processed a whole backlog as one micro-batch would hold all of it in state
and not checkpoint until the end. Splitting the backlog in arrival order would make out-of-order
rows late. Once sorted, it can be split anywhere: state scales with the micro-batch size and no
row falls behind the watermark.
"""

import json
import re
import time
from contextlib import nullcontext, suppress
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, some, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from txnwatch import storage
from txnwatch.config import DEFAULT_DELAY_SECONDS
from txnwatch.functions.times import SECOND_MS, to_millis
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.versions import VersionStore
from txnwatch.sources.tables import stream_parquet
from txnwatch.streaming.runtime import Run, for_each_batch
from txnwatch.streaming.screening import WatermarkBounds, WindowPrefilter
from txnwatch.streaming.spread import SALTING_PLAN_TYPE, HotAccountTracker, StripeCounts

_MIN_TIMESTAMP_MS = -(1 << 62)


@dataclass(frozen=True)
class Slicing:
    """Size limits for output micro-batches and files. Defaults target under a minute per batch."""

    bytes_per_core: int = 4 << 20
    rows_per_file: int = 100_000


@dataclass(frozen=True)
class EventTimeSorter:
    """Sorts all pending ``rows`` as one input batch and writes files for ``stream`` to read.

    A row that is ``delay_seconds`` or more behind an earlier input batch may belong to closed
    windows. It is still emitted, and is also copied to ``late_events`` to show which days need a
    backfill.

    ``hot_accounts`` adds the ``spread`` column (the salting plan) that the pair rule needs.
    ``screen`` adds columns listing each row's windows that need state. ``looks_at`` keeps only
    matching rows, plus each input batch's latest events, which advance the watermark.
    """

    rows: DataFrame
    folder: str
    late_events: Quarantine
    slicing: Slicing = Slicing()
    hot_accounts: HotAccountTracker | None = None
    delay_seconds: int = DEFAULT_DELAY_SECONDS
    screen: WindowPrefilter | None = None
    looks_at: Column | None = None

    def start(self, run: Run) -> StreamingQuery:
        version_store = VersionStore(self.rows.sparkSession, self.folder)

        def publish_sorted_batch(batch_df: DataFrame, load_id: str) -> None:
            prior_folders = version_store.folders(before=load_id)
            version_store.publish(
                partial(self._sort, batch_df, load_id, prior_folders), load_id
            )

        return for_each_batch(self.rows, publish_sorted_batch, run)

    def stream(self) -> DataFrame:
        spark = self.rows.sparkSession
        window_fields = self.screen.fields if self.screen else []
        schema = StructType(
            [
                *self.rows.schema,
                StructField("spread", SALTING_PLAN_TYPE),
                *window_fields,
            ]
        )
        folder = storage.make_directory(spark, self.folder)
        return stream_parquet(spark, folder, schema, self.slicing.bytes_per_core)

    def _sort(
        self, batch_df: DataFrame, load_id: str, prior_folders: list[str], folder: str
    ) -> None:
        spark = batch_df.sparkSession
        event_ms = to_millis("event_time")
        prior_max_ms = (
            json.loads(storage.read_text(spark, f"{prior_folders[-1]}/_latest"))
            if prior_folders
            else None
        )
        is_late = event_ms + self.delay_seconds * SECOND_MS <= lit(prior_max_ms)
        stats, salt_counts = self._size_up(
            batch_df,
            greatest(F.max(event_ms), lit(prior_max_ms)).alias("latest_ms"),
            F.max(
                when(self.screen.is_event, event_ms) if self.screen else event_ms
            ).alias("event_ms"),
            some(is_late).alias("any_late"),
        )
        latest_ms = stats["latest_ms"]
        batch_max_ms = stats["event_ms"]
        if stats["any_late"]:
            self.late_events.add(batch_df.filter(is_late), load_id)
        if self.looks_at is not None:
            batch_df = batch_df.filter(self.looks_at | (event_ms == lit(batch_max_ms)))

        # The hash avoids skew by letting rows with the same timestamp span several partitions.
        sort_keys = ["event_time", xxhash64(*batch_df.columns)]
        if self.hot_accounts and latest_ms is not None:
            batch_df = self.hot_accounts.mark(batch_df, latest_ms, load_id, salt_counts)
        bounds = self._edges(prior_folders, prior_max_ms, batch_max_ms)
        with (
            self.screen.marked(batch_df, bounds)
            if self.screen
            else nullcontext(batch_df)
        ) as output_df:
            writer = output_df.orderBy(sort_keys).write
            writer.option("maxRecordsPerFile", self.slicing.rows_per_file).parquet(
                folder
            )
        storage.write_text(spark, f"{folder}/_latest", json.dumps(latest_ms))
        storage.write_text(spark, f"{folder}/_closed", json.dumps(bounds.closed_ms))
        _set_sequential_mtimes(spark, folder)

    def _size_up(
        self, batch_df: DataFrame, *aggregates: Column
    ) -> tuple[dict, StripeCounts]:
        """Compute an input batch's aggregates and hot-account salt counts in a single pass."""
        observed_stats, salt_counts = {}, {}
        if self.hot_accounts:
            observation = Observation()
            salt_counts = self.hot_accounts.count_stripes(
                batch_df.observe(observation, *aggregates)
            )
            # With no accounts to count, Spark prunes the empty stage and reports no observed metrics.
            with suppress(Py4JJavaError):
                observed_stats = observation.get
        return observed_stats or batch_df.agg(*aggregates).first().asDict(), salt_counts

    def _edges(
        self,
        prior_folders: list[str],
        prior_max_ms: int | None,
        batch_max_ms: int | None,
    ) -> WatermarkBounds:
        """Return the watermark bounds of an input batch whose latest event is at ``batch_max_ms``."""
        spark = self.rows.sparkSession
        prior_watermark_ms = _MIN_TIMESTAMP_MS
        if prior_folders and storage.exists(
            spark, watermark_path := f"{prior_folders[-1]}/_closed"
        ):
            prior_watermark_ms = json.loads(storage.read_text(spark, watermark_path))
        watermark_ms = prior_watermark_ms
        if batch_max_ms is not None:
            watermark_ms = max(
                watermark_ms, batch_max_ms - self.delay_seconds * SECOND_MS
            )
        return WatermarkBounds(
            _MIN_TIMESTAMP_MS if prior_max_ms is None else prior_max_ms,
            prior_watermark_ms,
            watermark_ms,
        )


def _set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set the sorted files' mtimes 1 ms apart, because the file source reads the oldest first."""

    def parse_part_numbers(filename: str) -> list[int]:
        return [
            int(digits)
            for digits in re.match(r"part-(\d+)-.*[-.]c(\d+)\.", filename).groups()
        ]

    now_ms = time.time_ns() // 10**6
    for index, filename in enumerate(
        sorted(storage.list_directory(spark, folder), key=parse_part_numbers)
    ):
        storage.set_modification_time(spark, f"{folder}/{filename}", now_ms + index)
