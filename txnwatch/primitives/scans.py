"""Skew-resistant cumulative and rolling aggregates that split each key across tasks."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from txnwatch.functions.times import HOUR_MS, explode_time_buckets, floor_to_interval
from txnwatch.storage import checkpoint

_SPANS_PER_BLOCK = 12

# A task buffers its rows in three concurrent sorts per span, using many times their shuffle size
# in memory. Spark only considers shuffle size when it coalesces partitions.
_POINTS_PER_TASK = 200_000


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate whose partial results can be combined pairwise; null for empty input."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> PartialAggregate:
    return PartialAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_aggregate(value: Column | str) -> PartialAggregate:
    return PartialAggregate(value, F.max, greatest)


def _cumulative_frame(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _add_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, PartialAggregate],
    inclusive: bool,
    carry_is_small: bool,
) -> DataFrame:
    """Aggregate within each ``_slice`` of a key, then add the carry-over from its earlier slices.

    The keys are packed into one struct so that the join is null-safe and can reuse the window's
    partitioning.
    """
    keyed_df = sliced_df.withColumn("_key", struct(*keys) if keys else lit(0))
    prior_slices = _cumulative_frame(
        Window.partitionBy("_key").orderBy("_slice"), inclusive=False
    )
    carry_df = (
        keyed_df.groupBy("_key", "_slice")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .select(
            "_key",
            "_slice",
            *(
                agg.aggregate(name).over(prior_slices).alias(f"_{name}")
                for name, agg in aggs.items()
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in aggs])
    )
    slice_frame = _cumulative_frame(
        Window.partitionBy("_key", "_slice").orderBy(*order_by), inclusive
    )
    local_cols = {
        name: agg.aggregate(agg.value).over(slice_frame) for name, agg in aggs.items()
    }
    combined_cols = {
        name: agg.combine(col(f"_{name}"), col(name)) for name, agg in aggs.items()
    }
    return (
        keyed_df.withColumns(local_cols)
        .join(
            broadcast(carry_df) if carry_is_small else carry_df,
            ["_key", "_slice"],
            "left",
        )
        .withColumns(combined_cols)
        .drop("_key", *(f"_{name}" for name in aggs))
    )


def add_cumulative_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    inclusive: bool = False,
    slice_ms: int = HOUR_MS,
    **aggs: PartialAggregate,
) -> DataFrame:
    """Add each aggregate over the key's preceding rows, plus the current row if ``inclusive``.

    ``df`` must have one row per key and millisecond ``ms``, so a slice holds at most ``slice_ms``
    rows regardless of key skew.
    """
    sliced_df = df.withColumn("_slice", floor_to_interval("ms", slice_ms))
    return _add_running_aggregates(
        sliced_df, keys, ["ms"], aggs, inclusive, carry_is_small=False
    ).drop("_slice")


@dataclass(frozen=True)
class Ordered:
    """Rows range-partitioned into equal slices, for running aggregates in any sort order.

    A hot key spans multiple slices. Only the first key of a slice can continue from an earlier
    slice, so there is at most one carry-over row per partition, few enough to broadcast.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Ordered":
        # The source partition ID breaks ties, so even duplicate rows can be split across slices.
        # Each action resamples the range bounds, so checkpoint to keep them stable.
        partitioned_df = checkpoint(
            df.withColumn("_source", spark_partition_id())
            .repartitionByRange(*keys, *order_by, "_source")
            .select(*df.columns, spark_partition_id().alias("_slice"))
        )
        num_slices = max(partitioned_df.rdd.getNumPartitions(), 1)
        return cls(partitioned_df.repartitionById(num_slices, "_slice"), keys, order_by)

    def running(
        self, *, inclusive: bool = False, **aggs: PartialAggregate
    ) -> "Ordered":
        """Add each aggregate over the key's preceding rows, plus the current row if ``inclusive``."""
        aggregated_df = _add_running_aggregates(
            self.sliced, self.keys, self.order, aggs, inclusive, True
        )
        return replace(self, sliced=aggregated_df)

    @property
    def rows(self) -> DataFrame:
        """The rows, with partition ``n`` holding the ``n``-th range of the sort order."""
        return self.sliced.drop("_slice")


def _assign_blocks_with_lookback(
    df: DataFrame, keys: Sequence[str], lookback_ms: int
) -> DataFrame:
    """Assign rows to time blocks (``_block``), each also holding the preceding ``lookback_ms``.

    If the lookback is empty, the block gets a placeholder row with just the key's last earlier
    timestamp instead.
    """
    ms = col("ms")
    block = col("_block")
    block_ms = lookback_ms * _SPANS_PER_BLOCK
    placeholders_df = (
        df.groupBy(*keys, floor_to_interval(ms, block_ms).alias("_block"))
        .agg(F.max(ms).alias("ms"))
        .withColumn("ms", lag(ms).over(Window.partitionBy(*keys).orderBy(block)))
        .filter(ms < block - lookback_ms)
    )
    blocks_df = df.withColumn(
        "_block", explode_time_buckets(ms, ms + lookback_ms, block_ms)
    )
    return blocks_df.unionByName(placeholders_df, allowMissingColumns=True)


def _add_rolling_window(
    blocks_df: DataFrame,
    block_keys: Sequence[str],
    span_ms: int,
    aggs: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Combine each row's prefix aggregate in its cell with the previous cell's in-range suffix."""
    cell_window = Window.partitionBy(*block_keys, "_cell")
    prefix_frame = _cumulative_frame(cell_window.orderBy("ms"))
    suffix_frame = _cumulative_frame(cell_window.orderBy(desc("ms")), inclusive=False)

    def aggregate_over(frame: WindowSpec) -> Column:
        agg_cols = (
            agg.aggregate(agg.value).over(frame).alias(name)
            for name, agg in aggs.items()
        )
        return struct("_cell", *agg_cols)

    def null_unless_previous_cell(struct_col: str) -> Column:
        return when(
            col(f"{struct_col}._cell") == col("_cell") - span_ms, col(struct_col)
        )

    # Use the suffix after the previous cell's last out-of-range row, or the whole cell if none.
    time_window = Window.partitionBy(*block_keys).orderBy("ms")
    suffix = last("_beyond").over(
        time_window.rangeBetween(Window.unboundedPreceding, -span_ms)
    )
    at_cell_end = when(col("_ends_cell"), col("_up_to"))
    full_cell = last(at_cell_end, ignorenulls=True).over(
        _cumulative_frame(time_window, inclusive=False)
    )
    carry = coalesce(
        null_unless_previous_cell("_tail"), null_unless_previous_cell("_whole")
    )

    is_cell_end = count("*").over(suffix_frame) == 0
    prefix = col("_up_to")
    result_cols = (
        agg.combine(carry[name], prefix[name]).alias(name) for name, agg in aggs.items()
    )
    return (
        blocks_df.withColumn("_cell", floor_to_interval("ms", span_ms))
        .withColumns(
            {
                "_beyond": aggregate_over(suffix_frame),
                "_ends_cell": is_cell_end,
                "_up_to": aggregate_over(prefix_frame),
            }
        )
        .withColumns({"_tail": suffix, "_whole": full_cell})
        .select(*blocks_df.columns, *result_cols)
    )


def add_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spans: Sequence[tuple[int, Mapping[str, PartialAggregate]]],
    most_points: int | None = None,
) -> DataFrame:
    """For each ``(span_ms, aggs)``, add the aggregates over ``(ms - span_ms, ms]`` to each row.

    ``df`` must have one row per key and millisecond ``ms``, and is shuffled once. Each row also
    gets its key's previous timestamp as ``previous_ms``, however old. The task count scales with
    the row count, which is computed unless ``most_points`` gives an upper bound.

    A sliding window frame would re-aggregate all of its contents for every row. Instead, time is
    bucketed into cells of length ``span_ms``, so each range is a suffix of one cell plus a prefix
    of the next. Nothing is subtracted, so a very large amount causes no floating-point error once
    it is out of range.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("ms")
    blocks_df = _assign_blocks_with_lookback(
        df, keys, max(span_ms for span_ms, _ in spans)
    )
    num_tasks = math.ceil(
        (df.count() if most_points is None else most_points) / _POINTS_PER_TASK
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = blocks_df.repartition(max(num_tasks, parallelism), *keys, "_block")
    for span_ms, aggs in spans:
        blocks_df = _add_rolling_window(blocks_df, [*keys, "_block"], span_ms, aggs)
    blocks_df = blocks_df.withColumn("previous_ms", lag("ms").over(block_window))
    return blocks_df.filter(col("ms") >= col("_block")).drop("_block")
