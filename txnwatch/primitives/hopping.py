"""Sliding windows per sender that shuffle each row about twice instead of once per window.

Rows are first pre-aggregated into panes, one per sender and slide interval, which reduces skew
from hot senders. Panes are then partitioned into short time blocks. Blocks with no candidate
windows are pruned, and the remaining panes are exploded into their windows within each task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from txnwatch.config import Hop
from txnwatch.functions.times import explode_time_buckets, floor_to_interval, to_millis

_WINDOW_LENGTHS_PER_BLOCK = 16


def with_pane(df: DataFrame, hop: Hop) -> DataFrame:
    """Drop rows with a null event time and add ``pane_ms``, the start of the slide interval."""
    timestamped_df = df.filter(col("event_time").isNotNull())
    return timestamped_df.withColumn(
        "pane_ms", floor_to_interval(to_millis("event_time"), hop.slide_ms)
    )


def group_by_pane(df: DataFrame, hop: Hop) -> GroupedData:
    """Group rows by ``name_orig`` and ``pane_ms``."""
    return with_pane(df, hop).groupBy("name_orig", "pane_ms")


def group_by_window(
    panes: DataFrame, hop: Hop, block_filter: Callable[[WindowSpec], Column]
) -> GroupedData:
    """Group panes by ``name_orig`` and the start ``window_ms`` of each window containing them.

    ``block_filter`` receives a window spec over one sender's block of panes. Its predicate must
    be true whenever any window in the block could qualify, since other blocks are pruned.
    """
    block_size_ms = hop.size_ms * _WINDOW_LENGTHS_PER_BLOCK
    pane_start = col("pane_ms")
    block_start = col("_block")
    first_window_start = pane_start - (hop.size_ms - hop.slide_ms)
    windows_in_block = sequence(
        greatest(first_window_start, block_start),
        least(pane_start, block_start + (block_size_ms - hop.slide_ms)),
        lit(hop.slide_ms),
    )
    return (
        panes.withColumn(
            "_block",
            explode_time_buckets(first_window_start, pane_start, block_size_ms),
        )
        .withColumn("_matters", block_filter(Window.partitionBy("name_orig", "_block")))
        .filter("_matters")
        .withColumn("window_ms", explode(windows_in_block))
        .groupBy("name_orig", "_block", "window_ms")
    )
