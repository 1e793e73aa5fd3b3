"""Prefilter an input batch's sliding windows to those that need streaming state.

Each event belongs to many windows, and nearly all of them close without an alert. A window that
opens and closes within one input batch receives no rows from other batches. If a rule cannot fire
anywhere in a block of such windows, they need no state. Every other open window receives all of
its rows and is evaluated by the streaming query.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from txnwatch import storage
from txnwatch.functions.times import explode_time_buckets, floor_to_interval, to_millis
from txnwatch.operators.rules import Totals, WindowRule
from txnwatch.schemas import LONG

_WINDOW_LENGTHS_PER_BLOCK = 2


class WatermarkBounds(NamedTuple):
    """The max event time of prior input batches, and the watermark before and after this batch."""

    seen_ms: int
    closed_before_ms: int
    closed_ms: int


def windows_column(rule: WindowRule) -> str:
    """Return the name of the column listing an event's window starts for ``rule``.

    A null value in that column means the event is assigned to all of its windows.
    """
    return f"{rule.name.lower()}_windows"


@dataclass(frozen=True)
class WindowPrefilter:
    """Prefilters the windows of ``rules``. ``is_event`` selects the rows the rules will evaluate."""

    rules: Sequence[WindowRule]
    is_event: Column

    @property
    def fields(self) -> list[StructField]:
        return [
            StructField(windows_column(rule), ArrayType(LONG)) for rule in self.rules
        ]

    @contextmanager
    def marked(self, df: DataFrame, bounds: WatermarkBounds) -> Iterator[DataFrame]:
        """Yield the input batch with ``fields`` added. The result is valid only inside the context."""
        spark = df.sparkSession
        bucket_ms = max(map(_block_ms, self.rules))
        block_dfs = (
            _find_candidate_blocks(df.filter(self.is_event), rule, bucket_ms)
            for rule in self.rules
        )
        block_lists = (
            collect_list(when(col("rule") == rule.name, col("block"))).alias(
                _candidate_column_name(rule)
            )
            for rule in self.rules
        )
        candidates_df = (
            reduce(DataFrame.union, block_dfs)
            .groupBy("_sender", "_cell")
            .agg(*block_lists)
        )
        join_condition = [
            col("name_orig").eqNullSafe(col("_sender")),
            floor_to_interval(to_millis("event_time"), bucket_ms) == col("_cell"),
        ]
        window_cols = (
            _candidate_window_starts(rule, bounds).alias(windows_column(rule))
            for rule in self.rules
        )
        # Materialize the candidates so the join is planned using their actual size.
        with storage.temporary_folder(spark, "cells") as temp_dir:
            candidates_df.write.mode("append").parquet(temp_dir)
            materialized_df = spark.read.schema(candidates_df.schema).parquet(temp_dir)
            yield df.join(materialized_df, join_condition, "left").select(
                *df.columns, *window_cols
            )


def _block_ms(rule: WindowRule) -> int:
    return rule.hop.size_ms * _WINDOW_LENGTHS_PER_BLOCK


def _block_span_ms(rule: WindowRule) -> int:
    """Return the duration from the start of a block's first window to the end of its last."""
    return _block_ms(rule) - rule.hop.slide_ms + rule.hop.size_ms


def _candidate_column_name(rule: WindowRule) -> str:
    return f"_lively_{rule.name}"


def _window_start_bounds(rule: WindowRule) -> tuple[Column, Column]:
    last_start = floor_to_interval(to_millis("event_time"), rule.hop.slide_ms)
    return last_start - (rule.hop.size_ms - rule.hop.slide_ms), last_start


def _find_candidate_blocks(
    events: DataFrame, rule: WindowRule, bucket_ms: int
) -> DataFrame:
    """Return each sender's blocks where the rule could fire, one row per overlapping time bucket."""
    block = col("block")
    event_totals = Totals(lit(1), col("amount"), col("old_balance_orig"))
    return (
        events.filter(rule.looks_at)
        .withColumn(
            "block", explode_time_buckets(*_window_start_bounds(rule), _block_ms(rule))
        )
        .groupBy(col("name_orig").alias("_sender"), block)
        .agg(rule.could_fire(event_totals, None).alias("lively"))
        .filter("lively")
        .select("_sender", block, lit(rule.name).alias("rule"))
        .withColumn(
            "_cell",
            explode_time_buckets(block, block + (_block_span_ms(rule) - 1), bucket_ms),
        )
    )


def _candidate_window_starts(rule: WindowRule, bounds: WatermarkBounds) -> Column:
    """Return the starts of an event's open windows, excluding blocks where the rule cannot fire."""
    candidate_blocks, (first_start, last_start) = col(
        _candidate_column_name(rule)
    ), _window_start_bounds(rule)

    def spans_batches(start: Column) -> Column:
        block = floor_to_interval(start, _block_ms(rule))
        return (block <= bounds.seen_ms) | (
            block + _block_span_ms(rule) > bounds.closed_ms
        )

    def needs_state(start: Column) -> Column:
        # A late event must not reopen a window whose other events were never added to state.
        is_open = start + rule.hop.size_ms > bounds.closed_before_ms
        is_candidate = array_contains(
            candidate_blocks, floor_to_interval(start, _block_ms(rule))
        )
        return is_open & (spans_batches(start) | is_candidate)

    window_starts = F.filter(
        sequence(first_start, last_start, lit(rule.hop.slide_ms)), needs_state
    )
    may_need_state = rule.looks_at & (
        (array_size(candidate_blocks) > 0)
        | spans_batches(first_start)
        | spans_batches(last_start)
    )
    return when(may_need_state, window_starts).otherwise(array())
