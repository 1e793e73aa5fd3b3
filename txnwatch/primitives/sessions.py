"""Sessionization: merge each key's overlapping time spans into sessions of any length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from txnwatch.functions.times import floor_to_interval

_SPANS_PER_BLOCK = 64


def _merge_overlapping(
    spans: DataFrame, keys: Sequence[str], aggs: dict[str, Callable]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    max_prior_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        coalesce(col("start_ms") >= max_prior_end, lit(True)), col("start_ms")
    )
    session_start = F.max("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("_opens", new_session_start)
        .withColumn("start_ms", session_start)
        .groupBy(*keys, "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            *(agg_func(name).alias(name) for name, agg_func in aggs.items()),
        )
    )


def merge_spans(
    spans: DataFrame,
    /,
    keys: Sequence[str],
    longest_ms: int,
    **aggs: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's spans ``[start_ms, end_ms)`` that overlap, directly or transitively.

    Spans that are only adjacent are not merged. No input span may be longer than ``longest_ms``.
    ``aggs`` maps column names to their aggregate functions, such as ``F.sum`` or ``F.max``.

    The first pass merges spans within time blocks. Only partial sessions near a block boundary can
    continue in another block, so the second pass merges just those few per block across the key.
    """
    block_ms = longest_ms * _SPANS_PER_BLOCK
    block, start = col("_block"), col("start_ms")
    partial_df = _merge_overlapping(
        spans.withColumn("_block", floor_to_interval(start, block_ms)),
        [*keys, "_block"],
        aggs,
    )
    is_interior = (start >= block + longest_ms) & (col("end_ms") <= block + block_ms)
    tagged_df = partial_df.withColumn("_alone", when(is_interior, start))
    return _merge_overlapping(tagged_df, [*keys, "_alone"], aggs).drop("_alone")
