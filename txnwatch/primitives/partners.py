"""Aggregates over the matches of an interval join, without materializing the pairs.

A hot account has a quadratic number of pairs, but they can be counted in ``O(n log n)``. The rows
of a tile are numbered in time order and recursively bisected. Each pair is separated by exactly
one bisection, where its time condition holds by construction. That leaves only the amount
comparison, which a running sum over the amounts in descending order evaluates for all rows at
once. Every window spec refines the tile's partitioning, so a single shuffle is enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    explode,
    getbit,
    lag,
    length,
    lit,
    sequence,
    when,
)

from txnwatch.functions.columns import record
from txnwatch.primitives.interval_join import TILE_KEY, JoinSide, assign_tiles

# Tiles are sorted rather than expanded into pairs, so they can be much larger than in a join.
ROWS_PER_STRIPE = 100_000

# A left row is ordered by its own timestamp in its own cell (_OPENS), and by the end of its
# interval in the next cell (_CLOSES). Right rows are _ANSWERS.
_OPENS, _ANSWERS, _CLOSES = 0, 1, 2


def _prune_unmatchable_rows(tiles_df: DataFrame) -> DataFrame:
    """Drop rows whose ``bar`` rules out any match in their tile (most rows of a typical account)."""
    is_left = col("asks")
    bar = col("bar")
    tile_window = Window.partitionBy(*TILE_KEY)
    max_right_bar = F.max(when(~is_left, bar)).over(tile_window)
    min_left_bar = F.min(when(is_left, bar)).over(tile_window)
    can_match = when(is_left, bar <= max_right_bar).otherwise(bar >= min_left_bar)
    return tiles_df.withColumn("_has_a_chance", can_match).filter("_has_a_chance")


def _add_time_positions(tiles_df: DataFrame, within_ms: Column | int) -> DataFrame:
    """Add each row's event type (``_kind``) and position in its tile's time order (``_place``).

    Consecutive rows of the same type cannot match, so they share a position and are never split.
    """
    ms, kind = col("ms"), col("_kind")
    kind_expr = (
        when(~col("asks"), _ANSWERS).when(ms >= col("_cell"), _OPENS).otherwise(_CLOSES)
    )
    time_window = Window.partitionBy(*TILE_KEY).orderBy("_moment", kind)
    return (
        tiles_df.withColumn("_kind", kind_expr)
        .withColumn("_moment", when(kind == _CLOSES, ms + within_ms).otherwise(ms))
        .withColumn("_turns", kind != lag(kind).over(time_window))
        .withColumn("_place", count_if("_turns").over(time_window))
    )


def _assign_bisection_groups(positioned_df: DataFrame) -> DataFrame:
    """Replicate rows into groups (``_group``) where every left-right pair meets the time condition.

    Bisecting a range yields two groups: left rows that open in the first half with right rows in
    the second, and right rows in the first half with left rows that close in the second.
    """
    position, level = col("_place"), col("_level")
    in_second_half = getbit(position, level - 1) == 1
    group_key = record(
        level=level,
        part=call_function("shiftright", position, level),
        asks_first=in_second_half != col("asks"),
    )
    num_levels = length(F.bin(F.max(position).over(Window.partitionBy(*TILE_KEY))))
    return (
        positioned_df.withColumn("_halvings", num_levels)
        .withColumn("_level", explode(sequence(lit(1), "_halvings")))
        .filter(col("_kind") != when(in_second_half, _OPENS).otherwise(_CLOSES))
        .withColumn("_group", group_key)
    )


def aggregate_matches(
    left_df: DataFrame,
    right_df: DataFrame,
    within_ms: Column | int,
    rows_per_stripe: int = ROWS_PER_STRIPE,
) -> DataFrame:
    """Return the rows of each input that have a match in the other, with match aggregates.

    Both inputs must hold distinct rows with at least ``account``, ``ms``, ``bar`` and ``copies``.
    A right row matches a left row if it has the same account, occurs 0 to ``within_ms`` later and
    has an equal or higher ``bar``. In the output, ``partners`` sums the matching rows' ``copies``
    and ``asks`` is true for left rows, which also get their earliest match time as
    ``first_answer_ms``.
    """
    sides = (
        JoinSide(df.withColumn("asks", lit(is_left)), "ms")
        for df, is_left in ((left_df, True), (right_df, False))
    )
    left_tiles, right_tiles = assign_tiles(
        *sides, within_ms, rows_per_stripe=rows_per_stripe
    )
    candidates_df = _prune_unmatchable_rows(
        left_tiles.unionByName(right_tiles, allowMissingColumns=True)
    )
    group_cols = dict.fromkeys([*left_df.columns, *right_df.columns, "asks"])

    is_left, copies = col("asks"), col("copies")
    bar_desc_window = Window.partitionBy(*TILE_KEY, "_group").orderBy(
        desc("bar"), is_left
    )
    running_frame = bar_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_frame = bar_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_count, right_count = (
        F.sum(when(side, copies).otherwise(0)) for side in (is_left, ~is_left)
    )
    match_count = when(is_left, right_count.over(running_frame)).otherwise(
        left_count.over(full_frame) - left_count.over(running_frame)
    )
    first_match_ms = when(is_left, F.min(when(~is_left, col("ms"))).over(running_frame))
    return (
        _assign_bisection_groups(_add_time_positions(candidates_df, within_ms))
        .withColumns({"partners": match_count, "first_answer_ms": first_match_ms})
        .filter(col("partners") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("partners").alias("partners"),
            F.min("first_answer_ms").alias("first_answer_ms"),
        )
    )
