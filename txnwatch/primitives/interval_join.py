"""Skew-tolerant interval join of rows to later rows of the same account within a time limit.

Time is bucketed into cells as wide as the limit, so a row is compared only with its own cell and
the next. Skewed cells use a fragment-and-replicate join: each side is salted into stripes, and
each combination of stripes from the two sides forms a tile with its own join key. Every pair of
rows is therefore compared exactly once, and tiles stay small.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from txnwatch.functions.times import explode_time_buckets, floor_to_interval

TILE_KEY = ("account", "_cell", "_earlier", "_later")

ROWS_PER_STRIPE = 2_048
_MAX_STRIPES = 4_096

# Limits the size of the broadcast table of skewed cells. Any cell beyond the limit holds less
# than 1 / _MAX_TILED_CELLS of the rows and is joined without salting.
_MAX_TILED_CELLS = 100_000


class JoinSide(NamedTuple):
    """One join input: a DataFrame with an ``account`` column, and the name of its time column.

    Batch inputs are counted to detect skewed cells. Streams cannot be counted, so they must
    provide ``stripes``, a function that maps a cell's start time to the (earlier, later) stripe
    counts for a row's account.
    """

    rows: DataFrame
    millis: str
    stripes: Callable[[Column], tuple[Column, Column]] | None = None


def _cell_hash() -> Column:
    return xxhash64("account", "_cell").alias("_cell_hash")


def _compute_stripe_counts(
    earlier: DataFrame, later: DataFrame, rows_per_stripe: int
) -> DataFrame:
    """Return the number of stripes each side needs for the most skewed cells."""

    def stripe_count(row_count: Column) -> Column:
        required_stripes = greatest(ceil(row_count / rows_per_stripe), lit(1))
        return least(required_stripes, lit(_MAX_STRIPES)).cast("int")

    combined_df = earlier.select(_cell_hash(), lit(True).alias("early")).unionByName(
        later.select(_cell_hash(), lit(False).alias("early"))
    )
    return (
        combined_df.groupBy("_cell_hash")
        .agg(count_if("early").alias("early"), count_if(~col("early")).alias("late"))
        .filter(greatest("early", "late") > rows_per_stripe)
        .orderBy((col("early") + col("late")).desc(), "_cell_hash")
        .limit(_MAX_TILED_CELLS)
        .select(
            "_cell_hash",
            stripe_count(col("early")).alias("_earlier_stripes"),
            stripe_count(col("late")).alias("_later_stripes"),
        )
    )


def _replicate_to_tiles(
    df: DataFrame, side: JoinSide, salt_col: str, other_salt_col: str
) -> DataFrame:
    # Hashing the partition id spreads duplicate rows across stripes and is stable on task retry.
    row_hash = xxhash64(*side.rows.columns, spark_partition_id())
    stripe_count = col(f"{salt_col}_stripes")
    return df.select(
        *side.rows.columns,
        "_cell",
        when(stripe_count > 1, pmod(row_hash, stripe_count).cast("int"))
        .otherwise(0)
        .alias(salt_col),
        explode(sequence(lit(0), col(f"{other_salt_col}_stripes") - 1)).alias(
            other_salt_col
        ),
    )


def assign_tiles(
    earlier: JoinSide,
    later: JoinSide,
    within_ms: Column | int,
    rows_per_stripe: int = ROWS_PER_STRIPE,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides' rows to every tile (``TILE_KEY``) in which they could match."""
    start = col(earlier.millis)
    cell_width_ms = within_ms + 1
    bucketed_dfs = [
        earlier.rows.withColumn(
            "_cell", explode_time_buckets(start, start + within_ms, cell_width_ms)
        ),
        later.rows.withColumn("_cell", floor_to_interval(later.millis, cell_width_ms)),
    ]
    stripe_columns = ["_earlier_stripes", "_later_stripes"]
    if earlier.stripes is None:
        skewed_cells = broadcast(_compute_stripe_counts(*bucketed_dfs, rows_per_stripe))
        bucketed_dfs = [
            df.select("*", _cell_hash())
            .join(skewed_cells, "_cell_hash", "left")
            .fillna(1, stripe_columns)
            for df in bucketed_dfs
        ]
    else:
        bucketed_dfs = [
            df.withColumns(dict(zip(stripe_columns, side.stripes(col("_cell")))))
            for df, side in zip(bucketed_dfs, (earlier, later))
        ]
    return (
        _replicate_to_tiles(bucketed_dfs[0], earlier, "_earlier", "_later"),
        _replicate_to_tiles(bucketed_dfs[1], later, "_later", "_earlier"),
    )


def interval_join(
    earlier: JoinSide,
    later: JoinSide,
    within_ms: int,
    condition: Column,
    rows_per_stripe: int = ROWS_PER_STRIPE,
) -> DataFrame:
    """Join on ``account`` and ``condition`` where ``later`` follows by 0 to ``within_ms`` ms."""
    earlier_df, later_df = assign_tiles(earlier, later, within_ms, rows_per_stripe)
    start = col(earlier.millis)
    # Wrapped in coalesce below to form one opaque predicate: a streaming join logs a stack trace
    # in every micro-batch for each plain comparison from which it cannot derive a watermark.
    is_match = col(later.millis).between(start, start + within_ms) & condition
    return (
        earlier_df.join(later_df, list(TILE_KEY))
        .filter(coalesce(is_match, lit(False)))
        .drop(*TILE_KEY[1:])
    )
