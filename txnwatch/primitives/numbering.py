"""Sequential row numbering across a whole table, without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from txnwatch.storage import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_sequential_ids(
    df: DataFrame, output_col: str, start_id: int = 1
) -> tuple[DataFrame, int]:
    """Number rows from ``start_id`` in partition order; return the result and the row count.

    ``df`` is read twice and must be cached or checkpointed so that both reads see the same
    partitions. Only one count per partition is collected to the driver.
    """
    partition_counts = dict(df.groupBy(spark_partition_id()).count().collect())
    ordered_counts = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    offsets_sql = ",".join(
        f"{offset}L" for offset in accumulate(ordered_counts, initial=start_id)
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    row_id = get(expr(f"array({offsets_sql})"), spark_partition_id()) + position
    return df.withColumn(output_col, row_id), sum(partition_counts.values())


def add_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Number rows from 1 in the given sort order; return the result and the row count."""
    return add_sequential_ids(checkpoint(df.orderBy(*order_by)), output_col)
