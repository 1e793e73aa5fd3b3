"""Many-to-one joins that use salting to spread a skewed key over many tasks.

Salt buckets that are still too large are split further by Spark's adaptive skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_SALT_BUCKETS = 64

# A key with more rows than this is hot. Only the ``_MAX_HOT_KEYS`` most frequent are salted; any
# other key holds less than 1 / ``_MAX_HOT_KEYS`` of the rows and is joined unsalted.
HOT_KEY_ROW_THRESHOLD = 50_000
_MAX_HOT_KEYS = 1_000
_HOT_KEY_SALT_BUCKETS = 1_024


def _lane(by: str) -> Column:
    return pmod(xxhash64(by), lit(_SALT_BUCKETS)).cast("int")


def salt_bitmask(by: str = "transaction_id") -> Column:
    """Aggregate a group's occupied salt buckets into a bitmask column named ``lanes``."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), _lane(by))).alias(
        "lanes"
    )


def join_group_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    by: str = "transaction_id",
) -> DataFrame:
    """Join each row to its group's summary, which must include ``salt_bitmask(by)``.

    Rows are salted by the column ``by``. A summary is replicated only to the salt buckets its group
    occupies, so a hot group is distributed while a single-row group adds no overhead. The join is
    null-safe, matching how ``groupBy`` treats null keys.
    """
    replicated_df = (
        summary_df.withColumn(
            "_lane", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        .filter(getbit("lanes", "_lane") == 1)
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    key_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
    joined_df = rows.join(
        replicated_df, [*key_conditions, _lane(by) == col("_lane")], how
    )
    return joined_df.drop("lanes", "_lane", *(f"_{key}" for key in keys))


def _collect_hot_key_hashes(counts_df: DataFrame, hot_rows: int) -> list[int]:
    top_keys = (
        counts_df.filter(col("count") > hot_rows)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [row["hash"] for row in top_keys]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> list[int]:
    """Return the ``xxhash64`` of the most frequent keys with more than ``hot_rows`` rows."""
    return _collect_hot_key_hashes(
        rows.groupBy(xxhash64(*keys).alias("hash")).count(), hot_rows
    )


class SaltedRows:
    """A DataFrame with its hot keys salted, reusable across joins with other tables."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        by: Column | str,
        hot_keys: list[int] | None = None,
    ):
        hot_keys = find_hot_keys(rows, [key]) if hot_keys is None else hot_keys
        self._lanes = when(
            xxhash64(key).isin(hot_keys), _HOT_KEY_SALT_BUCKETS
        ).otherwise(1)
        self.address = [key, "_lane"]
        self.rows = rows.withColumn(
            "_lane", pmod(xxhash64(by), self._lanes).cast("int")
        )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key, replicating the other table's hot-key rows to every salt bucket."""
        replicated_df = other.withColumn(
            "_lane", explode(sequence(lit(0), self._lanes - 1))
        )
        return self.rows.join(replicated_df, self.address, how).drop("_lane")


def join_key_counts(
    rows: DataFrame,
    counts_df: DataFrame,
    key: str,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join rows to precomputed per-key counts, reusing those counts to identify hot keys.

    Rows are salted by input partition ID so that even exact duplicates are distributed.
    """
    hot_keys = _collect_hot_key_hashes(
        counts_df.withColumn("hash", xxhash64(key)), hot_rows
    )
    return SaltedRows(rows, key, spark_partition_id(), hot_keys).join(counts_df)
