"""Event archive, clustered by account and sorted by event time for replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, xxhash64

from txnwatch.primitives.scans import Ordered, total
from txnwatch.storage import write_atomically

DEFAULT_BUCKETS = 16


def _account_bucket(account: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(account), lit(num_buckets)).cast("int")


def archive_by_account(
    events: DataFrame, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write events with their ``account_position``, partitioned by ``bucket``; return the archive.

    Each file holds a contiguous range of rows sorted by bucket, sender, time and id. A hot account
    therefore spans several files in its bucket, in file name order.
    """
    keys = ["bucket", "name_orig"]
    sort_order = [asc_nulls_last("event_time"), "transaction_id"]
    archive = (
        Ordered.by(
            events.withColumn("bucket", _account_bucket(col("name_orig"), num_buckets)),
            keys,
            sort_order,
        )
        .running(inclusive=True, account_position=total(lit(1)))
        .rows.sortWithinPartitions(*keys, "account_position")
    )
    write_atomically(
        events.sparkSession, path, archive.write.partitionBy("bucket").parquet
    )
    return events.sparkSession.read.schema(archive.schema).parquet(path)


def read_account(
    spark: SparkSession,
    path: str,
    account: str | None,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return one account's events in order, scanning only its bucket partition."""
    account_id = lit(account).cast("string")
    predicate = (col("bucket") == _account_bucket(account_id, num_buckets)) & col(
        "name_orig"
    ).eqNullSafe(account_id)
    return spark.read.parquet(path).filter(predicate).orderBy("account_position")
