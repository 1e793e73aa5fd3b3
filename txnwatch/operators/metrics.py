"""Transaction count, amount and labelled fraud metrics per minute and type, and views derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from txnwatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    explode_time_buckets,
    floor_to_interval,
    from_millis,
    to_millis,
    truncate_time,
    utc_now,
)
from txnwatch.operators.transactions import is_fraud

METRIC_KEY = ("window_start", "txn_type")


def metric_aggregates() -> list[Column]:
    """Return the aggregate expressions for a metric row."""
    return [
        count("*").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("is_fraud").alias("fraud_count"),
    ]


def to_metric_rows(minute_aggregates: DataFrame, start_ms: Column) -> DataFrame:
    return minute_aggregates.select(
        from_millis(start_ms).alias("window_start"),
        from_millis(start_ms + MINUTE_MS).alias("window_end"),
        "txn_type",
        "txn_count",
        "total_amount",
        "fraud_count",
    )


def _aggregate_by_minute_and_type(events: DataFrame, *aggregates: Column) -> DataFrame:
    minute = floor_to_interval(to_millis("event_time"), MINUTE_MS).alias("minute_ms")
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(minute, "txn_type")
        .agg(*aggregates)
    )


def compute_minute_metrics(events: DataFrame) -> DataFrame:
    """Compute the transaction count, total amount and sum of fraud labels per minute and type."""
    return to_metric_rows(
        _aggregate_by_minute_and_type(events, *metric_aggregates()), col("minute_ms")
    )


def period_columns() -> list[Column]:
    """Return the ``grain`` and ``period_start`` columns for a roll-up over ``day`` and ``hour``."""
    hour, day = col("hour"), col("day")
    grain = (
        when(hour.isNotNull(), "hour").when(day.isNotNull(), "day").otherwise("total")
    )
    return [grain.alias("grain"), coalesce(hour, day).alias("period_start")]


def roll_up_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up minute metrics to hourly, daily and grand totals, per type and across all types."""
    period_sets = [["day", "hour"], ["day"], []]
    sum_columns = ["txn_count", "total_amount", "fraud_count"]
    return (
        metrics.withColumn("hour", truncate_time("window_start", HOUR_MS))
        .withColumn("day", truncate_time("window_start", DAY_MS))
        .groupingSets(
            period_sets + [[*p, "txn_type"] for p in period_sets],
            "day",
            "hour",
            "txn_type",
        )
        .agg(
            (grouping("txn_type") == 1).alias("all_types"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(*period_columns(), "all_types", "txn_type", *sum_columns)
        .withColumn("fraud_rate", try_divide("fraud_count", "txn_count"))
    )


def compute_minute_trend(events: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Compare each minute's transaction and fraud counts per type with the preceding lookback window.

    ``volume_ratio`` is 1 when a minute's count equals the per-minute average over that window.
    """
    lookback_ms = lookback_minutes * MINUTE_MS
    minute_counts = _aggregate_by_minute_and_type(
        events, count("*").alias("txn_count"), count_if(is_fraud()).alias("fraud_count")
    )
    # Process each day independently by replicating the preceding lookback minutes into its partition.
    bucketed = minute_counts.withColumn(
        "day", explode_time_buckets("minute_ms", col("minute_ms") + lookback_ms, DAY_MS)
    )
    lookback_window = (
        Window.partitionBy("txn_type", "day")
        .orderBy("minute_ms")
        .rangeBetween(-lookback_ms, -1)
    )
    volume_ratio = try_divide(col("txn_count") * lookback_minutes, "prior_count")
    return (
        bucketed.withColumn(
            "prior_count", coalesce(F.sum("txn_count").over(lookback_window), lit(0))
        )
        .withColumn(
            "prior_frauds", coalesce(F.sum("fraud_count").over(lookback_window), lit(0))
        )
        .filter(col("minute_ms") >= col("day"))
        .select(
            from_millis("minute_ms").alias("window_start"),
            "txn_type",
            "txn_count",
            "fraud_count",
            "prior_count",
            "prior_frauds",
        )
        .withColumn("volume_ratio", volume_ratio)
    )


def get_latest_metrics(stored: DataFrame) -> DataFrame:
    """Return the latest row for each minute and type, with the number of versions in ``writes``.

    The latest row is chosen by ``created_at``, with ties broken by the largest id.
    """
    value_columns = [
        name for name in stored.columns if name not in (*METRIC_KEY, "created_at", "id")
    ]
    latest = F.max(struct("created_at", "id", *value_columns))
    return (
        stored.groupBy(*METRIC_KEY)
        .agg(latest.alias("row"), count("*").alias("writes"))
        .select(*METRIC_KEY, "row.*", "writes")
    )


def merge_with_stored_metrics(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the latest stored values for the same minute and type to the batch's metric rows.

    Null sums are treated as 0. ``created_at`` is never earlier than that of the superseded row.
    """
    latest_stored = get_latest_metrics(stored).select(
        *METRIC_KEY, struct("*").alias("old")
    )

    def add_stored_value(name: str, dtype: str) -> Column:
        batch_value = coalesce(name, lit(0)).try_cast(dtype)
        return (batch_value + coalesce(f"old.{name}", lit(0))).alias(name)

    return batch.join(latest_stored, list(METRIC_KEY), "left").select(
        "window_start",
        coalesce("old.window_end", "window_end").alias("window_end"),
        "txn_type",
        add_stored_value("txn_count", "long"),
        add_stored_value("total_amount", "decimal(37,2)"),
        add_stored_value("fraud_count", "long"),
        greatest(utc_now(), "old.created_at").alias("created_at"),
    )
