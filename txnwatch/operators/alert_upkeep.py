"""Reconciliation and deduplication for the alert table and the alert topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from txnwatch.schemas import ALERT_COLUMNS, DETECTED_ALERT_COLUMNS


def filter_detected_since(alerts: DataFrame, start: Column) -> DataFrame:
    """Return alerts detected at or after ``start``, pruning earlier day partitions if present."""
    if "detected_day" in alerts.columns:
        alerts = alerts.filter(col("detected_day") >= start.cast("date"))
    return alerts.filter(col("detected_at") >= start)


def _min_detected_at(alerts: DataFrame) -> Column:
    return alerts.agg(F.min("detected_at")).scalar()


def _count_alerts_by_sink(
    table_alerts: DataFrame, topic_alerts: DataFrame
) -> DataFrame:
    """Count each distinct alert in both sinks, starting from the topic's earliest alert.

    Aggregating the union avoids an outer join and combines duplicates before the shuffle.
    """

    def tag_sink(alerts: DataFrame, in_table: bool) -> DataFrame:
        return alerts.select(*DETECTED_ALERT_COLUMNS, lit(in_table).alias("in_table"))

    return (
        tag_sink(
            filter_detected_since(table_alerts, _min_detected_at(topic_alerts)), True
        )
        .unionByName(tag_sink(topic_alerts, False))
        .groupBy(*DETECTED_ALERT_COLUMNS)
        .agg(
            count_if("in_table").alias("table_count"),
            count_if(~col("in_table")).alias("topic_count"),
        )
    )


def find_missing_alerts(table_alerts: DataFrame, topic_alerts: DataFrame) -> DataFrame:
    """Return the distinct alerts that are in the topic but missing from the table."""
    missing = _count_alerts_by_sink(table_alerts, topic_alerts).filter(
        col("table_count") == 0
    )
    return missing.select(*DETECTED_ALERT_COLUMNS)


def reconcile_alerts(table_alerts: DataFrame, topic_alerts: DataFrame) -> DataFrame:
    """Return alerts whose counts differ between the two sinks, within the period both cover."""
    table_end = table_alerts.agg(F.max("detected_at")).scalar()
    table_count = col("table_count")
    topic_count = col("topic_count")
    mismatch_type = (
        when(table_count == 0, "missing_in_table")
        .when(topic_count == 0, "missing_in_topic")
        .otherwise("count_differs")
    )
    return (
        _count_alerts_by_sink(
            table_alerts, topic_alerts.filter(col("detected_at") <= table_end)
        )
        .filter(table_count != topic_count)
        .withColumn("finding", mismatch_type)
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts on ``ALERT_COLUMNS``, keeping the earliest detection.

    ``copies`` is the number of rows merged and ``last_detected_at`` their latest detection time.
    """
    return (
        alerts.groupBy(*ALERT_COLUMNS)
        .agg(
            F.min(struct("detected_at", "id", "details")).alias("first"),
            count("*").alias("copies"),
            F.max("detected_at").alias("last_detected_at"),
        )
        .select(
            "first.id",
            *ALERT_COLUMNS,
            "first.detected_at",
            "first.details",
            "copies",
            "last_detected_at",
        )
    )
