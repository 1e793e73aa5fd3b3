"""Dashboard panels and operational reports over the stored alert table.

Every stored alert is counted, including repeats from overlapping windows, so totals measure alert
volume rather than money lost. Use ``tracing.build_alert_episodes`` to avoid double counting.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from txnwatch.functions.columns import label_by_range, sum_or_zero
from txnwatch.functions.money import exact_sum, mean_to_tenths
from txnwatch.functions.times import (
    MINUTE_MS,
    explode_time_buckets,
    floor_to_interval,
    from_millis,
    time_literal,
    to_millis,
    truncate_time,
)
from txnwatch.operators.alert_upkeep import filter_detected_since
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.primitives.scans import add_cumulative_aggregates, total
from txnwatch.primitives.sessions import merge_spans
from txnwatch.schemas import DRAIN_ACCOUNT, HIGH_AMOUNT

# Lower bound of each severity level; values below the lowest threshold are green.
ALERT_COUNT_THRESHOLDS = {"yellow": 1_000, "red": 10_000}
RISK_THRESHOLDS = {"orange": 50, "red": 80}

MINUTE_TOTALS_KEY = ("detected_at", "rule_triggered")
TOP_ACCOUNT_COLUMNS = (
    "account_orig",
    "alert_count",
    "total_amount",
    "max_risk",
    "place",
)


def _alert_count() -> Column:
    return count("*").alias("alert_count")


def _detected_day() -> Column:
    return col("detected_at").cast("date").alias("detected_day")


def _top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Only those rows are ranked in one task."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("place", rank)


def aggregate_alerts_by_minute(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alerts by minute and rule. The next four panels also accept this as input."""
    return (
        alerts.withColumn("detected_at", truncate_time("detected_at", MINUTE_MS))
        .groupBy(*MINUTE_TOTALS_KEY)
        .agg(
            _alert_count(),
            *(F.sum(name).alias(name) for name in ("amount", "risk_score")),
        )
    )


def _count_alerts(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts alerts in either raw or pre-aggregated rows."""
    return sum_or_zero(
        "alert_count" if "alert_count" in df.columns else lit(1), condition
    )


def headline(alerts: DataFrame) -> DataFrame:
    """Return the four headline metrics in one row, with the severity of the total alert count."""
    rule = col("rule_triggered")
    return alerts.agg(
        _count_alerts(alerts).alias("total_alerts"),
        label_by_range(_count_alerts(alerts), "green", **ALERT_COUNT_THRESHOLDS).alias(
            "severity"
        ),
        exact_sum("amount").alias("total_amount"),
        _count_alerts(alerts, rule == HIGH_AMOUNT).alias("high_amount_alerts"),
        _count_alerts(alerts, rule == DRAIN_ACCOUNT).alias("drain_account_alerts"),
    )


def alerts_by_rule(alerts: DataFrame) -> DataFrame:
    """Count alerts per rule. Rules without alerts are omitted."""
    return alerts.groupBy("rule_triggered").agg(
        _count_alerts(alerts).alias("alert_count")
    )


def avg_risk_by_rule(alerts: DataFrame) -> DataFrame:
    """Return the mean risk score and severity of each rule, ranked by descending risk."""
    rank_window = Window.orderBy(desc("avg_risk"), "rule_triggered")
    return (
        alerts.groupBy("rule_triggered")
        .agg(mean_to_tenths("risk_score", _count_alerts(alerts)).alias("avg_risk"))
        .withColumn(
            "severity", label_by_range(col("avg_risk"), "green", **RISK_THRESHOLDS)
        )
        .withColumn("place", row_number().over(rank_window))
    )


def alerts_over_time(alerts: DataFrame) -> DataFrame:
    """Count alerts per detection minute and rule, oldest first."""
    minute = truncate_time("detected_at", MINUTE_MS).alias("detected_minute")
    alert_count = _count_alerts(alerts).alias("alert_count")
    return (
        alerts.groupBy(minute, "rule_triggered")
        .agg(alert_count)
        .orderBy("detected_minute")
    )


def get_top_senders(account_totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``compute_account_totals`` rows by alert count, then ascending account."""
    return _top_k(account_totals, limit, desc("alert_count"), "account_orig")


def top_flagged_accounts(alerts: DataFrame) -> DataFrame:
    """Build the panel of the 20 senders with the most alerts."""
    return get_top_senders(compute_account_totals(alerts)).select(*TOP_ACCOUNT_COLUMNS)


def get_latest_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently detected alerts, breaking ties by descending id."""
    return _top_k(alerts, limit, desc("detected_at"), desc("id"))


def recent_alerts(alerts: DataFrame) -> DataFrame:
    """Build the panel of the 50 most recently detected alerts."""
    return get_latest_alerts(alerts).select(
        "id",
        "place",
        "detected_at",
        "rule_triggered",
        "account_orig",
        "account_dest",
        "txn_type",
        "amount",
        "risk_score",
    )


def _rule_aggregates(condition: Column) -> list[Column]:
    alert_count = count_if(condition)
    return [
        alert_count.alias("alert_count"),
        count_distinct(when(condition, col("account_orig"))).alias("accounts"),
        exact_sum(when(condition, col("amount"))).alias("total_amount"),
        mean_to_tenths(when(condition, col("risk_score")), alert_count).alias(
            "avg_risk"
        ),
    ]


def summarize_rules(alerts: DataFrame) -> DataFrame:
    """Return the alert count, distinct sender count, total amount and mean risk per rule."""
    return alerts.groupBy("rule_triggered").agg(*_rule_aggregates(lit(True)))


def summarize_recent_rules(
    alerts: DataFrame,
    end: datetime | None = None,
    span: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return ``summarize_rules`` metrics for the ``span`` up to ``end``, plus the previous count.

    ``previous_count`` is the alert count of the preceding period of equal length. Periods are
    start-exclusive and end-inclusive. ``end`` defaults to the latest detection time.
    """
    detected_at = col("detected_at")
    duration = lit(span)
    end_time = (
        alerts.agg(F.max(detected_at)).scalar() if end is None else time_literal(end)
    )
    is_current = col("current")
    return (
        filter_detected_since(alerts, end_time - duration * 2)
        .filter((detected_at <= end_time) & (detected_at > end_time - duration * 2))
        .withColumn("current", detected_at > end_time - duration)
        .groupBy("rule_triggered")
        .agg(
            *_rule_aggregates(is_current), count_if(~is_current).alias("previous_count")
        )
    )


def build_daily_manifest(alerts: DataFrame) -> DataFrame:
    """Summarize the alert table by detection day and rule."""
    return alerts.groupBy(_detected_day(), "rule_triggered").agg(
        _alert_count(),
        count_distinct("account_orig").alias("accounts"),
        exact_sum("amount").alias("total_amount"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )


def compute_detection_latency(
    alerts: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of event-to-detection latency per day and rule.

    Spark's exact ``percentile`` holds all of a group's values in one task. To avoid that, this
    counts each distinct latency and derives the percentiles from the cumulative counts.
    """
    group_keys = ["detected_day", "rule_triggered"]
    latency = (to_millis("detected_at") - to_millis("event_time")).alias("ms")
    histogram = alerts.groupBy(_detected_day(), "rule_triggered", latency).count()
    group_stats = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("alert_count"), F.max("ms").alias("max_ms")
    )

    def percentile_agg(percentile: int) -> Column:
        reaches_rank = col("up_to") * 100 >= col("alert_count") * percentile
        return F.min(when(reaches_rank, col("ms"))).alias(f"p{percentile}_ms")

    return (
        add_cumulative_aggregates(
            histogram,
            group_keys,
            inclusive=True,
            slice_ms=MINUTE_MS,
            up_to=total("count"),
        )
        .join(group_stats, group_keys)
        .groupBy(*group_keys, "alert_count")
        .agg(*map(percentile_agg, percentiles), F.max("max_ms").alias("max_ms"))
    )


def sessionize_alerts(
    alerts: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize each sender's alerts into cases, split by inactivity longer than ``gap``.

    Alerts in the same ``gap``-sized time bucket always share a case, so only buckets need sorting.
    """
    gap_ms = gap // timedelta(milliseconds=1)
    bucket_keys = ["account_orig", "slot_ms"]
    # Pre-aggregate per bucket, transaction and rule so that duplicates cannot skew the join below.
    txn_alerts = (
        alerts.withColumn("ms", to_millis("event_time"))
        .withColumn("slot_ms", floor_to_interval("ms", gap_ms))
        .groupBy(*bucket_keys, "transaction_id", "rule_triggered")
        .agg(
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
            _alert_count(),
            F.max("risk_score").alias("max_risk"),
            F.min("detected_at").alias("first_detected_at"),
        )
    )
    buckets = txn_alerts.groupBy(*bucket_keys).agg(
        F.min("first_ms").alias("start_ms"),
        (F.max("last_ms") + gap_ms + 1).alias("end_ms"),
        salt_bitmask(),
    )
    last_ms = col("end_ms") - gap_ms - 1
    bucket_cases = merge_spans(
        buckets, ["account_orig"], 2 * gap_ms, lanes=bit_or
    ).select(
        "account_orig",
        explode_time_buckets("start_ms", last_ms, gap_ms).alias("slot_ms"),
        from_millis("start_ms").alias("case_start"),
        from_millis(last_ms).alias("case_end"),
        "lanes",
    )
    return (
        join_group_summary(txn_alerts, bucket_cases, bucket_keys)
        .groupBy("account_orig", "case_start", "case_end")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            count_distinct("rule_triggered").alias("rule_count"),
            count_distinct("transaction_id").alias("txn_count"),
            F.max("max_risk").alias("max_risk"),
            F.min("first_detected_at").alias("first_detected_at"),
        )
    )


def compute_account_totals(alerts: DataFrame) -> DataFrame:
    """Compute alert totals per sender. Streaming input produces running totals."""
    rule = col("rule_triggered")
    return alerts.groupBy("account_orig").agg(
        _alert_count(),
        count_if(rule == HIGH_AMOUNT).alias("high_amount_alerts"),
        count_if(rule == DRAIN_ACCOUNT).alias("drain_account_alerts"),
        exact_sum("amount").alias("total_amount"),
        F.max("risk_score").alias("max_risk"),
        F.max("detected_at").alias("last_detected_at"),
    )
