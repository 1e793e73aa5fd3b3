"""The dashboard and other reports on stored alerts and metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs.dashboard import Dashboard
from txnwatch.operators import metrics, reports
from txnwatch.sources.tables import ALERT_HISTORY, EVENTS
from txnwatch.storage import create_unique_directory


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the headline metrics."""
    dashboard = Dashboard(spark, create_unique_directory(spark, "dashboard"))
    dashboard.refresh(ALERT_HISTORY.read(spark, data_dir))
    return dashboard.panel("headline")


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard panel of alert counts per rule."""
    return reports.alerts_by_rule(ALERT_HISTORY.read(spark, data_dir))


def avg_risk_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard panel of average risk score, severity and rank per rule."""
    return reports.avg_risk_by_rule(ALERT_HISTORY.read(spark, data_dir))


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard panel of alert counts per detection minute and rule."""
    return reports.alerts_over_time(ALERT_HISTORY.read(spark, data_dir))


def top_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard panel of the top 20 senders by alert count."""
    return reports.top_flagged_accounts(ALERT_HISTORY.read(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard panel of the 50 most recently detected alerts."""
    return reports.recent_alerts(ALERT_HISTORY.read(spark, data_dir))


def dashboard_last_day(
    spark: SparkSession, data_dir: str, end: datetime | None = None
) -> DataFrame:
    """Summarize the last 24 hours per rule, with the previous 24 hours' alert count."""
    return reports.summarize_recent_rules(ALERT_HISTORY.read(spark, data_dir), end)


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-detection latency per day and rule."""
    return reports.compute_detection_latency(ALERT_HISTORY.read(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's alerts into cases using a ten-minute inactivity gap."""
    return reports.sessionize_alerts(ALERT_HISTORY.read(spark, data_dir))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute metrics to hourly, daily and grand totals, with the fraud rate."""
    return metrics.roll_up_metrics(
        metrics.compute_minute_metrics(EVENTS.read(spark, data_dir))
    )


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute with the preceding hour to show spikes in volume and fraud."""
    return metrics.compute_minute_trend(EVENTS.read(spark, data_dir))
