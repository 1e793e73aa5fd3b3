"""Load, validate and repair the stored alerts and metrics, always working on a copy."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from txnwatch.functions.times import time_literal
from txnwatch.jobs import alerts as alert_jobs
from txnwatch.jobs import metrics as metric_jobs
from txnwatch.operators import alert_upkeep, reports, rules
from txnwatch.operators.messages import conform_alert_messages
from txnwatch.plans.common import (
    LOAD_ID,
    create_outputs,
    create_quarantine,
    quarantine_rejects,
)
from txnwatch.schemas import ALERT_COLUMNS, DETECTED_ALERT_COLUMNS
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.tables import AlertTable
from txnwatch.sources.tables import (
    ALERT_HISTORY,
    ALERT_MESSAGES,
    EVENTS,
    METRIC_HISTORY,
)
from txnwatch.storage import create_unique_directory

_HISTORY_LOAD_ID = "history"


def _create_outputs_with_history(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = create_outputs(spark)
    outputs.alert_table.adopt(ALERT_HISTORY.read(spark, data_dir), _HISTORY_LOAD_ID)
    return outputs


def _read_alerts_with_new_flag(outputs: Outputs, columns: tuple[str, ...]) -> DataFrame:
    is_new = (col("load_id") != _HISTORY_LOAD_ID).alias("is_new")
    return outputs.alert_table.read().select("id", *columns, is_new)


def append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the events' alerts to the alert table with new ids and return the table."""
    outputs = _create_outputs_with_history(spark, data_dir)
    alert_jobs.append_alerts(EVENTS.read(spark, data_dir), outputs, LOAD_ID)
    return _read_alerts_with_new_flag(outputs, ALERT_COLUMNS)


def conform_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform alert messages to the alert table schema, quarantining invalid ones."""
    validated = conform_alert_messages(ALERT_MESSAGES.read(spark, data_dir)).stored()
    return create_quarantine(spark).screen(validated, LOAD_ID)


def alert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid alert messages, each with its first validation error."""
    return quarantine_rejects(
        conform_alert_messages(ALERT_MESSAGES.read(spark, data_dir))
    )


def merge_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing alerts from the alert topic into the alert table and return the table."""
    outputs = _create_outputs_with_history(spark, data_dir)
    messages = ALERT_MESSAGES.read(spark, data_dir)
    alert_jobs.merge_alert_topic(messages, outputs.alert_table, outputs.bad_input)
    return _read_alerts_with_new_flag(outputs, DETECTED_ALERT_COLUMNS)


def reconcile_alert_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are missing or duplicated in the alert table or the alert topic."""
    topic_alerts = (
        conform_alert_messages(ALERT_MESSAGES.read(spark, data_dir)).stored().accepted
    )
    return alert_upkeep.reconcile_alerts(
        ALERT_HISTORY.read(spark, data_dir), topic_alerts
    )


def dedupe_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the alert table without duplicates caused by overlapping windows and restarts."""
    path = f"{create_unique_directory(spark, 'cleaned')}/alerts"
    deduplicated = alert_jobs.write_deduplicated_alerts(
        ALERT_HISTORY.read(spark, data_dir), path
    )
    return deduplicated.drop("details")


def alert_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the alerts for fast reads by day, rule and account, and return the manifest."""
    return reports.build_daily_manifest(
        _create_outputs_with_history(spark, data_dir).alert_table.read()
    )


def alert_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 4, 3),
    run_at: datetime = datetime(2026, 4, 5),
) -> DataFrame:
    """Archive expired alerts between loads and return the union of the table and the archive."""
    history = ALERT_HISTORY.read(spark, data_dir)
    table, archive = (
        AlertTable(spark, create_unique_directory(spark, name))
        for name in ("table", "archive")
    )
    before_run = col("detected_at") < time_literal(run_at)
    for part in range(3):
        load_args = (
            history.filter(before_run & (pmod("id", lit(3)) == part)),
            f"part-{part}",
        )
        table.adopt(*load_args)
    alert_jobs.archive_expired_alerts(table, archive, cutoff)
    table.adopt(*load_args).adopt(history.filter(~before_run), "rest")

    def read_with_location(source: AlertTable, location: str) -> DataFrame:
        return source.read().select(
            "id", lit(location).alias("location"), *history.columns[1:]
        )

    return read_with_location(table, "table").union(
        read_with_location(archive, "archive")
    )


def backfill_alert_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 4, 11)
) -> DataFrame:
    """Write the alerts as of the end of ``day``, then backfill that day with late events."""
    events = EVENTS.read(spark, data_dir)
    published_by_day_end = col("published_at") < time_literal(day + timedelta(days=1))
    table = alert_jobs.daily_alert_table(
        spark, create_unique_directory(spark, "daily-alerts")
    )
    table.replace_days(rules.all_alerts(events.filter(published_by_day_end)))
    alert_jobs.backfill_day(events, table, day)
    return table.read()


def merge_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the events and upsert into the minute metrics, adding to existing totals."""
    outputs = create_outputs(spark)
    outputs.metric_table.adopt(METRIC_HISTORY.read(spark, data_dir), _HISTORY_LOAD_ID)
    return metric_jobs.merge_late_metrics(
        EVENTS.read(spark, data_dir), outputs, LOAD_ID
    )
