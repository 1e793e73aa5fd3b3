"""Batch plans for fraud detection, per-minute metrics and alert lineage."""

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs import alerts as alert_jobs
from txnwatch.jobs.ledger import process_history
from txnwatch.operators import behaviour, metrics, rules, tracing
from txnwatch.operators.messages import decode_alerts
from txnwatch.plans.common import LOAD_ID, create_outputs
from txnwatch.schemas import ALERT_COLUMNS
from txnwatch.sources.tables import EVENTS, LEDGER_LINES
from txnwatch.storage import create_unique_directory


def high_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual transfers and cash-outs above 200,000."""
    return rules.high_amount_alerts(EVENTS.read(spark, data_dir))


def rapid_fire_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders with more than three transactions in a one-minute sliding window."""
    return rules.detect_rapid_fire_alerts(EVENTS.read(spark, data_dir))


def drain_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders whose outflow exceeds 80% of their balance in a ten-minute sliding window."""
    return rules.drain_account_alerts(EVENTS.read(spark, data_dir))


def type_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers whose receiver cashes out at least 90% of the amount within five minutes."""
    return rules.detect_type_pattern_alerts(EVENTS.read(spark, data_dir))


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of all four rules in a common schema."""
    return rules.all_alerts(EVENTS.read(spark, data_dir))


def split_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect senders whose outflows of at most 200,000 each total over 200,000 in ten minutes."""
    return rules.detect_window_alerts(
        EVENTS.read(spark, data_dir), rules.build_split_amount_rule()
    )


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, amounts and labelled fraud counts by minute and type."""
    return metrics.compute_minute_metrics(EVENTS.read(spark, data_dir))


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every alert as a JSON message and read the topic back."""
    outputs = create_outputs(spark)
    alert_jobs.publish_alerts(EVENTS.read(spark, data_dir), outputs, LOAD_ID)
    return decode_alerts(outputs.alert_topic.read()).select(*ALERT_COLUMNS, "payload")


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger through ingest, detection, storage and dashboard, then summarize by rule."""
    output_dir = create_unique_directory(spark, "history")
    return process_history(spark, LEDGER_LINES.path(data_dir), output_dir, LOAD_ID)


def stable_alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct alert an id that is stable across reruns and backfills."""
    return tracing.build_alert_ids(EVENTS.read(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping rapid-fire or drain alerts into episodes that count each amount once."""
    return tracing.build_alert_episodes(EVENTS.read(spark, data_dir))


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction that contributes to an alert, since alerts reference only one."""
    return tracing.find_flagged_transactions(EVENTS.read(spark, data_dir))


def trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its sender's trailing one-minute and ten-minute activity."""
    return behaviour.compute_trailing_velocity(
        EVENTS.read(spark, data_dir)
    ).withColumnsRenamed(
        {
            "recent_count": "count_60s",
            "recent_outflow": "outflow_10m",
            "recent_max_balance": "max_balance_10m",
        }
    )


def immediate_cash_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose receiver's next transaction is a cash-out within five minutes."""
    return behaviour.find_immediate_cash_outs(EVENTS.read(spark, data_dir))
