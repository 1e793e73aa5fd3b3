"""Plans for evaluating and tuning the rules against fraud labels and late or duplicate events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.config import Rules
from txnwatch.operators import backtests, delivery_effects, drift, evaluation
from txnwatch.sources.tables import EVENTS

_PROPOSED_RULES = Rules(
    amount_threshold=300_000, rapid_count_limit=4, cash_out_seconds=900
)


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each rule, all rules combined and the source's fraud flag."""
    return evaluation.compute_precision_recall(EVENTS.read(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by the combination of rules triggered, counting each amount once."""
    return evaluation.compute_rule_overlap(EVENTS.read(spark, data_dir))


def missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled frauds that no rule flagged, with the sender's most recent prior alert."""
    return evaluation.find_missed_fraud(EVENTS.read(spark, data_dir))


def high_amount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the high-amount rule for thresholds from 0 to 1,000,000."""
    return backtests.sweep_high_amount(EVENTS.read(spark, data_dir))


def rapid_fire_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity rule for three window lengths and five count limits."""
    return backtests.sweep_rapid_fire(EVENTS.read(spark, data_dir))


def drain_account_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drain rule for five percentages of both the maximum and the opening balance."""
    return backtests.sweep_drain_account(EVENTS.read(spark, data_dir))


def type_pattern_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the transfer and cash-out rule for three time limits and three amount ratios."""
    return backtests.sweep_type_pattern(EVENTS.read(spark, data_dir))


def tune_amount_threshold(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2026, 4, 13)
) -> DataFrame:
    """Tune the high-amount threshold per type and evaluate it on a later holdout period."""
    return backtests.tune_amount_threshold(EVENTS.read(spark, data_dir), test_from)


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed_rules: Rules = _PROPOSED_RULES
) -> DataFrame:
    """Count the alerts and accounts that proposed rules would add or remove, before deployment."""
    return backtests.compute_rule_change_impact(
        EVENTS.read(spark, data_dir), proposed_rules
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily amount drift against the preceding week, to show when rules need retuning."""
    return drift.compute_amount_drift(EVENTS.read(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data dropped from minute metrics for watermark delays of zero to one day."""
    return delivery_effects.sweep_watermark_delay(EVENTS.read(spark, data_dir))


def late_data_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window alerts that a streaming run with a five-second watermark would lose or gain."""
    return delivery_effects.compute_late_data_alert_impact(EVENTS.read(spark, data_dir))


def retry_induced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window alerts that fire only because retries duplicated transactions."""
    return delivery_effects.find_retry_induced_alerts(EVENTS.read(spark, data_dir))
