"""Plans for approximate aggregations (sketches) and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch.jobs import training
from txnwatch.jobs.metrics import update_account_sketches
from txnwatch.models import anomaly
from txnwatch.operators import sketches
from txnwatch.plans.common import LOAD_ID
from txnwatch.sources.tables import EVENTS
from txnwatch.storage import create_unique_directory


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per hour, day and overall from stored hourly sketches."""
    path = create_unique_directory(spark, "sketches")
    return update_account_sketches(EVENTS.read(spark, data_dir), path, LOAD_ID)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type, to compare with the high-amount threshold."""
    return sketches.estimate_amount_quantiles(EVENTS.read(spark, data_dir))


def fraud_classifier(
    spark: SparkSession, data_dir: str, score_from: datetime = datetime(2026, 4, 13)
) -> DataFrame:
    """Train on historical labels and predict a fraud probability for each later transaction."""
    path = create_unique_directory(spark, "classifier")
    return training.train_and_score(EVENTS.read(spark, data_dir), score_from, path)


def alert_triage_model(
    spark: SparkSession, data_dir: str, queue_from: datetime = datetime(2026, 4, 13)
) -> DataFrame:
    """Rank flagged transactions for investigation by descending fraud probability."""
    path = create_unique_directory(spark, "triage")
    return training.build_triage_queue(EVENTS.read(spark, data_dir), queue_from, path)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores within each transaction type; the top 1% are outliers."""
    return anomaly.anomaly_scores(EVENTS.read(spark, data_dir))
