"""Jobs that train, save and evaluate the fraud models. Each run publishes a new version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.times import time_literal
from txnwatch.models.features import FEATURE_INPUTS
from txnwatch.models.forest import FraudModel, evaluate_scores
from txnwatch.operators.evaluation import is_flagged_by_any_rule
from txnwatch.operators.tracing import RULE_FLAG_COLUMNS, with_rule_flags
from txnwatch.operators.transactions import deduplicate_transactions
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.session import run_concurrently
from txnwatch.sinks.versions import VersionStore
from txnwatch.storage import materialize


def _select_training_transactions(events: DataFrame) -> DataFrame:
    return deduplicate_transactions(events, *FEATURE_INPUTS, "is_fraud")


def _split_by_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("event_time") < time_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _publish_model_version(
    model: FraudModel, scores: DataFrame, score_col: str, path: str
) -> DataFrame:
    """Publish the model, scores and evaluation metrics as one version, and return the scores."""
    spark = scores.sparkSession
    reader = spark.read.schema(scores.schema)

    def write_scores(version_dir: str) -> None:
        scores.write.parquet(f"{version_dir}/scores")
        metrics = evaluate_scores(reader.parquet(f"{version_dir}/scores"), score_col)
        metrics.write.json(f"{version_dir}/quality")

    def write_version(version_dir: str) -> None:
        run_concurrently(
            spark,
            [
                lambda: model.save(f"{version_dir}/model"),
                lambda: write_scores(version_dir),
            ],
        )

    return reader.parquet(f"{VersionStore(spark, path).publish(write_version)}/scores")


def train_model(events: DataFrame, path: str) -> None:
    """Train on all labelled transactions and save the model for scoring."""
    model = FraudModel.train(_select_training_transactions(events))
    VersionStore(events.sparkSession, path).publish(
        lambda version_dir: model.save(f"{version_dir}/model")
    )


def load_model(spark: SparkSession, path: str) -> FraudModel:
    """Load the latest model saved by ``train_model`` or ``train_and_score``."""
    return FraudModel.load(f"{VersionStore(spark, path).latest()}/model")


def read_model_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest model's evaluation metrics on held-out transactions."""
    return spark.read.json(f"{VersionStore(spark, path).latest()}/quality")


def train_and_score(events: DataFrame, score_from: datetime, path: str) -> DataFrame:
    """Train on the transactions before ``score_from``, and score those at or after it."""
    train_df, test_df = _split_by_time(
        _select_training_transactions(events), score_from
    )
    model = FraudModel.train(train_df)
    scores = model.score(test_df).select(
        "transaction_id", "is_fraud", "fraud_probability"
    )
    return _publish_model_version(model, scores, "fraud_probability", path)


def build_triage_queue(
    events: DataFrame, queue_from: datetime, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on flagged transactions before ``queue_from``; rank later ones by fraud probability."""
    flag_columns = list(RULE_FLAG_COLUMNS.values())
    flagged = materialize(
        with_rule_flags(events, *FEATURE_INPUTS, "is_fraud", rules=rules)
        .filter(is_flagged_by_any_rule())
        .withColumn("rule_count", sum(col(flag).cast("int") for flag in flag_columns))
    )
    train_df, test_df = _split_by_time(flagged, queue_from)
    model = FraudModel.train(train_df, extra=[*flag_columns, "rule_count"])
    scores = model.score(test_df, "priority").select(
        "transaction_id", "rule_count", "is_fraud", "priority"
    )
    queue, _ = add_global_rank(
        scores, [desc("priority"), "transaction_id"], "queue_place"
    )
    return _publish_model_version(model, queue, "priority", path)
