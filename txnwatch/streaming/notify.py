"""Streaming jobs for alert notifications and real-time fraud scoring."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnwatch.jobs.training import load_model
from txnwatch.operators import cooldown
from txnwatch.operators.messages import decode_transactions
from txnwatch.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from txnwatch.session import cached, run_concurrently
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AppendTable
from txnwatch.sinks.versions import UpsertTable
from txnwatch.streaming.runtime import Run, for_each_batch

_SCORE_SCHEMA = build_schema(
    {
        "topic_partition": INT,
        "msg_offset": LONG,
        "transaction_id": TEXT,
        "is_fraud": INT,
        "fraud_probability": DOUBLE,
    }
)


class Notifier:
    """Emits at most one notification per cooldown period for each account and rule.

    Active cooldowns are stored in a table rather than in keyed streaming state, so a micro-batch
    can be pre-aggregated before its alerts are shuffled by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cooldown_period: timedelta = timedelta(minutes=10),
    ):
        self.sent = AppendTable(
            spark, f"{folder}/notifications", cooldown.NOTIFICATION_SCHEMA
        )
        self._pauses = UpsertTable(
            spark,
            f"{folder}/pauses",
            cooldown.COOLDOWN_STATE_SCHEMA,
            cooldown.COOLDOWN_KEY,
        )
        self._pause = cooldown_period

    def start(self, alerts: DataFrame, run: Run) -> StreamingQuery:
        """Start the query. ``alerts`` must be a stream of stored alerts in detection order."""
        return for_each_batch(alerts, self._notify, run)

    def _notify(self, alerts: DataFrame, load_id: str) -> None:
        state_df = self._pauses.read(before=load_id, among=alerts)
        with cached(
            cooldown.compute_cooldowns(alerts, state_df, self._pause)
        ) as cooldowns_df:
            run_concurrently(
                alerts.sparkSession,
                [
                    partial(
                        self.sent.append,
                        cooldown.build_notifications(cooldowns_df),
                        load_id,
                    ),
                    partial(
                        self._pauses.upsert,
                        cooldown.get_latest_cooldowns(cooldowns_df),
                        load_id,
                    ),
                ],
            )


class Scorer:
    """Predicts a fraud probability for each incoming message on the transaction topic."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.scores = AppendTable(spark, f"{folder}/scores", _SCORE_SCHEMA)
        self.bad_input = Quarantine(spark, f"{folder}/quarantine/input", strict)

    def start(self, messages: DataFrame, model_path: str, run: Run) -> StreamingQuery:
        """Start scoring with the latest saved model. Restart the query to load a newer one."""
        model = load_model(messages.sparkSession, model_path)

        def score_batch(batch_df: DataFrame, load_id: str) -> None:
            decoded = decode_transactions(batch_df)
            with cached(decoded.rows):
                self.scores.append(
                    model.score(self.bad_input.screen(decoded, load_id)), load_id
                )

        return for_each_batch(messages, score_batch, run)
