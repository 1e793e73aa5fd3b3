"""The three fraud detection sinks and the quarantines for rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from txnwatch.operators.checked import validate_constraints
from txnwatch.operators.messages import decode_alerts, encode_alerts
from txnwatch.schemas import ALERT_COLUMN_TYPES, METRIC_COLUMN_TYPES
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AlertTable, MetricTable, TableSink
from txnwatch.sinks.topics import FolderTopic, Topic


@dataclass(frozen=True)
class Outputs:
    """Job sinks. Create with ``in_folder``; use ``dataclasses.replace`` to swap in Kafka or JDBC."""

    alert_table: TableSink
    alert_topic: Topic
    metric_table: TableSink
    bad_input: Quarantine
    bad_alerts: Quarantine
    bad_metrics: Quarantine
    late_events: Quarantine

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, strict: bool = False
    ) -> "Outputs":
        def create_quarantine(name: str) -> Quarantine:
            return Quarantine(spark, f"{folder}/quarantine/{name}", strict)

        return cls(
            alert_table=AlertTable(spark, f"{folder}/alerts"),
            alert_topic=FolderTopic(spark, f"{folder}/alert_topic"),
            metric_table=MetricTable(spark, f"{folder}/metrics"),
            bad_input=create_quarantine("input"),
            bad_alerts=create_quarantine("alerts"),
            bad_metrics=create_quarantine("metrics"),
            late_events=Quarantine(spark, f"{folder}/late_events"),
        )

    def store_alerts(self, alerts_df: DataFrame, load_id: str) -> None:
        """Append the alerts that satisfy the table's constraints and quarantine the rest."""
        valid_df = self.bad_alerts.screen(
            validate_constraints(alerts_df, ALERT_COLUMN_TYPES), load_id
        )
        self.alert_table.append(valid_df, load_id)

    def publish_alerts(self, alerts_df: DataFrame, load_id: str) -> int:
        """Publish every alert to the topic, including those that violate table constraints."""
        return self.alert_topic.publish(encode_alerts(alerts_df), load_id)

    def store_metrics(self, metrics_df: DataFrame, load_id: str) -> None:
        """Append the metric rows that satisfy the table's constraints and quarantine the rest."""
        valid_df = self.bad_metrics.screen(
            validate_constraints(metrics_df, METRIC_COLUMN_TYPES), load_id
        )
        self.metric_table.append(valid_df, load_id)

    def totals(self) -> DataFrame:
        """Return the row count and total amount in each sink, by rule or transaction type."""

        def select_amounts(
            df: DataFrame, sink: str, label_col: str, amount_col: str
        ) -> DataFrame:
            amount = col(amount_col).cast("double").alias("amount")
            return df.select(
                lit(sink).alias("sink"), col(label_col).alias("label"), amount
            )

        published_df = decode_alerts(self.alert_topic.read())
        return (
            select_amounts(published_df, "alert_topic", "rule_triggered", "amount")
            .union(
                select_amounts(
                    self.alert_table.read(), "alert_table", "rule_triggered", "amount"
                )
            )
            .union(
                select_amounts(
                    self.metric_table.read(), "metric_table", "txn_type", "total_amount"
                )
            )
            .groupBy("sink", "label")
            .agg(count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
        )
