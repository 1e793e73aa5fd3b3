"""Batch jobs that load, reconcile and backfill stored alerts."""

import uuid
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.times import time_literal
from txnwatch.operators.alert_upkeep import deduplicate_alerts, find_missing_alerts
from txnwatch.operators.messages import conform_alert_messages
from txnwatch.operators.rules import all_alerts, with_detected_at
from txnwatch.schemas import RAISED_ALERT_SCHEMA
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AlertTable
from txnwatch.sinks.versions import DailyPartitionedTable
from txnwatch.storage import materialize, write_atomically


def append_alerts(
    events: DataFrame, outputs: Outputs, load_id: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Apply the rules to a batch and append alerts to the alert table. Idempotent per load ID."""
    outputs.store_alerts(
        materialize(with_detected_at(all_alerts(events, rules))), load_id
    )


def publish_alerts(
    events: DataFrame, outputs: Outputs, load_id: str, rules: Rules = DEFAULT_RULES
) -> int:
    """Apply the rules to a batch, publish alerts to the alert topic and return their count."""
    return outputs.publish_alerts(with_detected_at(all_alerts(events, rules)), load_id)


def merge_alert_topic(
    messages: DataFrame, table: AlertTable, quarantine: Quarantine
) -> int:
    """Insert alerts from the topic that are missing from the table and return their count.

    Incoming rows are compared with the stored data, so the job is idempotent and can be rerun at
    any time over any offset range.
    """
    load_id = f"merge-{uuid.uuid4().hex}"
    validated = conform_alert_messages(messages).stored()
    already_quarantined = quarantine.read(validated.rejected.schema)
    quarantine.add(
        validated.rejected.join(already_quarantined, "msg_offset", "left_anti"), load_id
    )
    return table.append(find_missing_alerts(table.read(), validated.accepted), load_id)


def write_deduplicated_alerts(stored_alerts: DataFrame, path: str) -> DataFrame:
    """Write deduplicated alerts to a new table and return it."""
    deduplicated = deduplicate_alerts(stored_alerts)
    write_atomically(stored_alerts.sparkSession, path, deduplicated.write.parquet)
    return stored_alerts.sparkSession.read.schema(deduplicated.schema).parquet(path)


def archive_expired_alerts(
    table: AlertTable, archive: AlertTable, cutoff: datetime
) -> None:
    """Archive alerts detected before the cutoff and compact the remaining files.

    The archive is written first, then the table is updated atomically. If a run is interrupted
    between these steps, the next run detects the already archived rows, regardless of its cutoff.
    """
    load_id_prefix = f"retired-{table.last_merge().number + 1}-"
    is_expired = col("detected_at") < time_literal(cutoff)

    def archive_expired(alerts: DataFrame) -> DataFrame:
        archived = archive.read().filter(col("load_id").startswith(load_id_prefix))
        unarchived = alerts.join(archived, "id", "left_anti")
        if not (expired := unarchived.filter(is_expired)).isEmpty():
            archive.adopt(expired, load_id_prefix + uuid.uuid4().hex)
        return unarchived.filter(~is_expired)

    table.merge(archive_expired)


def daily_alert_table(spark: SparkSession, path: str) -> DailyPartitionedTable:
    """Return the table of raw rule alerts, partitioned by event date to allow daily backfills."""
    return DailyPartitionedTable(spark, path, RAISED_ALERT_SCHEMA)


def backfill_day(
    events: DataFrame,
    table: DailyPartitionedTable,
    day: date,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Recompute one day's alerts and overwrite its partition, even if the result is empty.

    Only that day's events are read, plus a margin for windows and transfer/cash-out pairs that
    span midnight.
    """
    day_start = datetime.combine(day, time())
    margin = timedelta(seconds=rules.reach_seconds)
    scan_start = time_literal(day_start - margin)
    scan_end = time_literal(day_start + timedelta(days=1) + margin)
    alerts = all_alerts(
        events.filter(col("event_time").between(scan_start, scan_end)), rules
    )
    table.replace_days(
        alerts.filter(col("event_time").cast("date") == day), even_if_empty=[day]
    )
