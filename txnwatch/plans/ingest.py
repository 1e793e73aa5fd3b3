"""Plans for ingesting transactions from CSV files and the topic, and auditing data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnwatch.jobs.archive import archive_by_account
from txnwatch.jobs.ledger import ingest_ledger, publish_ledger
from txnwatch.operators import feed_audit
from txnwatch.operators.ledger import (
    take_first_records,
    take_lines_up_to_cap,
    parse_ledger,
)
from txnwatch.operators.messages import decode_transactions, encode_transactions
from txnwatch.plans.common import LOAD_ID, create_quarantine, quarantine_rejects
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.topics import FolderTopic
from txnwatch.sources.tables import EVENT_MESSAGES, EVENTS, LEDGER_LINES
from txnwatch.storage import create_unique_directory


def publish_transactions(
    spark: SparkSession, data_dir: str, num_partitions: int = 3
) -> DataFrame:
    """Publish the ledger as JSON events keyed by sender, and read the topic back."""
    output_dir = create_unique_directory(spark, "publish")
    topic = FolderTopic(spark, f"{output_dir}/topic", num_partitions)
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    publish_ledger(spark, LEDGER_LINES.path(data_dir), topic, quarantine, LOAD_ID)
    return topic.read().select(
        col("headers.file_name").alias("file_name"),
        col("headers.line_no").cast("long").alias("line_no"),
        "msg_key",
        "payload",
        "topic_partition",
        "msg_offset",
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger into a typed transaction table with ids and event times."""
    output_dir = create_unique_directory(spark, "ingest")
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    table_path = f"{output_dir}/transactions"
    return ingest_ledger(
        spark, LEDGER_LINES.path(data_dir), table_path, quarantine, LOAD_ID
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ledger lines with their rejection reasons."""
    return quarantine_rejects(parse_ledger(LEDGER_LINES.read(spark, data_dir)))


def csv_record_cap(spark: SparkSession, data_dir: str, cap: int = 250) -> DataFrame:
    """Return the first ``cap`` valid ledger records for a trial run; 0 means no limit."""
    output_cols = [
        "file_name",
        "line_no",
        "txn_type",
        "amount",
        "name_orig",
        "name_dest",
        "event_time",
    ]
    lines = take_lines_up_to_cap(LEDGER_LINES.read(spark, data_dir), cap)
    records = parse_ledger(lines).accepted.select(output_cols)
    return take_first_records(records, cap).select("record_no", *output_cols)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored events as keyed JSON messages for replay into a transaction topic."""
    return encode_transactions(EVENTS.read(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the transaction topic into typed events, quarantining invalid messages."""
    decoded = decode_transactions(EVENT_MESSAGES.read(spark, data_dir)).stored()
    return create_quarantine(spark).screen(decoded, LOAD_ID)


def json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages for replay, with partition, offset and rejection reason."""
    return quarantine_rejects(decode_transactions(EVENT_MESSAGES.read(spark, data_dir)))


def account_ordered_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events by account and time, and return each event's bucket and position."""
    path = f"{create_unique_directory(spark, 'archive')}/events"
    return archive_by_account(EVENTS.read(spark, data_dir), path).select(
        "name_orig",
        "account_position",
        "transaction_id",
        "event_time",
        "amount",
        "bucket",
    )


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions that a producer rerun republished under a new id."""
    return feed_audit.find_resent_transactions(EVENTS.read(spark, data_dir))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count, hottest key and key errors for each transaction topic partition."""
    return feed_audit.audit_partitions(EVENT_MESSAGES.read(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that fail each data quality check, per publish date."""
    return feed_audit.build_quality_report(EVENTS.read(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with balance mismatches between transactions, which suggest missing events."""
    return feed_audit.balance_breaks(EVENTS.read(spark, data_dir))
