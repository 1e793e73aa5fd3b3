"""Jobs that ingest, publish and process the ledger's CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.jobs.alerts import append_alerts
from txnwatch.jobs.dashboard import Dashboard
from txnwatch.operators.ledger import (
    LEDGER_SORT_KEY,
    take_first_records,
    take_lines_up_to_cap,
    parse_ledger,
    with_field_indices,
    with_ledger_position,
)
from txnwatch.operators.messages import encode_transactions
from txnwatch.operators.metrics import compute_minute_metrics
from txnwatch.operators.reports import summarize_rules
from txnwatch.schemas import LEDGER_EVENT_SCHEMA, LONG, TEXT, build_schema
from txnwatch.session import run_concurrently
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AppendTable
from txnwatch.sinks.topics import Topic
from txnwatch.sources.ledger import read_ledger
from txnwatch.storage import materialize

log = logging.getLogger(__name__)


def ingest_lines(
    lines: DataFrame, table_path: str, quarantine: Quarantine, load_id: str
) -> DataFrame:
    """Parse ledger lines, append valid records to the transaction table, and return this load."""
    table = AppendTable(lines.sparkSession, table_path, LEDGER_EVENT_SCHEMA)
    table.append(quarantine.screen(parse_ledger(lines), load_id), load_id)
    return table.read_load(load_id)


def ingest_ledger(
    spark: SparkSession,
    ledger_path: str,
    table_path: str,
    quarantine: Quarantine,
    load_id: str,
) -> DataFrame:
    """Read the ledger at ``ledger_path`` and ingest it with ``ingest_lines``."""
    return ingest_lines(
        read_ledger(spark, ledger_path), table_path, quarantine, load_id
    )


def ingest_with_outcomes(lines: DataFrame, folder: str, load_id: str) -> DataFrame:
    """Ingest lines using each file's header, and return each line's ``outcome`` and record."""
    quarantine = Quarantine(lines.sparkSession, f"{folder}/quarantine/lines")
    records = ingest_lines(
        with_field_indices(lines), f"{folder}/transactions", quarantine, load_id
    )
    data_columns = records.drop(*LEDGER_SORT_KEY, "transaction_id").columns
    rejected = quarantine.read(
        build_schema({"file_name": TEXT, "line_no": LONG, "reason": TEXT})
    )
    return (
        rejected.filter(col("load_id") == load_id)
        .select(*LEDGER_SORT_KEY, col("reason").alias("outcome"))
        .unionByName(
            records.select(
                *LEDGER_SORT_KEY, lit("accepted").alias("outcome"), *data_columns
            ),
            allowMissingColumns=True,
        )
    )


def publish_ledger(
    spark: SparkSession,
    ledger_path: str,
    topic: Topic,
    quarantine: Quarantine,
    load_id: str,
    max_records: int = 0,
) -> int:
    """Publish each record as a JSON event keyed by sender, and return the number sent.

    Ledger order is preserved per account, and message headers identify the source line.
    A ``max_records`` above 0 sends only the first records, for a trial run.
    """
    lines = take_lines_up_to_cap(read_ledger(spark, ledger_path), max_records)
    records = quarantine.screen(parse_ledger(lines), load_id)
    if max_records:
        records = take_first_records(records, max_records).withColumn(
            "position", col("record_no") - 1
        )
    else:
        records = with_ledger_position(records, lines)
    source_headers = map_from_arrays(
        lit(list(LEDGER_SORT_KEY)),
        array(*(col(name).cast("string") for name in LEDGER_SORT_KEY)),
    )
    sent_count = topic.publish(
        encode_transactions(records, source_headers.alias("headers"), "position"),
        load_id,
    )
    log.info("sent %d transactions from %s", sent_count, ledger_path)
    return sent_count


def process_history(
    spark: SparkSession,
    ledger_path: str,
    folder: str,
    load_id: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline over a ledger: ingest, detect, store, and refresh the dashboard.

    All windows are treated as closed. Returns a per-rule summary of the stored alerts.
    """
    outputs = Outputs.in_folder(spark, folder, strict)
    line_quarantine = Quarantine(spark, f"{folder}/quarantine/lines", strict)
    events = ingest_ledger(
        spark, ledger_path, f"{folder}/transactions", line_quarantine, load_id
    )
    run_concurrently(
        spark,
        [
            lambda: append_alerts(events, outputs, load_id, rules),
            lambda: outputs.store_metrics(
                materialize(compute_minute_metrics(events)), load_id
            ),
        ],
    )
    stored_alerts = outputs.alert_table.read()
    Dashboard(spark, f"{folder}/dashboard").refresh(stored_alerts)
    return summarize_rules(stored_alerts)
