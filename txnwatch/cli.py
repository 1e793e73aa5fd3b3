"""Fraud detection for payment transactions on Apache Spark."""

import argparse
import dataclasses
import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txnwatch import plans
from txnwatch.config import DEFAULT_DELAY_SECONDS, Rules
from txnwatch.jobs import alerts as alert_jobs
from txnwatch.jobs import ledger as ledger_jobs
from txnwatch.jobs import training
from txnwatch.jobs.dashboard import Dashboard
from txnwatch.jobs.metrics import merge_late_metrics
from txnwatch.operators.metrics import get_latest_metrics
from txnwatch.schemas import PUBLISHED_EVENT_SCHEMA
from txnwatch.sinks.jdbc import (
    ALERT_TABLE_DEFINITION,
    METRIC_TABLE_DEFINITION,
    JdbcTable,
)
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sinks.tables import AlertTable
from txnwatch.sinks.topics import FolderTopic, KafkaTopic, Topic
from txnwatch.sources.json_lines import stream_json_lines
from txnwatch.streaming.dashboard import (
    REFRESH_SECONDS,
    start_dashboard_refresh,
    refresh_if_changed,
)
from txnwatch.streaming.detector import DEFAULT_TRIGGER_SECONDS, Detector
from txnwatch.streaming.ingest import LedgerWatcher
from txnwatch.streaming.notify import Notifier, Scorer
from txnwatch.streaming.ordering import Slicing
from txnwatch.streaming.runtime import Run

_KAFKA_SCHEME = "kafka://"
_MAX_DISPLAY_ROWS = 50

# Read database credentials from the environment so they never appear in the process list.
_CREDENTIAL_ENV_VARS = {"user": "TXNWATCH_DB_USER", "password": "TXNWATCH_DB_PASSWORD"}


def _spark() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local session."""
    return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        **{field.name: getattr(args, field.name) for field in dataclasses.fields(Rules)}
    )


def _build_topic(args: Namespace, address: str, partitions: int = 1) -> Topic:
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(_spark(), address, partitions)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(
            f"a Kafka topic is written kafka://host:port/name, not {address}"
        )
    return KafkaTopic(_spark(), servers, name, dict(args.kafka_option))


def _incoming(args: Namespace) -> DataFrame:
    if args.json_lines:
        return stream_json_lines(_spark(), args.topic)
    return _build_topic(args, args.topic).stream()


def _build_outputs(args: Namespace) -> Outputs:
    """Build the sinks in the output folder, applying any alert topic or JDBC overrides."""
    outputs = Outputs.in_folder(_spark(), args.output, args.strict)
    if args.alert_topic:
        outputs = dataclasses.replace(
            outputs, alert_topic=_build_topic(args, args.alert_topic)
        )
    if args.jdbc_url:
        credentials = {
            k: os.environ[v] for k, v in _CREDENTIAL_ENV_VARS.items() if v in os.environ
        }
        outputs = dataclasses.replace(
            outputs,
            alert_table=JdbcTable(
                _spark(), args.jdbc_url, ALERT_TABLE_DEFINITION, credentials
            ),
            metric_table=JdbcTable(
                _spark(), args.jdbc_url, METRIC_TABLE_DEFINITION, credentials
            ),
        )
    return outputs


def _read_events(path: str) -> DataFrame:
    return _spark().read.schema(PUBLISHED_EVENT_SCHEMA).parquet(path)


def _build_run_config(args: Namespace) -> Run:
    return Run(
        f"{args.output}/checkpoints/{args.command}", None if args.once else args.every
    )


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def publish(args: Namespace) -> None:
    """Publish ledger CSV records to the transaction topic, keyed by sender."""
    topic = _build_topic(args, args.topic, args.partitions)
    quarantine = Quarantine(_spark(), f"{args.output}/quarantine/lines", args.strict)
    sent_count = ledger_jobs.publish_ledger(
        _spark(), args.ledger, topic, quarantine, args.load_id, args.record_cap
    )
    print(f"sent {sent_count} transactions")


def detect(args: Namespace) -> None:
    """Apply the fraud rules to the transaction topic and compute per-minute metrics."""
    detector = Detector(
        _incoming(args),
        _build_outputs(args),
        _build_run_config(args).checkpoint,
        _build_rules(args),
        args.delay_seconds,
        Slicing(args.slice_mb << 20),
    )
    if args.once:
        detector.run_available()
        return
    with detector.start(args.every) as running:
        running.wait()


def dashboard(args: Namespace) -> None:
    """Recompute the dashboard panels from the full alert table."""
    alert_dashboard = Dashboard(_spark(), f"{args.output}/dashboard")
    alert_dashboard.refresh(_build_outputs(args).alert_table.read())
    alert_dashboard.panel("headline").show()


def live_dashboard(args: Namespace) -> None:
    """Monitor the alert table and republish all panels when new alerts arrive."""
    table = _build_outputs(args).alert_table
    folder = f"{args.output}/live_dashboard"
    alert_dashboard = Dashboard(_spark(), folder)
    if args.once and args.jdbc_url:
        refresh_if_changed(table, alert_dashboard)
    else:
        with start_dashboard_refresh(
            _spark(), table, folder, _build_run_config(args).every_seconds
        ) as running:
            running.wait()
    alert_dashboard.panel("headline").show()


def notify(args: Namespace) -> None:
    """Stream alert notifications, throttled to one per account and rule every ten minutes."""
    alerts = _build_outputs(args).alert_table.stream()
    Notifier(_spark(), args.output).start(
        alerts, _build_run_config(args)
    ).awaitTermination()


def history(args: Namespace) -> None:
    """Run ingestion, detection, storage and the dashboard on ledger CSV files in one batch."""
    ledger_jobs.process_history(
        _spark(),
        args.ledger,
        args.output,
        args.load_id,
        _build_rules(args),
        args.strict,
    ).show()


def watch(args: Namespace) -> None:
    """Load each CSV file that arrives in the ledger folder into the transaction table."""
    watcher = LedgerWatcher(_spark(), args.output, args.strict)
    watcher.start(args.ledger, _build_run_config(args)).awaitTermination()


def append_alerts(args: Namespace) -> None:
    """Apply the rules to stored events and append their alerts to the alert table."""
    alert_jobs.append_alerts(
        _read_events(args.events),
        _build_outputs(args),
        args.load_id,
        _build_rules(args),
    )


def catch_up(args: Namespace) -> None:
    """Insert alerts from the alert topic that are missing from the alert table."""
    outputs = _build_outputs(args)
    quarantine = Quarantine(
        _spark(), f"{args.output}/quarantine/alert_messages", args.strict
    )
    messages = outputs.alert_topic.read()
    inserted_count = alert_jobs.merge_alert_topic(
        messages, outputs.alert_table, quarantine
    )
    print(f"inserted {inserted_count} alerts")


def compact(args: Namespace) -> None:
    """Compact the alert table's small files into a new table with fewer, sorted files."""
    AlertTable(_spark(), args.to).adopt(_build_outputs(args).alert_table.read())


def retire(args: Namespace) -> None:
    """Archive alerts detected before a cutoff and compact the remaining files."""
    archive = AlertTable(_spark(), args.archive)
    alert_jobs.archive_expired_alerts(
        _build_outputs(args).alert_table, archive, args.cutoff
    )


def backfill(args: Namespace) -> None:
    """Recompute one day's alerts from stored events and overwrite only that partition."""
    table = alert_jobs.daily_alert_table(_spark(), f"{args.output}/daily_alerts")
    alert_jobs.backfill_day(
        _read_events(args.events), table, args.day, _build_rules(args)
    )


def merge_metrics(args: Namespace) -> None:
    """Aggregate stored events and upsert the per-minute results into the metric table."""
    merged = merge_late_metrics(
        _read_events(args.events), _build_outputs(args), args.load_id
    )
    merged.groupBy("action").count().show()


def train(args: Namespace) -> None:
    """Train a fraud model on labelled events and save it."""
    training.train_model(_read_events(args.events), f"{args.output}/models")


def score(args: Namespace) -> None:
    """Predict a fraud probability for each transaction topic message using the saved model."""
    scorer = Scorer(_spark(), args.output, args.strict)
    scorer.start(
        _incoming(args), f"{args.output}/models", _build_run_config(args)
    ).awaitTermination()


def sql(args: Namespace) -> None:
    """Run Spark SQL over the tables fraud_alerts and txn_metrics."""
    outputs = _build_outputs(args)
    outputs.alert_table.read().createOrReplaceTempView(ALERT_TABLE_DEFINITION.name)
    get_latest_metrics(outputs.metric_table.read()).createOrReplaceTempView(
        METRIC_TABLE_DEFINITION.name
    )
    _show_or_save(_spark().sql(args.statement), args)


def query(args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _show_or_save(plans.build_catalog()[args.name](_spark(), args.data), args)


def queries(args: Namespace) -> None:
    """List the predefined queries."""
    for name, plan in plans.build_catalog().items():
        print(f"{name:<26}{inspect.getdoc(plan).splitlines()[0]}")


def ddl(args: Namespace) -> None:
    """Print the PostgreSQL statements that create the alert table and the metric table."""
    print(
        *ALERT_TABLE_DEFINITION.create_statements(),
        *METRIC_TABLE_DEFINITION.create_statements(),
        sep="\n",
    )


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


_RULE_OPTIONS = {
    f"--{field.name.replace('_', '-')}": dict(
        type=field.type, default=field.default, metavar="N", help="default: %(default)s"
    )
    for field in dataclasses.fields(Rules)
}

_OPTIONS = {
    "name": dict(
        choices=plans.build_catalog(), metavar="NAME", help="see the command 'queries'"
    ),
    "statement": dict(help="a SELECT statement"),
    "--data": dict(required=True, help="folder of Parquet tables"),
    "--save": dict(help="new folder for the whole result, as Parquet"),
    "--ledger": dict(required=True, help="CSV file or folder"),
    "--events": dict(required=True, help="Parquet table of transaction events"),
    "--topic": dict(
        required=True, help="transaction topic: kafka://host:port/name, or a folder"
    ),
    "--json-lines": dict(
        action="store_true", help="the topic is a folder of JSON-lines files"
    ),
    "--output": dict(
        required=True, help="folder for tables, quarantines and checkpoints"
    ),
    "--load-id": dict(
        required=True, help="name of this batch; running it again adds nothing"
    ),
    "--to": dict(required=True, help="folder of the new table"),
    "--archive": dict(required=True, help="folder of the table of expired alerts"),
    "--cutoff": dict(
        required=True, type=datetime.fromisoformat, help="UTC day or time"
    ),
    "--day": dict(
        required=True, type=date.fromisoformat, help="UTC day, such as 2026-04-11"
    ),
    "--alert-topic": dict(help="alert topic, if it is not in the output folder"),
    "--jdbc-url": dict(help="database that holds the alert and metric tables"),
    "--kafka-option": dict(
        action="append", default=[], type=_key_and_value, metavar="KEY=VALUE"
    ),
    "--strict": dict(
        action="store_true", help="fail on a bad row instead of quarantining it"
    ),
    "--record-cap": dict(
        type=int, default=0, help="send only the first records; 0 sends all"
    ),
    "--partitions": dict(type=int, default=3, help="partitions of a folder topic"),
    "--once": dict(action="store_true", help="work off what is there and stop"),
    "--every": dict(
        type=float, default=DEFAULT_TRIGGER_SECONDS, help="seconds between runs"
    ),
    "--delay-seconds": dict(
        type=int, default=DEFAULT_DELAY_SECONDS, help="wait for late events"
    ),
    "--slice-mb": dict(
        type=int, default=Slicing.bytes_per_core >> 20, help="per core and batch"
    ),
    **_RULE_OPTIONS,
}

_OUTPUT_OPTIONS = ("--output", "--strict")
_TOPIC_OPTIONS = ("--topic", "--kafka-option")
_TRIGGER_OPTIONS = ("--once", "--every")
_DETECTOR_OPTIONS = (
    "--alert-topic",
    "--jdbc-url",
    "--delay-seconds",
    "--slice-mb",
    *_RULE_OPTIONS,
)

_COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {
    publish: (
        "--ledger",
        *_TOPIC_OPTIONS,
        *_OUTPUT_OPTIONS,
        "--load-id",
        "--record-cap",
        "--partitions",
    ),
    detect: (
        *_TOPIC_OPTIONS,
        "--json-lines",
        *_OUTPUT_OPTIONS,
        *_TRIGGER_OPTIONS,
        *_DETECTOR_OPTIONS,
    ),
    dashboard: ("--output", "--jdbc-url"),
    live_dashboard: ("--output", "--jdbc-url", *_TRIGGER_OPTIONS),
    notify: ("--output", *_TRIGGER_OPTIONS),
    history: ("--ledger", *_OUTPUT_OPTIONS, "--load-id", *_RULE_OPTIONS),
    watch: ("--ledger", *_OUTPUT_OPTIONS, *_TRIGGER_OPTIONS),
    append_alerts: ("--events", *_OUTPUT_OPTIONS, "--load-id", *_RULE_OPTIONS),
    catch_up: (*_OUTPUT_OPTIONS, "--alert-topic", "--kafka-option"),
    compact: ("--output", "--jdbc-url", "--to"),
    retire: ("--output", "--archive", "--cutoff"),
    backfill: ("--events", "--output", "--day", *_RULE_OPTIONS),
    merge_metrics: ("--events", *_OUTPUT_OPTIONS, "--load-id"),
    train: ("--events", "--output"),
    score: (*_TOPIC_OPTIONS, "--json-lines", *_OUTPUT_OPTIONS, *_TRIGGER_OPTIONS),
    sql: ("statement", "--output", "--jdbc-url", "--save"),
    query: ("name", "--data", "--save"),
    queries: (),
    ddl: (),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txnwatch", description=__doc__)
    parser.set_defaults(strict=False, alert_topic=None, jdbc_url=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["live-dashboard"].set_defaults(every=REFRESH_SECONDS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.action(args)
    except (FileNotFoundError, ValueError) as error:
        print(f"txnwatch: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
