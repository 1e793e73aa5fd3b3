"""Run the streaming jobs over stored tables, as one backlog or as a replay with restarts."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnwatch.functions.times import time_literal
from txnwatch.jobs.dashboard import Dashboard
from txnwatch.jobs.training import train_model
from txnwatch.operators import rules, watchlist
from txnwatch.operators.messages import decode_event_time
from txnwatch.operators.tracing import PAIR_INPUT_COLUMNS
from txnwatch.operators.transactions import is_outflow
from txnwatch.plans.common import create_outputs, create_quarantine
from txnwatch.schemas import ALERT_COLUMNS, METRIC_COLUMNS
from txnwatch.sources.replay import Replay
from txnwatch.sources.tables import (
    ALERT_HISTORY,
    ALERT_MESSAGES,
    BYTES_PER_CORE,
    EVENT_MESSAGES,
    EVENTS,
)
from txnwatch.storage import materialize, create_unique_directory
from txnwatch.streaming import metrics as metric_streams
from txnwatch.streaming import rules as rule_streams
from txnwatch.streaming.accounts import AlertTotals, HeavyHitterTracker, SenderRecords
from txnwatch.streaming.dashboard import IncrementalDashboard, start_dashboard_refresh
from txnwatch.streaming.detector import Detector, RuleStream
from txnwatch.streaming.ingest import DeduplicatedEventTable
from txnwatch.streaming.notify import Notifier, Scorer
from txnwatch.streaming.runtime import Run, append_to_files


def _create_run(spark: SparkSession) -> Run:
    return Run(create_unique_directory(spark, "checkpoint"))


def _landed(stream_df: DataFrame) -> DataFrame:
    """Append a stream to a new Parquet table and read it back."""
    spark = stream_df.sparkSession
    path = create_unique_directory(stream_df.sparkSession, "landed")
    append_to_files(stream_df, path, _create_run(spark)).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(path)


def _run_stateful_rule(
    events: DataFrame,
    rule: Callable[[DataFrame], DataFrame],
    pairs: bool = False,
    deliveries: Iterable[int] = (0,),
    windows: Sequence[rules.WindowRule] = (),
    looks_at: Column | None = None,
) -> DataFrame:
    """Run a stateful rule, resuming from the checkpoint for each batch, and return its output."""
    spark = events.sparkSession
    output_dir = create_unique_directory(events.sparkSession, "rule")
    job = RuleStream(
        events, rule, output_dir, pairs, windows=windows, looks_at=looks_at
    )
    run = _create_run(spark)
    for _ in deliveries:
        job.start(run)
    return job.read()


def _run_window_rule(events: DataFrame, rule: rules.WindowRule) -> DataFrame:
    return _run_stateful_rule(
        events, partial(rule_streams.window_alerts, rule=rule), windows=[rule]
    )


def _create_detector(messages: DataFrame) -> Detector:
    spark = messages.sparkSession
    return Detector(messages, create_outputs(spark), _create_run(spark).checkpoint)


def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the transaction topic and return the alert table."""
    detector = _create_detector(EVENT_MESSAGES.stream(spark, data_dir, BYTES_PER_CORE))
    detector.run_available()
    return detector.outputs.alert_table.read().select(*ALERT_COLUMNS)


def detect_fraud_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2026, 4, 16)
) -> DataFrame:
    """Restart the detector at event time ``stop_at`` and return the final totals per sink."""
    before_stop = decode_event_time(col("payload")) < time_literal(stop_at)
    replay = Replay.split(EVENT_MESSAGES.read(spark, data_dir), before_stop)
    detector = _create_detector(replay.stream)
    for _ in replay:
        detector.run_available()
    return detector.outputs.totals()


def detect_fraud_live(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Keep the detector running while replaying the topic in arrival order; return the alerts.

    This is the long-running mode used with Kafka and a database, except that directories replace
    both and it stops once the topic is consumed. Late events for closed windows are dropped.
    """
    replay = Replay.in_order_of(
        EVENT_MESSAGES.read(spark, data_dir), "published_at", deliveries
    )
    detector = _create_detector(replay.stream)
    with detector.start(every_seconds=0) as running_job:
        for _ in replay:
            running_job.catch_up()
    return detector.outputs.alert_table.read().select(*ALERT_COLUMNS)


def store_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into the metric table as each one-minute window closes."""
    outputs = create_outputs(spark)
    events = EVENTS.stream(spark, data_dir)
    metric_streams.store_minute_metrics(
        events, outputs, _create_run(spark)
    ).awaitTermination()
    return outputs.metric_table.read().select(*METRIC_COLUMNS)


def stream_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each large transfer or cash-out as soon as it arrives."""
    return _landed(
        rules.high_amount_alerts(EVENTS.stream(spark, data_dir, BYTES_PER_CORE))
    )


def stream_rapid_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on bursts of transactions as each one-minute sliding window closes."""
    return _run_window_rule(EVENTS.stream(spark, data_dir), rules.rapid_fire())


def stream_drain_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on drained accounts as each ten-minute sliding window closes."""
    return _run_window_rule(EVENTS.stream(spark, data_dir), rules.drain_account())


def stream_type_pattern(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2026, 4, 11)
) -> DataFrame:
    """Match streamed transfers with cash-outs, across a restart at event time ``stop_at``."""
    events = EVENTS.read(spark, data_dir).select("transaction_id", *PAIR_INPUT_COLUMNS)
    replay = Replay.split(events, col("event_time") < time_literal(stop_at))
    rule = rule_streams.type_pattern_alerts
    return _run_stateful_rule(
        replay.stream, rule, pairs=True, deliveries=replay, looks_at=is_outflow()
    )


def stream_all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four rules in a single query over a stream of decoded events."""
    events = EVENTS.stream(spark, data_dir)
    windows = rules.build_window_rules()
    return _run_stateful_rule(
        events, rule_streams.all_alerts, pairs=True, windows=windows
    )


def stream_late_metrics(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2026, 4, 11)
) -> DataFrame:
    """Compute minute metrics, dropping late events for windows closed before the restart."""
    before_stop = col("published_at") < time_literal(stop_at)
    job = metric_streams.AuditedMetrics(
        spark, create_unique_directory(spark, "metrics")
    )
    run = _create_run(spark)
    Replay.split(EVENTS.read(spark, data_dir), before_stop).feed(
        lambda events: job.start(events, run)
    )
    return job.minutes.read().drop("load_id")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event stream to a table, removing duplicates caused by retries."""
    replay = Replay.in_order_of(EVENTS.read(spark, data_dir), "published_at")
    table = DeduplicatedEventTable(spark, create_unique_directory(spark, "landed"))
    run = _create_run(spark)
    replay.feed(lambda events: table.start(events, run))
    return table.read().select(table.schema.names)


def stream_alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per account from the alert topic."""
    totals = AlertTotals(spark, create_unique_directory(spark, "totals"))
    run = _create_run(spark)
    quarantine = create_quarantine(spark)
    replay = Replay.in_order_of(ALERT_MESSAGES.read(spark, data_dir), "published_at")
    replay.feed(lambda messages: totals.start(messages, quarantine, run))
    return totals.read()


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all dashboard panels from new alerts; return the headline metrics."""
    dashboard = IncrementalDashboard(spark, create_unique_directory(spark, "dashboard"))
    run = _create_run(spark)
    replay = Replay.in_order_of(ALERT_HISTORY.read(spark, data_dir), "detected_at")
    replay.feed(lambda alerts: dashboard.start(alerts, run))
    return dashboard.panel("headline")


def dashboard_auto_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2026, 4, 3), datetime(2026, 4, 5)),
) -> DataFrame:
    """Load alerts in batches while the dashboard auto-refreshes; return its cells per batch."""
    history = ALERT_HISTORY.read(spark, data_dir)
    dashboard_dir = create_unique_directory(spark, "dashboard")
    batch_col = (
        sum(
            (col("detected_at") >= time_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        )
        + 1
    )
    table = create_outputs(spark).alert_table
    dashboard = Dashboard(spark, dashboard_dir)
    versions = {}
    with start_dashboard_refresh(
        spark, table, dashboard_dir, every_seconds=0.1
    ) as running_job:
        for batch_number in range(1, len(cutoffs) + 2):
            table.adopt(
                history.filter(batch_col == batch_number), f"delivery-{batch_number}"
            )
            running_job.catch_up()
            versions[batch_number] = dashboard.latest()
    snapshots = (
        dashboard.cells(version).select(lit(batch_number).alias("delivery"), "*")
        for batch_number, version in versions.items()
    )
    return reduce(DataFrame.union, snapshots)


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sender's running totals and latest balance."""
    sender_records = SenderRecords(spark, create_unique_directory(spark, "senders"))
    run = _create_run(spark)
    replay = Replay.in_order_of(EVENTS.read(spark, data_dir), "published_at")
    for _ in replay:
        sender_records.start(replay.stream, run)
    return sender_records.read()


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers to accounts that cashed out in earlier alerts."""
    watchlist_df = materialize(
        watchlist.build_watchlist(ALERT_HISTORY.read(spark, data_dir))
    )
    events = EVENTS.stream(spark, data_dir, BYTES_PER_CORE)
    return _landed(watchlist.find_watchlist_hits(events, watchlist_df))


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to at most one every ten minutes per account and rule."""
    notifier = Notifier(spark, create_unique_directory(spark, "notify"))
    run = _create_run(spark)
    replay = Replay.in_order_of(ALERT_HISTORY.read(spark, data_dir), "detected_at")
    replay.feed(lambda alerts: notifier.start(alerts, run))
    return notifier.sent.read().drop("load_id")


def stream_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter senders and receivers (at least 0.5% of events) in constant memory."""
    tracker = HeavyHitterTracker(spark, create_unique_directory(spark, "heavy"))
    run = _create_run(spark)
    events = EVENTS.read(spark, data_dir).select(
        "name_orig", "name_dest", "published_at"
    )
    Replay.in_order_of(events, "published_at").feed(
        lambda stream: tracker.start(stream, run)
    )
    return tracker.read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored events, then score transaction messages as they arrive."""
    scoring_dir = create_unique_directory(spark, "scoring")
    train_model(EVENTS.read(spark, data_dir), f"{scoring_dir}/models")
    scorer = Scorer(spark, scoring_dir)
    messages = EVENT_MESSAGES.stream(spark, data_dir)
    scorer.start(
        messages, f"{scoring_dir}/models", _create_run(spark)
    ).awaitTermination()
    return scorer.scores.read().drop("load_id")
