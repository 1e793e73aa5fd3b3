"""Streaming jobs that refresh the dashboard while another job writes to the alert table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from txnwatch.jobs.dashboard import AGGREGATE_PANELS, Dashboard
from txnwatch.operators import reports
from txnwatch.schemas import STORED_ALERT_SCHEMA
from txnwatch.session import cached
from txnwatch.sinks.tables import AlertTable, TableSink, create_empty_df
from txnwatch.sinks.versions import SnapshotTable, UpsertTable
from txnwatch.storage import temporary_folder
from txnwatch.streaming.runtime import Run, Stages, fan_out, for_each_batch

REFRESH_SECONDS = 5


class IncrementalDashboard(Dashboard):
    """A dashboard whose refresh cost scales with new alerts, for tables too large to rescan.

    Alerts are append-only, so the latest alerts can be computed from the previous latest plus the
    new ones, and the top senders from the previous top plus those whose totals just increased.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_df = create_empty_df(spark, STORED_ALERT_SCHEMA)
        minute_totals = reports.aggregate_alerts_by_minute(empty_df)
        account_totals = reports.compute_account_totals(empty_df)
        self._tallies = UpsertTable(
            spark, f"{folder}/_tallies", minute_totals.schema, reports.MINUTE_TOTALS_KEY
        )
        self._top = SnapshotTable(
            spark, f"{folder}/_top_senders", account_totals.schema
        )
        self._latest = SnapshotTable(
            spark, f"{folder}/_latest_alerts", STORED_ALERT_SCHEMA
        )

    def start(self, alerts: DataFrame, run: Run) -> StreamingQuery:
        """Consume a stream of stored alerts, which may arrive out of order.

        An empty initial version is published first, then one version of all panels per micro-batch.
        """
        if not self.folders():
            self._show_all("outset")
        routes = [
            (reports.aggregate_alerts_by_minute(alerts), [self._tallies.upsert]),
            (reports.compute_account_totals(alerts), [self._update_top]),
            (alerts, [self._update_latest]),
        ]
        return fan_out(routes, run, "update", finish=self._show_all)

    def _show_all(self, load_id: str) -> None:
        top_senders = reports.get_top_senders(self._top.read()).select(
            *reports.TOP_ACCOUNT_COLUMNS
        )
        recent_alerts = reports.recent_alerts(self._latest.read())
        with cached(self._tallies.read()) as minute_totals:
            panels = {
                name: build_panel(minute_totals)
                for name, build_panel in AGGREGATE_PANELS.items()
            }
            self.show(
                panels
                | {"top_flagged_accounts": top_senders, "recent_alerts": recent_alerts},
                load_id,
            )

    def _update_top(self, updated_totals: DataFrame, load_id: str) -> None:
        candidates = reports.get_top_senders(updated_totals).drop("place")
        previous_top = self._top.read().join(candidates, "account_orig", "left_anti")
        top_senders = reports.get_top_senders(previous_top.unionByName(candidates))
        self._top.replace(top_senders.drop("place"), load_id)

    def _update_latest(self, new_alerts: DataFrame, load_id: str) -> None:
        latest_alerts = reports.get_latest_alerts(
            self._latest.read().unionByName(new_alerts)
        )
        self._latest.replace(latest_alerts.drop("place"), load_id)


def refresh_if_changed(table: TableSink, dashboard: Dashboard) -> None:
    """Refresh the dashboard from a snapshot of the table if its row count or max ID changed."""
    spark = dashboard.spark
    alerts = table.read().drop("details")
    row_count, max_id = alerts.agg(count("*"), F.max("id")).first()
    fingerprint = f"{row_count}-up-to-{max_id}"
    if not any(
        version_dir.endswith(f"-{fingerprint}")
        for version_dir in dashboard.folders()[-1:]
    ):
        with temporary_folder(spark, "alerts") as snapshot_dir:
            alerts.write.mode("append").parquet(snapshot_dir)
            dashboard.refresh(
                spark.read.schema(alerts.schema).parquet(snapshot_dir), fingerprint
            )


def start_dashboard_refresh(
    spark: SparkSession,
    table: TableSink,
    folder: str,
    every_seconds: float | None = REFRESH_SECONDS,
) -> Stages:
    """Start a job that periodically checks for new alerts and republishes the dashboard.

    A file-backed table is read incrementally. A database table is reread in full whenever it
    changes, because its IDs may be committed out of order.
    """
    run = Run(f"{folder}/_checkpoint", every_seconds)
    if isinstance(table, AlertTable):
        return Stages(
            run,
            follow=partial(IncrementalDashboard(spark, folder).start, table.stream()),
        )

    def poll(batch_df: DataFrame, load_id: str) -> None:
        refresh_if_changed(table, Dashboard(spark, folder))

    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    return Stages(run, poll=partial(for_each_batch, rate_stream, poll))
