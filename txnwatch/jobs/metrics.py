"""Jobs that incrementally update the stored metrics and account sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txnwatch.operators.metrics import (
    merge_with_stored_metrics,
    compute_minute_metrics,
    get_latest_metrics,
)
from txnwatch.operators.sketches import (
    estimate_active_accounts,
    build_hourly_account_sketches,
)
from txnwatch.schemas import METRIC_COLUMNS
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.tables import AppendTable
from txnwatch.storage import materialize


def merge_late_metrics(events: DataFrame, outputs: Outputs, load_id: str) -> DataFrame:
    """Upsert a batch's metrics, idempotently per load id, and return the current metric table.

    An existing minute gets a new row with the combined totals, which supersedes the old one, so
    only the batch's days are read and only its minutes are written. ``action`` indicates whether
    this load inserted, updated or kept each current row.
    """
    batch_metrics = materialize(compute_minute_metrics(events))
    day = col("window_start").cast("date")
    first_day, last_day = (
        batch_metrics.agg(agg_fn(day)).scalar() for agg_fn in (F.min, F.max)
    )
    stored_metrics = outputs.metric_table.read().filter(
        col("window_day").between(first_day, last_day)
    )
    outputs.store_metrics(
        materialize(merge_with_stored_metrics(batch_metrics, stored_metrics)), load_id
    )

    action = (
        when(col("load_id") != load_id, "kept")
        .when(col("writes") > 1, "updated")
        .otherwise("inserted")
    )
    latest_metrics = get_latest_metrics(outputs.metric_table.read())
    return latest_metrics.select(*METRIC_COLUMNS, action.alias("action"))


def update_account_sketches(events: DataFrame, path: str, load_id: str) -> DataFrame:
    """Append a batch's hourly sketches, and estimate active accounts from all stored sketches."""
    sketches = build_hourly_account_sketches(events)
    table = AppendTable(events.sparkSession, path, sketches.schema)
    table.append(sketches, load_id)
    return estimate_active_accounts(table.read())
