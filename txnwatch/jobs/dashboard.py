"""Dashboard panels, stored as small tables that any front end can render."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructField

from txnwatch.functions.columns import explode_structs, record
from txnwatch.operators import reports
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.schemas import TEXT, TIME
from txnwatch.session import cached, run_concurrently
from txnwatch.sinks.versions import VersionStore

# Derived from ``reports.aggregate_alerts_by_minute``. The headline has four panels, one per metric.
AGGREGATE_PANELS = {
    "headline": reports.headline,
    "alerts_by_rule": reports.alerts_by_rule,
    "avg_risk_by_rule": reports.avg_risk_by_rule,
    "alerts_over_time": reports.alerts_over_time,
}
PANELS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    **AGGREGATE_PANELS,
    "top_flagged_accounts": reports.top_flagged_accounts,
    "recent_alerts": reports.recent_alerts,
}

# For each stored table, maps the displayed columns to their (panel number, label).
LABELS = {
    "headline": {
        "total_alerts": (1, "Total Alerts"),
        "total_amount": (7, "Total Amount"),
        "high_amount_alerts": (8, "High Amount"),
        "drain_account_alerts": (9, "Drain Account"),
    },
    "alerts_by_rule": {"rule_triggered": (2, "Rule"), "alert_count": (2, "Count")},
    "avg_risk_by_rule": {"rule_triggered": (3, "Rule"), "avg_risk": (3, "Avg Risk")},
    "alerts_over_time": {
        "detected_minute": (4, "time"),
        "rule_triggered": (4, "rule_triggered"),
        "alert_count": (4, "alerts"),
    },
    "top_flagged_accounts": {
        "account_orig": (5, "Account"),
        "alert_count": (5, "Alerts"),
        "total_amount": (5, "Total Amount"),
        "max_risk": (5, "Max Risk"),
    },
    "recent_alerts": {
        "detected_at": (6, "Time"),
        "rule_triggered": (6, "Rule"),
        "account_orig": (6, "From"),
        "account_dest": (6, "To"),
        "txn_type": (6, "Type"),
        "amount": (6, "Amount"),
        "risk_score": (6, "Risk"),
    },
}

# Sort keys for the multi-row tables that have no ``place`` column.
_PANEL_SORT_KEYS = {
    "alerts_by_rule": ["rule_triggered"],
    "alerts_over_time": ["detected_minute", "rule_triggered"],
}
_CELL_TYPES = {
    "text_value": TEXT,
    "number_value": DecimalType(25, 2),
    "time_value": TIME,
}


class Dashboard(VersionStore):
    """Versioned panel store in which each refresh replaces all panels atomically.

    Displayed columns carry their ``panel`` and ``label`` as column metadata.
    """

    def refresh(self, alerts: DataFrame, load_id: str | None = None) -> None:
        """Compute every panel from ``alerts``, in three scans.

        A file-backed DataFrame lists its files once, so all panels see the same snapshot of the
        table even while the detector appends to it.
        """
        with cached(reports.aggregate_alerts_by_minute(alerts)) as minute_aggregates:
            inputs = {
                name: minute_aggregates if name in AGGREGATE_PANELS else alerts
                for name in PANELS
            }
            self.show({name: PANELS[name](df) for name, df in inputs.items()}, load_id)

    def show(self, panels: Mapping[str, DataFrame], load_id: str | None = None) -> None:
        """Publish the panels as one version."""

        def write_panel(version_dir: str, name: str) -> None:
            df = panels[name]
            for column, (panel, label) in LABELS[name].items():
                df = df.withMetadata(column, {"panel": panel, "label": label})
            df.write.parquet(f"{version_dir}/{name}")

        def write_panels(version_dir: str) -> None:
            run_concurrently(
                self.spark, (partial(write_panel, version_dir, name) for name in PANELS)
            )

        self.publish(write_panels, load_id)

    def panel(self, name: str, version: str | None = None) -> DataFrame:
        """Read one panel table. Pass the same version for consistent reads across tables."""
        return self.spark.read.parquet(f"{version or self.latest()}/{name}")

    def cells(self, version: str | None = None) -> DataFrame:
        """Unpivot all panels to ``panel``, ``place``, ``label`` and one value column per type."""
        version = version or self.latest()
        return reduce(
            DataFrame.union,
            (_unpivot_panel(name, self.panel(name, version)) for name in PANELS),
        )


def _unpivot_panel(name: str, df: DataFrame) -> DataFrame:
    def build_cell(column: StructField) -> Column:
        target_col = {TEXT: "text_value", TIME: "time_value"}.get(
            column.dataType, "number_value"
        )
        values = {
            value_col: lit(col(column.name) if value_col == target_col else None).cast(
                data_type
            )
            for value_col, data_type in _CELL_TYPES.items()
        }
        panel = column.metadata["panel"]
        label = column.metadata["label"]
        return record(panel=panel, place=rank.cast("long"), label=label, **values)

    if name in _PANEL_SORT_KEYS:
        df, _ = add_global_rank(df, _PANEL_SORT_KEYS[name], "place")
    rank = col("place") if "place" in df.columns else lit(1)
    return df.select(
        explode_structs(build_cell(field) for field in df.schema if field.metadata)
    )
