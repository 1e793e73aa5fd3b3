"""Streaming fraud detector: reads the transaction topic, and writes alerts and metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from txnwatch.config import DEFAULT_DELAY_SECONDS, DEFAULT_RULES, Rules
from txnwatch.operators.checked import Checked
from txnwatch.operators.messages import decode_transactions
from txnwatch.operators.rules import WindowRule, with_detected_at, build_window_rules
from txnwatch.operators.tracing import RULE_INPUT_COLUMNS
from txnwatch.sinks.outputs import Outputs
from txnwatch.sinks.quarantine import Quarantine
from txnwatch.sources.tables import create_file_stream_reader
from txnwatch.streaming.ordering import EventTimeSorter, Slicing
from txnwatch.streaming.rules import (
    all_alerts,
    compute_minute_metrics,
    with_event_time_watermark,
)
from txnwatch.streaming.runtime import Run, Stages, append_to_files, fan_out
from txnwatch.streaming.screening import WindowPrefilter, windows_column
from txnwatch.streaming.spread import HotAccountTracker

# Every micro-batch is checkpointed, so this also bounds the work reprocessed after a restart.
DEFAULT_TRIGGER_SECONDS = 10
MAX_TRIGGER_SECONDS = 60


@dataclass(frozen=True)
class Detector:
    """Applies the four rules and the per-minute metric to a stream of topic messages.

    It runs the same three stages at any data volume, each with its own checkpoint:

    1. ``decode`` reads each message once and stages it as Parquet next to the checkpoint. Spark
       reads a source once per query branch, and the rules, metric and quarantine total seven.
    2. ``order`` sorts the staged rows by event time, and flags hot accounts and windows that
       cannot trigger an alert.
    3. ``detect`` processes the sorted rows one slice at a time and writes to the sinks.
    """

    messages: DataFrame
    outputs: Outputs
    checkpoint: str
    rules: Rules = DEFAULT_RULES
    delay_seconds: int = DEFAULT_DELAY_SECONDS
    slicing: Slicing = Slicing()

    def __post_init__(self) -> None:
        if self.delay_seconds <= 0:
            raise ValueError(
                "the delay must be positive, as one instant can fill several slices"
            )

    def run_available(self) -> Stages:
        """Process all available messages as a single backlog, then stop."""
        return self._stages(Run(self.checkpoint))

    def start(self, every_seconds: float = DEFAULT_TRIGGER_SECONDS) -> Stages:
        """Process all available messages as a single backlog, then run indefinitely.

        Late events are excluded from windows that have closed, and written to ``late_events``.
        """
        if every_seconds > MAX_TRIGGER_SECONDS:
            raise ValueError(
                f"progress must be saved every {MAX_TRIGGER_SECONDS} s or sooner"
            )
        Stages(Run(self.checkpoint), decode=self._decode)
        return self._stages(Run(self.checkpoint, every_seconds))

    def _stages(self, run: Run) -> Stages:
        return Stages(run, decode=self._decode, order=self._order, detect=self._detect)

    @cached_property
    def _decoded(self) -> Checked:
        return decode_transactions(self.messages)

    @cached_property
    def _ordered(self) -> EventTimeSorter:
        spark = self.messages.sparkSession
        checkpoint_dir = self.checkpoint
        decoded_df = (
            create_file_stream_reader(spark)
            .schema(self._decoded.rows.schema)
            .parquet(f"{checkpoint_dir}/decoded")
        )
        hot_accounts = HotAccountTracker(
            spark, f"{checkpoint_dir}/hot_accounts", self.rules, self.delay_seconds
        )
        late_events = self.outputs.late_events
        delay_seconds = self.delay_seconds
        prefilter = WindowPrefilter(
            build_window_rules(self.rules), col("reason").isNull()
        )
        return EventTimeSorter(
            decoded_df,
            f"{checkpoint_dir}/ordered",
            late_events,
            self.slicing,
            hot_accounts,
            delay_seconds,
            prefilter,
        )

    def _decode(self, run: Run) -> StreamingQuery:
        return append_to_files(self._decoded.rows, f"{self.checkpoint}/decoded", run)

    def _order(self, run: Run) -> StreamingQuery:
        return self._ordered.start(run)

    def _detect(self, run: Run) -> StreamingQuery:
        validated = self._decoded.over(self._ordered.stream())
        outputs = self.outputs
        window_columns = map(windows_column, build_window_rules(self.rules))
        events = with_event_time_watermark(
            validated.accepted_with("spread", *window_columns), self.delay_seconds
        )
        alerts = with_detected_at(all_alerts(events, self.rules))
        routes = [
            (alerts, [outputs.store_alerts, outputs.publish_alerts]),
            (compute_minute_metrics(events), [outputs.store_metrics]),
            (validated.rejected, [outputs.bad_input.add]),
        ]
        return fan_out(routes, run)


class RuleStream:
    """Applies stateful rules to decoded events and writes the alerts to a directory.

    Events are sorted and sliced as in ``Detector``. ``rule`` is a function from
    ``streaming.rules``. Set ``pairs`` if it includes the pair rule, to salt hot accounts.
    ``windows`` lists window rules it includes, with matching thresholds, so that windows that
    cannot trigger an alert use no state. ``looks_at`` selects the events that can contribute to
    an alert; the rest still advance the watermark, but are not sorted and reread.
    """

    def __init__(
        self,
        events: DataFrame,
        rule: Callable[[DataFrame], DataFrame],
        folder: str,
        pairs: bool = True,
        slicing: Slicing = Slicing(),
        windows: Sequence[WindowRule] = (),
        looks_at: Column | None = None,
    ):
        hot_accounts = (
            HotAccountTracker(events.sparkSession, f"{folder}/hot_accounts")
            if pairs
            else None
        )
        input_df = events.select(
            "transaction_id", *(n for n in RULE_INPUT_COLUMNS if n in events.columns)
        )
        late_events = Quarantine(events.sparkSession, f"{folder}/late_events")
        prefilter = WindowPrefilter(windows, lit(True)) if windows else None
        ordered_dir = f"{folder}/ordered"
        self._ordered = EventTimeSorter(
            input_df,
            ordered_dir,
            late_events,
            slicing,
            hot_accounts,
            screen=prefilter,
            looks_at=looks_at,
        )
        self._alerts = rule(with_event_time_watermark(self._ordered.stream()))
        self._path = f"{folder}/alerts"

    def start(self, run: Run) -> Stages:
        detect = partial(append_to_files, self._alerts, self._path)
        return Stages(run, order=self._ordered.start, detect=detect)

    def read(self) -> DataFrame:
        return self._alerts.sparkSession.read.schema(self._alerts.schema).parquet(
            self._path
        )
