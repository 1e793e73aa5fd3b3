"""Adaptive salting of hot accounts across state partitions for the streaming pair rule.

The two rows of a pair join only if they use the same salt counts for their account and time bucket
(``cell``). A bucket's salt counts are therefore fixed by the first micro-batch that reaches it and
attached to the rows. An account that becomes hot is salted from the next new bucket onward,
without restarting the query.
"""

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, get, lit, when
from pyspark.sql.types import ArrayType, MapType

from txnwatch.config import DEFAULT_DELAY_SECONDS, DEFAULT_RULES, Rules
from txnwatch.functions.times import HOUR_MS, SECOND_MS
from txnwatch.operators.sketches import find_heavy_hitters
from txnwatch.operators.transactions import is_cash_out, is_outflow, is_transfer
from txnwatch.schemas import INT, LONG, TEXT, build_schema
from txnwatch.sinks.versions import VersionStore
from txnwatch.storage import read_text, write_text
from txnwatch.streaming.runtime import get_state_partition_count

# Salt counts for an account's transfers and cash-outs, for the buckets starting in each time range.
SALTING_PLAN_TYPE = ArrayType(
    build_schema({"from_ms": LONG, "to_ms": LONG, "receiver": INT, "sender": INT})
)

# Accounts below this share of their join side are never salted, which bounds the hot-account lists.
_MIN_HOT_ACCOUNT_SHARE = 0.005

# Each salt value on one join side replicates the account's buffered rows from the other side.
_MAX_STRIPES = 256
_MIN_ROWS_PER_STRIPE = 20

_INITIAL_STATE = {"until_ms": -(1 << 62), "accounts": {}}

# Maps each hot account to its number of salt values as receiver and as sender.
StripeCounts = dict[str, dict[str, int]]


class HotAccountTracker:
    """Detects hot accounts in the stream and persists their salting plans under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        delay_seconds: int = DEFAULT_DELAY_SECONDS,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._cell_ms = rules.cash_out_ms + 1
        self._memory_ms = 2 * self._cell_ms + delay_seconds * SECOND_MS + HOUR_MS

    def count_stripes(self, events: DataFrame) -> StripeCounts:
        """Compute salt counts proportional to each hot account's share. Scans all events once."""
        num_partitions = get_state_partition_count(self._spark)
        salt_counts = defaultdict(dict)
        join_keys_df = events.filter(is_outflow()).select(_join_account_columns())
        for role, account, row_count, role_total in find_heavy_hitters(
            join_keys_df, _MIN_HOT_ACCOUNT_SHARE
        ).collect():
            proportional_count = math.ceil(2 * num_partitions * row_count / role_total)
            if (
                num_salts := min(
                    proportional_count, row_count // _MIN_ROWS_PER_STRIPE, _MAX_STRIPES
                )
            ) > 1:
                salt_counts[account][role] = num_salts
        return salt_counts

    def mark(
        self,
        events: DataFrame,
        latest_ms: int,
        load_id: str,
        salt_counts: StripeCounts | None = None,
    ) -> DataFrame:
        """Add the ``spread`` column to a micro-batch of events up to ``latest_ms``.

        Retries get the same salting plan. Pass ``salt_counts`` to avoid another scan if
        ``count_stripes`` has already been run on the events.
        """
        folders = self._versions.folders()
        state = self._read(folders[-1]) if folders else _INITIAL_STATE
        # Cover the next time bucket too, since a transfer can also match there.
        until_ms = (latest_ms // self._cell_ms + 2) * self._cell_ms
        if until_ms > state["until_ms"]:
            salt_counts = (
                self.count_stripes(events) if salt_counts is None else salt_counts
            )
            state_json = json.dumps(self._extended(state, salt_counts, until_ms))
            folder = self._versions.publish(
                lambda version_dir: write_text(
                    self._spark, f"{version_dir}/spread.json", state_json
                ),
                load_id,
            )
            state = self._read(folder)
        plans_by_account = from_json(
            lit(json.dumps(state["accounts"])), MapType(TEXT, SALTING_PLAN_TYPE)
        )
        return events.withColumn(
            "spread", plans_by_account[coalesce(*_join_account_columns())]
        )

    def _read(self, folder: str) -> dict:
        return json.loads(read_text(self._spark, f"{folder}/spread.json"))

    def _extended(self, state: dict, salt_counts: StripeCounts, until_ms: int) -> dict:
        """Return the state with salt counts added for new time buckets and expired entries removed."""
        plans_by_account = defaultdict(list)
        new_range = {"from_ms": state["until_ms"], "to_ms": until_ms}
        for account, plan in state["accounts"].items():
            for entry in plan:
                if entry["to_ms"] > state["until_ms"] - self._memory_ms:
                    plans_by_account[account].append(entry)
        for account, counts_by_role in salt_counts.items():
            plans_by_account[account].append(new_range | counts_by_role)
        return {"until_ms": until_ms, "accounts": plans_by_account}


def _join_account_columns() -> list[Column]:
    return [
        when(is_cash_out(), col("name_orig")).alias("name_orig"),
        when(is_transfer(), col("name_dest")).alias("name_dest"),
    ]


def stripes(spread: Column, cell: Column) -> tuple[Column, Column]:
    """Look up the transfer and cash-out salt counts for time bucket ``cell`` in a row's ``spread``."""
    matching_entry = get(
        F.filter(spread, lambda entry: cell.between(entry.from_ms, entry.to_ms - 1)), 0
    )
    return coalesce(matching_entry.receiver, lit(1)), coalesce(
        matching_entry.sender, lit(1)
    )
