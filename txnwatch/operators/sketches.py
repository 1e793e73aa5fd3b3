"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from txnwatch.config import DEFAULT_RULES, Rules
from txnwatch.functions.columns import explode_structs, record
from txnwatch.functions.times import DAY_MS, HOUR_MS, truncate_time
from txnwatch.operators.metrics import period_columns
from txnwatch.schemas import LONG, TEXT, build_schema

HEAVY_HITTER_SCHEMA = build_schema(
    {"role": TEXT, "account": TEXT, "estimated_rows": LONG, "role_rows": LONG}
)

# 2^14 registers give a standard error of 0.8% in about 16 KB.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks n items has an error of at most factor * row count / n.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5

# Caps the number of partial sketches per group (one per task), since a single task merges them.
_MAX_SKETCH_TASKS = 8_192


def build_hourly_account_sketches(events: DataFrame) -> DataFrame:
    """Build the row count and HyperLogLog sketches of senders and receivers per event hour."""

    def hll_sketch(account_col: str) -> Column:
        # Hash the account first, because the sketch ignores empty strings.
        account_hash = when(col(account_col).isNotNull(), xxhash64(account_col))
        return hll_sketch_agg(account_hash, _HLL_LG_CONFIG_K)

    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(truncate_time("event_time", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("txn_count"),
            hll_sketch("name_orig").alias("senders"),
            hll_sketch("name_dest").alias("receivers"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per hour, per day and overall from hourly sketches.

    An hour may have several sketches, for example one per load.
    """
    roles = ("senders", "receivers")
    return (
        sketches.withColumn("day", truncate_time("hour", DAY_MS))
        .rollup("day", "hour")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            *(hll_sketch_estimate(hll_union_agg(role)).alias(role) for role in roles),
        )
        .select(*period_columns(), "txn_count", *roles)
    )


def estimate_amount_quantiles(
    events: DataFrame,
    per_milles: Sequence[int] = (500, 900, 950, 990, 999),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate amount quantiles per transaction type, with the exact count above the threshold."""
    amount = col("amount")
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles = explode_structs(
        record(per_mille=per_mille, amount=col("estimates")[index])
        for index, per_mille in enumerate(per_milles)
    )
    return (
        events.filter(amount.isNotNull())
        .coalesce(_MAX_SKETCH_TASKS)
        .groupBy("txn_type")
        .agg(
            count("*").alias("txn_count"),
            count_if(amount > rules.amount_threshold).alias("above_threshold"),
            percentile_approx(amount, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", quantiles)
        .select("txn_type", "per_mille", "txn_count", "above_threshold", "amount")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find senders and receivers with at least ``min_share`` of their role's rows.

    Supports streaming. Keeps one frequent-items sketch per role. Counts are never underestimated,
    so no heavy hitter is missed, and are overestimated by at most ``max_error`` times the role's
    row count.
    """
    if not 0 < 2 * max_error < min_share <= 1:
        raise ValueError("the error must be positive and less than half of the share")
    role_accounts = explode_structs(
        record(role=role, account=col(column))
        for role, column in (("sender", "name_orig"), ("receiver", "name_dest"))
    )
    k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    top_k = call_function(
        "approx_top_k", col("account"), lit(k), lit(max_items_tracked)
    )
    return (
        events.select(role_accounts)
        .filter(col("account").isNotNull())
        .coalesce(_MAX_SKETCH_TASKS)
        .groupBy("role")
        .agg(top_k.alias("top"), count("*").alias("role_rows"))
        .select("role", inline("top").alias("account", "estimated_rows"), "role_rows")
        .filter(col("estimated_rows") / col("role_rows") >= min_share)
    )
