"""Unsupervised histogram-based outlier scores (HBOS) per type (Goldstein and Dengel, 2012)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    hour,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from txnwatch.models.features import amount_to_balance_ratio
from txnwatch.operators.transactions import deduplicate_transactions
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.schemas import KNOWN_TYPES
from txnwatch.storage import materialize

# Bin 0 is reserved for nulls and bin 1 for negative values.
_BINS_PER_FEATURE = 64

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def _log_bin(value: Column, unit: float) -> Column:
    """Assign a log-scale bin. Bin widths start at ``unit`` and double with each bin."""
    exponent = floor(least(log2(value / unit + 1), lit(_BINS_PER_FEATURE - 3)))
    return when(value >= 0, exponent + 2).when(value < 0, 1).otherwise(0)


def _feature_bins() -> dict[str, Column]:
    """Return a bin id column per feature, offset so that ids are unique across features."""
    bins = [
        _log_bin(col("amount"), unit=1),
        _log_bin(amount_to_balance_ratio(), unit=1e-4),
        _log_bin(col("old_balance_orig"), unit=1_000),
        _log_bin(col("old_balance_dest"), unit=1_000),
        coalesce(hour("event_time") + 2, lit(0)),
    ]
    return {
        f"bin_{i}": (bin_ + i * _BINS_PER_FEATURE).cast("int")
        for i, bin_ in enumerate(bins)
    }


def _compute_bin_scores_by_type(binned: DataFrame, bin_cols: list[str]) -> DataFrame:
    """Score each bin as ``log(max bin count / bin count)`` within its type and feature."""
    feature_window = Window.partitionBy("kind", floor(col("bin") / _BINS_PER_FEATURE))
    all_bins = sequence(lit(0), lit(len(bin_cols) * _BINS_PER_FEATURE - 1))
    return (
        binned.select("kind", explode(array(*bin_cols)).alias("bin"))
        .groupBy("kind", "bin")
        .count()
        .withColumn("surprise", log(F.max("count").over(feature_window) / col("count")))
        .groupBy("kind")
        .agg(map_from_entries(collect_list(struct("bin", "surprise"))).alias("seen"))
        .select(
            "kind",
            transform(all_bins, lambda bin_: col("seen")[bin_]).alias("surprise"),
        )
    )


def _is_in_top_percent(scored: DataFrame, percent: int) -> Column:
    """Flag exactly the top ``percent`` of rows, rounded up, breaking ties by smallest id.

    Prefiltering on a conservative approximate quantile leaves few rows to rank for the cutoff.
    """
    score = col("anomaly_score")
    transaction_id = col("transaction_id")
    lower_quantile = max(1 - percent / 100 - 10 / _QUANTILE_ACCURACY, 0.0)
    row_count, min_score = scored.agg(
        count("*"), percentile_approx(score, lower_quantile, _QUANTILE_ACCURACY)
    ).first()
    ranked, _ = add_global_rank(
        scored.filter(score >= min_score), [score.desc(), transaction_id], "place"
    )
    cutoff_row = ranked.filter(
        col("place") == math.ceil(row_count * percent / 100)
    ).first()
    if cutoff_row is None:
        return lit(False)
    is_included_tie = (score == cutoff_row["anomaly_score"]) & (
        transaction_id <= cutoff_row["transaction_id"]
    )
    return (score > cutoff_row["anomaly_score"]) | is_included_tie


def anomaly_scores(events: DataFrame, outlier_percent: int = 1) -> DataFrame:
    """Score each distinct transaction against its type and flag the top ``outlier_percent``.

    Unknown and misspelled types are too rare for histograms of their own, so they form one group.
    This also limits the broadcast lookup table to six rows.
    """
    type_group = when(col("txn_type").isin(*KNOWN_TYPES), col("txn_type")).otherwise("")
    bins = _feature_bins()
    binned = materialize(
        deduplicate_transactions(
            events.withColumns({"kind": type_group, **bins}), "is_fraud", "kind", *bins
        )
    )
    bin_scores = materialize(_compute_bin_scores_by_type(binned, list(bins)))
    score = sum(col("surprise")[col(bin_col)] for bin_col in bins)
    scored = binned.join(broadcast(bin_scores), "kind").select(
        "transaction_id", "is_fraud", score.alias("anomaly_score")
    )
    return scored.withColumn("is_outlier", _is_in_top_percent(scored, outlier_percent))
