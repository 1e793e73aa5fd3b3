"""Detect drift in the amount distribution that thresholds and models were tuned on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, unix_date

from txnwatch.functions.columns import all_not_null, label_by_range

# Upper bin edges are 1, 2 and 5 times each power of ten from 10 to 1,000,000; the last bin is unbounded.
AMOUNT_BIN_EDGES = tuple(
    multiplier * 10**power for power in range(1, 7) for multiplier in (1, 2, 5)
)

# Conventional population stability index (PSI) thresholds; anything lower is stable.
PSI_THRESHOLDS = {"shifting": 0.1, "shifted": 0.25}


def compute_amount_drift(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute amount drift per day and transaction type against the preceding ``baseline_days``.

    Unknown and null types are included. ``psi`` is the population stability index, smoothed by
    adding 0.5 to each bin count so that empty bins do not make it infinite. Days without a
    baseline are omitted.
    """
    bin_index = sum((col("amount") > edge).cast("int") for edge in AMOUNT_BIN_EDGES)
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    count_columns = ["txn_count", *(f"bin_{index}" for index in bins)]
    baseline_window = (
        Window.partitionBy("txn_type")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )

    def compute_psi_term(index: int) -> Column:
        actual, expected = (
            (col(f"{prefix}bin_{index}") + 0.5)
            / (col(f"{prefix}txn_count") + len(bins) / 2)
            for prefix in ("", "baseline_")
        )
        return (actual - expected) * log(actual / expected)

    return (
        events.filter(all_not_null("amount", "event_time"))
        .select(
            col("event_time").cast("date").alias("event_day"),
            "txn_type",
            bin_index.alias("bin"),
        )
        .groupBy("event_day", "txn_type")
        .agg(
            count("*").alias("txn_count"),
            *(count_if(col("bin") == index).alias(f"bin_{index}") for index in bins),
        )
        .withColumns(
            {
                f"baseline_{name}": F.sum(name).over(baseline_window)
                for name in count_columns
            }
        )
        .filter(col("baseline_txn_count") > 0)
        .withColumn("psi", sum(map(compute_psi_term, bins)))
        .select("event_day", "txn_type", "txn_count", "baseline_txn_count", "psi")
        .withColumn("drift", label_by_range(col("psi"), "stable", **PSI_THRESHOLDS))
    )
