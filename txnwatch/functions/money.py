"""Exact aggregates over stored decimal amounts and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, when

# Absolute tolerance (inclusive) for comparing balances stored as doubles.
HALF_CENT = 0.005


def exact_sum(amount: Column | str) -> Column:
    return F.sum(amount).cast("decimal(25,2)")


def mean_to_tenths(value: Column | str, count: Column) -> Column:
    """Divide a decimal column's sum by ``count``, rounding half away from zero to one decimal.

    ``round(avg(x), 1)`` would round twice, since ``avg`` keeps only six decimals: a mean of
    85.0499996 would become 85.1. Integer division of the exact sum avoids that.
    """
    total = F.sum(value)
    count = nullif(count, lit(0))
    tenths = call_function("div", F.abs(total) * 20 + count, count * 2)
    signed_tenths = when(total < 0, -tenths).otherwise(tenths)
    return (signed_tenths.cast("decimal(18,0)") / 10).cast("decimal(5,1)")
