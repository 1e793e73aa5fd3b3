"""Allocation of block quotas to shards using multivariate hypergeometric sampling.

The lower half of a shard range samples its share of the blocks without replacement, and the upper
half receives the remainder. Both halves are bisected recursively until each range is one shard.
The per-source counts have exactly the same distribution as a random permutation of all blocks,
but only counts are processed, never individual blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from txnwatch.functions.columns import explode_structs, evaluate_once, record
from txnwatch.llm.expressions import let, hash_uniform

# Each source group is one row. Larger inputs are split into several groups, each with its own tree.
SOURCES_PER_GROUP = 512

# Beyond this many standard deviations from the mean, probabilities are below double precision.
_TAIL_CUTOFF = 10


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    Uses weighted reservoir sampling over the possible counts in ascending order. Each count is
    selected with its share of the cumulative probability, computed from the ratio of successive
    probabilities.
    """
    mean = coalesce(try_divide(successes, population), lit(0.0)) * draws
    max_deviation = _TAIL_CUTOFF * (
        sqrt(least(successes, population - successes, draws, population - draws)) / 2
        + 1
    )
    min_k = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_k = least(successes, draws, ceil(mean + max_deviation))

    def update_sample(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return record(
            pick=when(hash_uniform(seed, k) < acc.share, k).otherwise(acc.pick),
            share=let(acc.share * pmf_ratio, lambda odds: odds / (1 + odds)),
        )

    return aggregate(
        sequence(min_k, max_k), record(pick=min_k, share=1.0), update_sample
    ).pick


def _sample_lower_half(seed: int) -> Column:
    """Sample the block count that each source in the group sends to shards ``[low, middle)``."""
    total = aggregate(
        "quotas.blocks", lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    width = col("high") - col("low")
    lower_width = col("middle") - col("low")
    sample_size = call_function("div", total * lower_width, width)

    def sample_source(acc: Column, quota: Column) -> Column:
        source_seed = xxhash64(lit(seed), "low", "high", quota.source_key)
        return let(
            hypergeometric(acc.total, quota.blocks, acc.wanted, source_seed),
            lambda num_sampled: record(
                total=acc.total - quota.blocks,
                wanted=acc.wanted - num_sampled,
                drawn=array_append(acc.drawn, num_sampled),
            ),
        )

    initial_state = record(
        total=total, wanted=sample_size, drawn=array().cast("array<long>")
    )
    return aggregate("quotas", initial_state, sample_source).drawn


def _bisect_shard_ranges(shard_ranges: DataFrame, seed: int) -> DataFrame:
    def lower_quota(quota: Column, num_sampled: Column) -> Column:
        return record(
            source_key=quota.source_key, first=quota.first, blocks=num_sampled
        )

    def upper_quota(quota: Column, num_sampled: Column) -> Column:
        return record(
            source_key=quota.source_key,
            first=quota.first + num_sampled,
            blocks=quota.blocks - num_sampled,
        )

    halves = explode_structs(
        record(
            low=col(low), high=col(high), quotas=zip_with("quotas", "drawn", quota_fn)
        )
        for low, high, quota_fn in (
            ("low", "middle", lower_quota),
            ("middle", "high", upper_quota),
        )
    )
    return (
        shard_ranges.withColumn("middle", shiftright(col("low") + col("high"), 1))
        .withColumn("drawn", evaluate_once(_sample_lower_half(seed)))
        .select(halves)
        .filter(col("low") < col("high"))
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split materialized ``(source_key, blocks)`` into ``(source_key, shard, first, blocks)`` ranges.

    Each source's ranges are disjoint and cover its quota exactly. The totals of any two shards
    differ by at most one block per source group.
    """
    num_groups = quotas.count() // SOURCES_PER_GROUP + 1
    quota = struct("source_key", lit(0).cast("long").alias("first"), "blocks")
    shard_ranges = (
        quotas.groupBy(pmod("source_key", lit(num_groups)))
        .agg(sort_array(collect_list(quota)).alias("quotas"))
        .select(lit(0).alias("low"), lit(num_shards).alias("high"), "quotas")
    )
    for _ in range((num_shards - 1).bit_length()):
        shard_ranges = _bisect_shard_ranges(shard_ranges, seed)
    return shard_ranges.select(col("low").alias("shard"), inline("quotas")).filter(
        col("blocks") > 0
    )
