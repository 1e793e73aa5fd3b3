"""Mix sources according to target weights, producing shards that each reflect the overall mix.

Each document gets a pseudo-random sample key (the ``ticket`` column). A source's stream is its
documents in sample key order, repeated once per epoch and cut off where the cumulative size is
closest to the source's target. The stream is split into blocks, a splitting tree assigns each
source's blocks to shards, and the rows within each shard are put in pseudo-random order.

Planning uses only keys and sizes. A document's shard is derived from its sample key and two small
lookup tables, so the text is shuffled only once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txnwatch.llm.expressions import broadcast_if_small, word_count
from txnwatch.llm.splitting_tree import split_quotas
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.storage import materialize

_DIGIT_BITS = 12
_SAMPLE_KEY_BITS = 3 * _DIGIT_BITS

# A prime larger than any block count, so modular multiplication by it permutes a source's blocks.
_BLOCK_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``volume`` is the output size as a multiple of the corpus size. Each source contributes at most
    ``max_epochs`` times its own size. ``block_size`` is the mean size of a block.
    """

    volume: float = 1.5
    max_epochs: int = 2
    shards: int = 64
    block_size: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or min(self.max_epochs, self.shards, self.block_size) < 1:
            raise ValueError(
                "volume must not be negative, and the other sizes must be positive"
            )


def _source_key() -> Column:
    """Hash ``source``, including null, to a fixed-width join key."""
    return xxhash64("source").alias("source_key")


def _sample_key(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), "doc_id")
    return shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS).alias("ticket")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with one row per source in ``sources`` and shard block ranges in ``ranges``."""

    settings: MixSettings
    sources: DataFrame
    ranges: DataFrame

    def with_targets(self, documents: DataFrame) -> DataFrame:
        """Add the ``source_size`` and ``target`` of each document's source."""
        targets = self.sources.select("source_key", "source_size", "target")
        row = struct(documents.drop("source_size", "target")["*"]).alias("row")
        return (
            documents.select(row, _source_key())
            .join(broadcast_if_small(targets), "source_key")
            .select("row.*", "source_size", "target")
        )

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy of a document, with its ``epoch`` and ``shard``."""
        streams = self.sources.filter(col("blocks") > 0).select(
            "source_key", "end", "blocks"
        )
        row = struct(documents.drop("epoch", "shard")["*"]).alias("row")
        epochs = sequence(lit(0), lit(self.settings.max_epochs - 1))
        position = shiftleft(col("epoch").cast("long"), _SAMPLE_KEY_BITS) + col(
            "ticket"
        )
        block = floor(try_divide(position, "end") * col("blocks"))
        permuted_block = pmod(
            block * _BLOCK_STRIDE + pmod("source_key", "blocks"), "blocks"
        )
        copies = (
            documents.select(row, _source_key(), _sample_key(self.settings.seed))
            .join(broadcast_if_small(streams), "source_key")
            .withColumn("epoch", explode(epochs))
            .withColumn("block", when(position < col("end"), permuted_block))
            .withColumn("cell", _cell(col("block"), self.settings.shards))
        )
        return (
            copies.join(broadcast_if_small(self.ranges), ["source_key", "cell"])
            .filter(col("block").between(col("first"), col("last")))
            .select("row.*", "epoch", "shard")
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Rebalance the output of ``draw`` by shard and order each shard pseudo-randomly."""
        sort_key = xxhash64("doc_id", "epoch", lit(self.settings.seed))
        return (
            self.draw(documents)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", sort_key)
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> MixPlan:
    """Build a sampling plan for ``(doc_id, source)`` documents from ``(source, weight)`` rows.

    ``size`` defaults to the word count, and null sizes count as 0. Each source's sampled size is
    within half a document of its target. Null is treated as a regular source. Sources with zero
    size or no positive weight contribute nothing; if a source has several weights, the maximum is
    used. Rows with the same ``doc_id`` (including null) are sampled together. An empty corpus
    yields an empty mix. The plan is deterministic for given rows and seed, regardless of row order
    or partitioning.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    sizes = materialize(
        documents.select(_source_key(), _sample_key(settings.seed), size.alias("size"))
    )
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = materialize(
        source_sizes.join(weights, "source_key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    targets = weighted_sources.withColumn(
        "target", _compute_source_target(weighted_sources, settings)
    )
    num_blocks = least(
        ceil(col("target") / settings.block_size), lit(_BLOCK_STRIDE - 1)
    )
    sources = materialize(
        targets.join(
            _find_stream_cutoffs(sizes, targets), "source_key", "left"
        ).withColumn("blocks", when(col("end") > 0, num_blocks).otherwise(0))
    )
    return MixPlan(
        settings, sources, materialize(_assign_block_ranges(sources, settings))
    )


def assign_cyclic_weights(
    documents: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin by source name, nulls last."""
    sources = documents.select("source").distinct()
    ranked, _ = add_global_rank(sources, [asc_nulls_last("source")], "rank")
    weight_idx = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(array(*map(lit, weights)), weight_idx).alias("weight")
    )


def _compute_source_target(sources: DataFrame, settings: MixSettings) -> Column:
    """Allocate the total volume by weight, redistributing any excess over a source's cap.

    Uses water-filling: ``scale``, the target per unit of weight, increases until no additional
    source reaches its cap.
    """
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        capped_volume = F.sum(when(is_capped, cap).otherwise(0))
        remaining_volume = F.sum("source_size") * float(settings.volume) - capped_volume
        next_scale = sources.agg(
            try_divide(remaining_volume, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return least(cap, weight * scale)
        scale = next_scale


def _find_stream_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(source_key, end)``, the cutoff that brings each stream closest to its target size.

    The sample key that ends the last epoch is found by radix selection, as for a weighted median.
    Each pass orders only the per-digit totals, which avoids sorting a source's documents.
    """
    # Multiples of 0.5 are exact in a double, so each pass selects exactly one digit.
    rounded_target = floor(2 * col("target")) / 2
    full_epochs = floor(rounded_target / col("source_size"))
    search_state = targets.filter(col("target") > 0).select(
        "source_key",
        full_epochs.alias("epochs"),
        lit(0).cast("long").alias("prefix"),
        (rounded_target - full_epochs * col("source_size")).alias("missing"),
    )
    by_prefix = Window.partitionBy("source_key").orderBy("longer")
    for shift in reversed(range(0, _SAMPLE_KEY_BITS, _DIGIT_BITS)):
        search_state = (
            sizes.groupBy("source_key", shiftright("ticket", shift).alias("longer"))
            .agg(F.sum("size").alias("size"))
            .withColumn("prefix", shiftright("longer", _DIGIT_BITS))
            .join(search_state.drop("size"), ["source_key", "prefix"])
            .withColumn(
                "missing", col("missing") - F.sum("size").over(by_prefix) + col("size")
            )
            .filter((col("missing") >= 0) & (col("missing") < col("size")))
            .select(
                "source_key", "epochs", col("longer").alias("prefix"), "missing", "size"
            )
        )
    include_last = (2 * col("missing") >= col("size")).cast("long")
    end = shiftleft("epochs", _SAMPLE_KEY_BITS) + col("prefix") + include_last
    return search_state.select("source_key", end.alias("end"))


def _cell(block: Column, num_shards: int) -> Column:
    """Map a block to one of ``num_shards`` equal-width bins, so ranges can be equi-joined."""
    return call_function("div", block * num_shards, col("blocks"))


def _assign_block_ranges(sources: DataFrame, settings: MixSettings) -> DataFrame:
    quotas = sources.filter(col("blocks") > 0).select("source_key", "blocks")
    ranges = split_quotas(quotas, settings.shards, settings.seed).select(
        "source_key", "shard", "first", (col("first") + col("blocks") - 1).alias("last")
    )
    bins = sequence(
        *(_cell(col(bound), settings.shards) for bound in ("first", "last"))
    )
    return (
        ranges.join(quotas, "source_key")
        .withColumn("cell", explode(bins))
        .drop("blocks")
    )
