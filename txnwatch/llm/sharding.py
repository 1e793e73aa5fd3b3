"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Slot counts differ by at most one between shards, and adding or removing a shard moves few rows
between the others. A row's shard depends only on its key, not on other rows, so a corpus can be
sharded incrementally.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from txnwatch.llm.expressions import constant
from txnwatch.storage import write_atomically

# Limits the size of the broadcast lookup table, which holds two integers per slot.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """Maglev lookup table with shard ids and a prime slot count, ideally 100 or more per shard.

    When adding or removing shards, keep ``slots`` and the ids of the remaining shards unchanged.
    """

    shards: Sequence[int] = range(256)
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not 2 <= self.slots <= MAX_SLOTS or not _is_prime(self.slots):
            raise ValueError(f"slots must be a prime number up to {MAX_SLOTS}")
        if not 0 < len(set(self.shards)) == len(self.shards) <= self.slots:
            raise ValueError(
                "shards must be distinct, at least one, and no more than the slots"
            )

    def owners(self) -> list[int]:
        """Return each slot's shard, assigning shards round-robin to their preferred free slot."""
        slot_to_shard: dict[int, int] = {}
        round_robin = cycle(
            [(shard, self._preferences(shard)) for shard in sorted(self.shards)]
        )
        for shard, preferences in islice(round_robin, self.slots):
            slot_to_shard[
                next(slot for slot in preferences if slot not in slot_to_shard)
            ] = shard
        return [slot_to_shard[slot] for slot in range(self.slots)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        owners = constant(self.owners(), "array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "shard")
        )

    def _preferences(self, shard: int) -> Iterator[int]:
        """Return the shard's slot permutation. Any stride visits all slots, as the count is prime."""
        digest = int.from_bytes(blake2b(str(shard).encode(), digest_size=16).digest())
        quotient, offset = divmod(digest, self.slots)
        return (
            position % self.slots
            for position in count(offset, quotient % (self.slots - 1) + 1)
        )


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, isqrt(number) + 1))


def assign_shards(
    df: DataFrame, table: ShardTable = ShardTable(), keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a ``shard`` column using one hash and a broadcast lookup, without a shuffle.

    Rows with equal keys, including nulls, get the same shard, and duplicate rows are preserved. An
    existing ``shard`` column is replaced. Empty input returns an empty result.
    """
    slot = pmod(xxhash64(*keys), lit(table.slots)).cast("int")
    return (
        df.select(struct(df.drop("shard")["*"]).alias("row"), slot.alias("slot"))
        .join(broadcast(table.to_frame(df.sparkSession)), "slot")
        .select("row.*", "shard")
    )


def repartition_by_shard(
    df: DataFrame,
    table: ShardTable = ShardTable(),
    keys: Sequence[str] = ("doc_id",),
    scatter_repeats: bool = False,
) -> DataFrame:
    """Apply ``assign_shards``, repartition by shard, and sort each shard in pseudo-random order.

    The order depends only on the keys, so rows with equal keys are adjacent. With
    ``scatter_repeats`` it also depends on each row's input position, which spreads them out.
    A skewed shard that a hot key makes too large for one task is split across several.
    """
    salt_cols = [monotonically_increasing_id()] if scatter_repeats else []
    return (
        assign_shards(df, table, keys)
        .select(
            struct("*").alias("row"),
            "shard",
            xxhash64(*keys, *salt_cols).alias("order"),
        )
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "order")
        .select("row.*")
    )


def write_shards(
    df: DataFrame,
    path: str,
    table: ShardTable = ShardTable(),
    keys: Sequence[str] = ("doc_id",),
) -> None:
    """Atomically write a new Parquet table partitioned by shard."""
    writer = repartition_by_shard(df, table, keys).write.partitionBy("shard")
    write_atomically(df.sparkSession, path, writer.parquet)
