"""Test shard lookup table balance and stability, and shard assignment on synthetic rows."""

from collections import Counter
from itertools import pairwise

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, table, with_conflicting_columns
from tests.rows import get_physical_plan
from txnwatch.llm.sharding import (
    ShardTable,
    assign_shards,
    repartition_by_shard,
    write_shards,
)
from txnwatch.llm.tables import DOCUMENTS


def test_slots_are_evenly_distributed_across_shards():
    slot_counts = Counter(ShardTable(range(100)).owners())
    assert len(slot_counts) == 100 and set(slot_counts.values()) == {655, 656}


def test_removing_shard_reassigns_few_other_slots():
    before, after = (
        ShardTable(shards).owners() for shards in (range(50), range(1, 50))
    )
    reassigned_count = sum(old not in (0, new) for old, new in zip(before, after))
    assert reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [([0], 100), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_shard_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assigns_rows_to_slot_owner_without_shuffle(spark):
    edge_cases = [
        (None, None),
        (None, ""),
        (7, prose(1, 100_000)),
        (7, "tie"),
        (7, "tie"),
    ]
    df = with_conflicting_columns(
        table(spark, DOCUMENTS, [*edge_cases, *enumerate("abcdef")])
    )
    shard_table = ShardTable([3, 5, 9], slots=101)
    sharded_df = assign_shards(df, shard_table)

    assert_same_rows(sharded_df.drop("shard"), df.drop("shard"))
    for slot, shard in sharded_df.selectExpr(
        "pmod(xxhash64(doc_id), 101)", "shard"
    ).collect():
        assert shard == shard_table.owners()[slot]
    plan = get_physical_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_scattered_duplicates_keep_shard_and_are_rarely_adjacent(spark):
    df = with_conflicting_columns(
        table(spark, DOCUMENTS, [(n // 2, "text") for n in range(1000)])
    )
    shard_table = ShardTable(range(2))
    repartitioned_df = repartition_by_shard(df, shard_table, scatter_repeats=True)

    assert_same_rows(repartitioned_df, assign_shards(df, shard_table))
    assert (
        sum(
            prev.doc_id == curr.doc_id
            for prev, curr in pairwise(repartitioned_df.collect())
        )
        < 10
    )


def test_write_shards_writes_all_rows_and_never_overwrites(spark, folder):
    df = documents(spark, map(str, range(400)))
    shard_table = ShardTable(range(4))
    write_shards(df, f"{folder}/shards", shard_table)
    assert_same_rows(
        spark.read.parquet(f"{folder}/shards"), assign_shards(df, shard_table)
    )
    with pytest.raises(FileExistsError):
        write_shards(df, f"{folder}/shards", shard_table)
