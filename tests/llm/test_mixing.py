"""Tests for the splitting tree's sampling distribution and for mixing synthetic sources."""

import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql.functions import avg, col, lit, stddev

from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import get_physical_plan
from txnwatch.llm import queries
from txnwatch.llm.mixing import MixSettings, plan_mix
from txnwatch.llm.splitting_tree import SOURCES_PER_GROUP, hypergeometric, split_quotas
from txnwatch.llm.tables import DOCUMENTS


def sample_hypergeometric(spark, num_samples: int, *params: int):
    param_cols = (lit(param).cast("long") for param in params)
    return spark.range(num_samples).select(
        hypergeometric(*param_cols, col("id")).alias("hits")
    )


@pytest.mark.parametrize(
    "total, marked, drawn", [(20, 7, 12), (10, 9, 5), (5, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    observed = dict(
        sample_hypergeometric(spark, 20_000, total, marked, drawn)
        .groupBy("hits")
        .count()
        .collect()
    )
    for hits in range(total + 1):
        ways = (
            comb(marked, hits) * comb(total - marked, drawn - hits)
            if hits <= drawn
            else 0
        )
        expected = ways / comb(total, drawn)
        assert observed.get(hits, 0) / 20_000 == pytest.approx(
            expected, abs=0.012 if ways else 0
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    stats = sample_hypergeometric(spark, 400, 10**6, 10**4, 500_000).agg(
        avg("hits"), stddev("hits")
    )
    assert stats.first()[:] == pytest.approx((5000, 49.7), abs=8)


@pytest.mark.parametrize(
    "sources, shards", [(5, 7), (SOURCES_PER_GROUP + 9, 2), (3, 1)]
)
def test_split_quotas_assigns_each_block_once_and_balances_shards(
    spark, sources, shards
):
    quotas = {key: 1 + key * 37 % 101 for key in range(sources)}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source_key long, blocks long"
    )
    assigned, totals = defaultdict(list), Counter()
    for row in split_quotas(quotas_df, shards, seed=3).collect():
        assigned[row.source_key] += range(row.first, row.first + row.blocks)
        totals[row.shard] += row.blocks
    assert {key: sorted(block_ids) for key, block_ids in assigned.items()} == {
        key: list(range(blocks)) for key, blocks in quotas.items()
    }
    assert sorted(totals) == list(range(shards))
    assert (
        max(totals.values()) - min(totals.values()) <= sources // SOURCES_PER_GROUP + 1
    )


def test_mix_meets_targets_in_every_shard_and_is_deterministic(spark):
    rng = random.Random(2)
    sources = ["hot"] * 3000 + [None] * 900 + ["small"] * 50 + ["unweighted"] * 50
    rows = [
        (n, "w " * rng.randint(0, 20), None, source) for n, source in enumerate(sources)
    ]
    rows += [(-1, None, None, "silent"), *[(None, "w w", None, "small")] * 2]
    corpus = with_conflicting_columns(table(spark, DOCUMENTS, rows))
    weights = spark.createDataFrame(
        [
            ("hot", 1.0),
            ("hot", 0.5),
            (None, 1.0),
            ("small", 8.0),
            ("silent", 1.0),
            ("absent", 1.0),
        ],
        "source string, weight double",
    )
    settings = MixSettings(volume=0.75, shards=3, block_size=100)
    mixed = plan_mix(corpus, weights, settings).mix(corpus)
    assert sorted(mixed.columns) == sorted(corpus.columns)
    assert get_physical_plan(mixed).count("Exchange hashpartitioning") == 1

    sizes = Counter()
    sampled = Counter()
    by_shard = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    for row in (result := mixed.collect()):
        sampled[row.source] += len(row.text.split())
        by_shard[row.source, row.shard] += len(row.text.split())
    target = (0.75 * sizes.total() - 2 * sizes["small"]) / 2
    assert sampled == pytest.approx(
        {"hot": target, None: target, "small": 2 * sizes["small"]}, abs=10
    )
    assert all(
        by_shard["hot", shard] == pytest.approx(target / 3, rel=0.3)
        for shard in range(3)
    )
    copies = Counter(
        (row.doc_id, row.epoch) for row in result if row.doc_id is not None
    )
    assert set(copies.values()) == {1} and {epoch for _, epoch in copies} == {0, 1}

    repartitioned = corpus.repartition(5)
    assert_same_rows(
        plan_mix(repartitioned, weights, settings).mix(repartitioned), result
    )


def test_each_sample_source_is_within_half_a_document_of_target(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    for _, group in mix.groupby("source"):
        assert (
            abs(group["taken"].sum() - group["target"].iloc[0])
            <= group["size"].max() / 2
        )
