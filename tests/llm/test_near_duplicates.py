"""Test MinHash signatures and clusters against brute force on synthetic texts and edited copies."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, prose, table, with_conflicting_columns
from txnwatch.llm import darts
from txnwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from txnwatch.llm.tables import DOCUMENTS


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (left.total() + right.total() - intersection)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingles, labels = [count_shingles(text) for text in texts], list(range(len(texts)))
    sizes = [counts.total() for counts in shingles]
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 0.79 < sizes[a] / sizes[b] < 1.26:
            if jaccard(shingles[a], shingles[b]) >= 0.8:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", f"x{rng.random()}"])
    return " ".join(words)


@pytest.mark.parametrize(
    "one, other",
    [
        (prose(1, 300), prose(1, 200)),
        (prose(2, 20_000), apply_random_edits(prose(2, 20_000), 500, random.Random(0))),
        ("a b c d e " * 40, "a b c d e " * 13),
        ("so " * 1000, "so " * 700),
        ("short", "other"),
    ],
    ids=["start", "edits", "weights", "one heavy shingle", "disjoint"],
)
def test_signature_match_rate_approximates_jaccard_similarity(one, other):
    left, right = darts.compute_minhash_signatures(
        darts.WeightedShingleSets(pa.array([one, other]), 5), 4096
    )
    expected = jaccard(count_shingles(one), count_shingles(other))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [None, "", "two words", *(prose(seed, seed * 7) for seed in range(40))]
    batched = darts.compute_minhash_signatures(
        darts.WeightedShingleSets(pa.array(texts), 5), 64
    )
    for text, signature in zip(texts, batched):
        single = darts.compute_minhash_signatures(
            darts.WeightedShingleSets(pa.array([text], pa.string()), 5), 64
        )
        assert (single == signature).all()


def test_similarity_equals_weighted_jaccard_index(spark):
    rng = random.Random(1)
    pairs = [
        [" ".join(rng.choices("aAb", k=rng.randrange(30))) for _ in range(2)]
        for _ in range(900)
    ]
    df = spark.createDataFrame([*pairs, (None, "")], "one string, other string")
    for left, right, actual in df.select(
        "*", darts.similarity("one", "other", 5)
    ).collect():
        assert actual == jaccard(count_shingles(left), count_shingles(right))


def test_clusters_of_variants_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(5)
    variants = [
        apply_random_edits(prose(1, 150), rng.randint(1, 5), rng) for _ in range(200)
    ]
    boilerplate = [
        f"{prose(2, 80)} {prose(seed, rng.randint(8, 40))}" for seed in range(10, 160)
    ]
    chain = [
        " ".join(prose(3, 900).split()[start : start + 100])
        for start in range(0, 800, 10)
    ]
    texts = [
        *variants,
        *boilerplate,
        *chain,
        *[prose(4)] * 50,
        *map(prose, range(200, 230)),
    ]
    rng.shuffle(texts)
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = [row.text for row in DOCUMENTS.read(spark, sample_dir).collect()]
    assert_same_rows(
        near_duplicate_classes(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    retained = [
        (1, None),
        (3, long_text),
        (5, "Two words"),
        (8, f"{long_text[:9000]} {prose(2, 9000)}"),
    ]
    null_id_rows = [(None, "two words")] * 2
    duplicates = [
        (2, " \n"),
        (4, f"{long_text} and more"),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]

    def make_corpus(rows):
        return with_conflicting_columns(table(spark, DOCUMENTS, rows))

    assert_same_rows(
        drop_near_duplicates(make_corpus(duplicates + retained + null_id_rows)),
        make_corpus(retained + null_id_rows),
    )
