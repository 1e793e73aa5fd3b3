"""Tests that compare the prefix-filtered join with a brute-force search on synthetic texts."""

import random
from math import ceil

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from txnwatch.llm.decontamination import (
    OverlapSettings,
    compute_contamination,
    drop_contaminated,
    find_occurrences,
)
from txnwatch.llm.tables import BENCHMARK, DOCUMENTS


def brute_force_occurrences(
    texts: list[str], items: list[str], settings: OverlapSettings
) -> set[tuple]:
    occurrences = set()
    for item_id, item in enumerate(map(str.split, items)):
        length = min(len(item), settings.window_words)
        min_matches = ceil(round(length * settings.min_containment, 9))
        for window in (
            item[n : n + length] for n in range(len(item) - length + 1) if item
        ):
            for doc_id, words in enumerate(map(str.split, texts)):
                for start in range(len(words) - length + 1):
                    if (
                        sum(a == b for a, b in zip(window, words[start:]))
                        >= min_matches
                    ):
                        occurrences.add((doc_id, item_id, start, start + length))
    return occurrences


@pytest.mark.parametrize(
    "settings",
    [
        OverlapSettings(window_words=5),
        OverlapSettings(window_words=8, min_containment=0.75),
        OverlapSettings(window_words=4, shingle_words=2, broadcast_bytes=3_000),
    ],
)
def test_occurrences_match_brute_force(spark, settings):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aaabbcd", k=rng.randrange(40))) for _ in range(60)]
    items = [" ".join(rng.choices("aaabbcd", k=length)) for length in range(14)]
    benchmark = table(spark, BENCHMARK, enumerate(items))
    occurrences = find_occurrences(documents(spark, texts), benchmark, settings)
    assert_same_rows(occurrences, brute_force_occurrences(texts, items, settings))


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    item = prose(1, 15)
    rows = [
        (0, None),
        (1, ""),
        (2, f"{prose(2, 200_000)} {item}"),
        *[(3, f"{item}. And: {item}")] * 2,
        *[(4, " ".join(item.split()[:9]))] * 2,
        (None, item),
    ]
    corpus = with_conflicting_columns(table(spark, DOCUMENTS, rows))
    benchmark = with_conflicting_columns(
        table(spark, BENCHMARK, [(7, item), (None, item), (8, "?!")])
    )

    report = collect_by_id(compute_contamination(corpus, benchmark))
    assert report[0][1:] == report[1][1:] == (0, 0, [], [], False)
    assert report[2][1:] == (200_015, 15, [7], [(200_000, 200_015)], True)
    assert report[3][1:] == (31, 30, [7], [(0, 15), (16, 31)], True)
    assert report[None].contaminated and not report[4].contaminated
    assert_same_rows(
        drop_contaminated(corpus, benchmark), corpus.filter("doc_id IN (0, 1, 4)")
    )


def test_empty_benchmark_drops_no_documents(spark):
    corpus = documents(spark, ["some text", None])
    assert_same_rows(drop_contaminated(corpus, table(spark, BENCHMARK, [])), corpus)
