"""Test the predefined queries against reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import assert_leading_columns_match_sql, prose, write_corpus
from tests.test_recovery import simulate_executor_loss
from txnwatch.llm import queries, queries_sql

REFERENCE_SQL = {
    "document_quality": queries_sql.QUALITY_COUNTS_SQL,
    "source_mix": queries_sql.SOURCE_TARGETS_SQL,
    "benchmark_contamination": queries_sql.BENCHMARK_CONTAMINATION_SQL,
    "archived_pages": queries_sql.PAYLOAD_RECORDS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    line = prose(1, 12)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a\x00 a\x85b\u00a0c\u2003d \U0001f600#<|",
        "so " * 30,
        f"{line}\n\n{line}\r\n \n{line}\n \n",
        f"{prose(2)}, {line.upper()}! ÜBER Two-words",
        prose(3, 3000),
        *[prose(4)] * 3,
    ]
    sources = ["b", None, "", "\U0001f600", "\uffff", "A"]
    return write_corpus(
        str(tmp_path_factory.mktemp("odd")),
        documents=[(n - 3, text, None, sources[n % 6]) for n, text in enumerate(texts)],
        labels=[(0, None), (4, 1), (4, 1), (99, 0)],
        benchmark=[
            (9, line),
            (10, line),
            (10, line),
            (2, "two WORDS"),
            (3, "über"),
            (4, None),
        ],
        pages=[
            (-n, None if n % 2 else f"http://a/{n}", text)
            for n, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(str(tmp_path_factory.mktemp("nothing")))


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_query_matches_reference_sql(request, spark, data, name):
    data_dir = request.getfixturevalue(data)
    assert_leading_columns_match_sql(
        getattr(queries, name)(spark, data_dir), REFERENCE_SQL[name], data_dir
    )


@pytest.mark.parametrize(
    "name", ["source_mix", "near_duplicate_classes", "archived_pages"]
)
def test_result_is_recomputed_after_executor_loss(spark, odd_corpus, name):
    result_df = getattr(queries, name)(spark, odd_corpus)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
