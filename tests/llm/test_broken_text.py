"""Test that invalid UTF-8 is treated as U+FFFD. The corrupted text and its token are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import prose
from txnwatch.llm import queries
from txnwatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from txnwatch.llm.warc import read_archive, write_archive

INVALID_UTF8 = b"caf\xe9 \xff\xc3 "
VALID_SUFFIX = (
    f"{prose(1, 100)} token=q7w8e9r0t1z2u3i4. Released under the MIT License.".encode()
)
TEXTS = [
    INVALID_UTF8 + VALID_SUFFIX,
    INVALID_UTF8 + VALID_SUFFIX + b" again",
    *(INVALID_UTF8 + prose(n).encode() for n in (2, 3)),
]


def write_texts(spark, folder: str, texts: list[bytes]) -> str:
    df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text binary"
    ).coalesce(1)
    df = df.withColumn("text", col("text").cast("string"))
    df.write.parquet(DOCUMENTS.path(folder))
    df.selectExpr("doc_id", "int(doc_id % 2) AS quality").write.parquet(
        LABELS.path(folder)
    )
    df.filter("doc_id = 2").toDF("item_id", "text").write.parquet(
        BENCHMARK.path(folder)
    )
    return folder


@pytest.fixture(scope="module")
def broken_and_mended(spark, tmp_path_factory) -> list[str]:
    sanitized = [text.decode(errors="replace").encode() for text in TEXTS]
    return [
        write_texts(spark, str(tmp_path_factory.mktemp("bytes")), t)
        for t in (TEXTS, sanitized)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.document_licenses,
    ],
)
def test_invalid_utf8_gives_same_result_as_sanitized_text(
    spark, broken_and_mended, query
):
    invalid, sanitized = (
        sorted(query(spark, data_dir).collect()) for data_dir in broken_and_mended
    )
    assert len(invalid) == len(TEXTS) and invalid == sanitized


def test_archive_preserves_invalid_utf8_payload_and_sanitizes_url(spark, folder):
    text = lit(INVALID_UTF8).cast("string")
    pages = spark.range(1).select("id", text, text).toDF("page_id", "url", "html")
    write_archive(pages, f"{folder}/archive")
    records = read_archive(spark, f"{folder}/archive").select(
        "url", F.hex("payload"), "intact"
    )
    assert_same_rows(
        records, [("caf\ufffd%20\ufffd\ufffd%20", INVALID_UTF8.hex().upper(), True)]
    )
