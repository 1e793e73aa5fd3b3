"""Byte-level and round-trip tests for WARC archives of synthetic pages."""

import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.llm.corpus import prose, table, with_conflicting_columns
from txnwatch.llm.tables import PAGES
from txnwatch.llm.warc import ArchiveSettings, read_archive, write_archive
from txnwatch.llm.warc_files import write_files

SMALL_FILE_SETTINGS = ArchiveSettings(min_shards=3, file_bytes=6_000)
CRAWL = [
    (n, f"http://host/{n * 7 % 40 * (n % 3 > 0)}", prose(n % 70)) for n in range(120)
]


def read_gzip_members(path: Path) -> list[tuple[dict, bytes]]:
    """Return the headers and content block of each record. Each must be a separate gzip member."""
    records, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
        remaining = decompressor.unused_data
    return records


def digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def test_files_are_valid_sorted_rolled_by_size_and_match_manifest(spark, tmp_path):
    manifest = write_archive(
        table(spark, PAGES, CRAWL), f"{tmp_path}/a é", SMALL_FILE_SETTINGS
    ).collect()
    assert len(manifest) > 6 and {entry.shard for entry in manifest} == {0, 1, 2}

    captures = []
    for entry in sorted(manifest):
        path = tmp_path / "a é" / entry.file
        assert entry.bytes == path.stat().st_size <= SMALL_FILE_SETTINGS.file_bytes
        assert entry.sha256 == sha256(path.read_bytes()).hexdigest()
        (warcinfo, _), *records = read_gzip_members(path)
        assert (warcinfo["WARC-Filename"], len(records)) == (entry.file, entry.records)
        captures += records

    sort_keys = [
        (headers["WARC-Target-URI"], int(headers["WARC-Page-ID"]))
        for headers, _ in captures
    ]
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in CRAWL)
    page_id_by_record = {
        headers["WARC-Record-ID"]: int(headers["WARC-Page-ID"])
        for headers, _ in captures
    }
    for (headers, block), (_, page_id) in zip(captures, sort_keys):
        payload = CRAWL[page_id][2].encode()
        assert headers["Content-Length"] == str(len(block))
        assert headers["WARC-Block-Digest"] == digest(block)
        assert headers["WARC-Payload-Digest"] == digest(payload)
        assert (
            block.endswith(payload)
            == (headers["WARC-Type"] == "response")
            == (page_id < 70)
        )
        assert (
            page_id_by_record[headers.get("WARC-Refers-To", headers["WARC-Record-ID"])]
            == page_id % 70
        )


def test_urls_with_long_common_prefix_are_sorted_across_shards(spark, tmp_path):
    pages = [
        (n, f"http://host/{'a' * 3_000}/{n * 7 % 60:02d}", f"page {n}")
        for n in range(60)
    ]
    manifest = write_archive(
        table(spark, PAGES, pages), f"{tmp_path}/a", SMALL_FILE_SETTINGS
    ).collect()
    assert {entry.shard for entry in manifest} == {0, 1, 2}
    records_per_file = (
        read_gzip_members(tmp_path / "a" / entry.file)[1:] for entry in sorted(manifest)
    )
    written_urls = [
        headers["WARC-Target-URI"]
        for records in records_per_file
        for headers, _ in records
    ]
    assert written_urls == sorted(url for _, url, _ in pages)


def test_output_bytes_are_independent_of_row_order_and_partitioning(spark, folder):
    input_dfs = table(spark, PAGES, CRAWL), table(
        spark, PAGES, CRAWL[::-1]
    ).repartition(7)
    assert_same_rows(
        *(
            write_archive(input_dfs[n], f"{folder}/{n}", SMALL_FILE_SETTINGS)
            for n in (0, 1)
        )
    )
    with pytest.raises(FileExistsError):
        write_archive(input_dfs[0], f"{folder}/0")


def test_edge_case_pages_round_trip(spark, folder):
    forged_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\x00"
    long_text = prose(1, 700_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        *[(3, "http://a/ b\r\nWARC-Type: x", forged_record)] * 2,
        (None, "http://a/", forged_record),
        (4, "http://a/" + "é" * 5000, long_text),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES, pages))
    write_archive(
        pages_df, f"{folder}/a", ArchiveSettings(file_bytes=1000, revisit_from_bytes=1)
    )
    archive_df = read_archive(spark, f"{folder}/a")
    forged_size = len(forged_record.encode())
    select_exprs = (
        "page_id",
        "url",
        "payload_bytes",
        "refers_to",
        "string(payload)",
        "intact",
    )
    assert_same_rows(
        archive_df.selectExpr(*select_exprs),
        [
            *((page_id, "about:blank", 0, None, "", True) for page_id in (1, 2)),
            *[
                (
                    3,
                    "http://a/%20b%0D%0AWARC-Type:%20x",
                    forged_size,
                    None,
                    forged_record,
                    True,
                )
            ]
            * 2,
            (None, "http://a/", forged_size, 3, None, True),
            (4, pages[-1][1], len(long_text.encode()), None, long_text, True),
        ],
    )


def test_failed_attempt_commits_no_file_and_retry_succeeds(tmp_path):
    batch = pa.record_batch({"shard": [0], "record": [b"made-up record"]})

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError("made-up loss of an executor")

    with pytest.raises(ConnectionError):
        list(write_files(yield_batch_then_fail(), tmp_path.as_uri(), "date", 1000))
    assert not list(tmp_path.glob("*.warc.gz"))
    (entry,) = write_files([batch], tmp_path.as_uri(), "date", 1000)
    assert [path.name for path in tmp_path.glob("*.warc.gz")] == entry[
        "file"
    ].to_pylist()


def test_read_archive_raises_on_manifest_mismatch(spark, tmp_path):
    (entry,) = write_archive(table(spark, PAGES, CRAWL[:1]), f"{tmp_path}/a").collect()
    (tmp_path / "a" / entry.file).write_bytes(b"")
    with pytest.raises(PySparkException, match="differs from the manifest"):
        read_archive(spark, f"{tmp_path}/a").collect()
