"""Write and read web pages as sharded, byte-for-byte reproducible WARC 1.1 archives.

Pages are range-partitioned by URL into shards of similar size and sorted within each shard. Spark
builds every record with new headers and digests; a task only compresses its shard and rolls over
to a new file at the size limit. Files are committed by rename and listed in a manifest, and the
output directory is published atomically. Payloads are shuffled once.

Tasks open files through PyArrow, so the directory must be on a file system that PyArrow supports.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    desc_nulls_last,
    first,
    format_string,
    get,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha1,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from txnwatch import storage
from txnwatch.functions.columns import evaluate_once, fingerprint, record, sum_or_zero
from txnwatch.llm import warc_files
from txnwatch.llm.expressions import (
    constant,
    sanitize_utf8,
    coalesce_empty,
    hash_uniform,
)
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Range boundaries are sampled keys, each a full URL and a page id. These limit the sample size.
_SAMPLES_PER_SHARD = 32
_MAX_SHARDS = 16_384

# Approximate header overhead per record.
_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveSettings:
    """``shard_bytes`` is the target uncompressed shard size, with at least ``min_shards`` shards.
    No file exceeds ``file_bytes`` unless a single record does. Payloads of at least
    ``revisit_from_bytes`` are deduplicated. ``date`` is the WARC-Date of every record.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_shards: int = 16
    shard_bytes: int = 8 << 30
    file_bytes: int = 1_000_000_000
    revisit_from_bytes: int = 0


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in the RFC 4648 base32 encoding used by WARC."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(
        array_join(base32_chunks, ""), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET
    )


def _target_uri() -> Column:
    """Percent-encode whitespace and control characters in the URL to prevent header injection."""
    unsafe_pattern = r"[\x00-\x20\x7F]"
    url = sanitize_utf8(coalesce_empty("url"))

    def percent_encode(char: Column) -> Column:
        escaped = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(unsafe_pattern), escaped).otherwise(char)

    encoded_url = array_join(transform(split(url, ""), percent_encode), "")
    return (
        when(url == "", "about:blank")
        .when(url.rlike(unsafe_pattern), encoded_url)
        .otherwise(url)
    )


def _range_key() -> Column:
    return record(uri=col("uri"), page_id=col("page_id"))


def _compute_range_boundaries(
    page_index: DataFrame, settings: ArchiveSettings
) -> list[dict]:
    """Return the lower-bound key of every shard except the first.

    Pages are sampled by hash, weighted by size. Unlike the sampling in ``repartitionByRange``,
    this is deterministic across runs. URLs can be long, so only the boundaries are collected to
    the driver.
    """
    record_bytes = col("size") + _HEADER_BYTES
    total_bytes = max(page_index.agg(sum_or_zero(record_bytes)).first()[0], 1)
    num_shards = min(
        max(settings.min_shards, total_bytes // settings.shard_bytes + 1), _MAX_SHARDS
    )
    is_sampled = hash_uniform("page_id", "uri") < record_bytes * (
        _SAMPLES_PER_SHARD * num_shards / total_bytes
    )
    sample = page_index.filter(is_sampled).select(_range_key().alias("key")).distinct()
    sample_size = sample.count()
    boundary_ranks = [
        sample_size * shard // num_shards
        for shard in range(1, num_shards)
        if sample_size
    ]
    ranked = sample.withColumn("place", row_number().over(Window.orderBy("key")) - 1)
    keys_by_rank = {
        row.place: row.key
        for row in ranked.filter(col("place").isin(boundary_ranks)).collect()
    }
    return [keys_by_rank[rank].asDict() for rank in boundary_ranks]


def _find_shard_id(boundaries: list[dict]) -> Column:
    """Find a page's shard id by binary search over the range boundaries."""
    boundary_keys = constant(boundaries, "array<struct<uri: string, page_id: long>>")

    def advance(offset: Column, step: Column) -> Column:
        can_advance = get(boundary_keys, offset + step - 1) <= _range_key()
        return when(can_advance, offset + step).otherwise(offset)

    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _find_revisits(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with the lowest-id copy as its ``original``."""
    page_key = record(
        unnamed=col("page_id").isNull(), page_id=col("page_id"), uri=col("uri")
    )
    originals = (
        page_index.filter(col("size") >= min_bytes)
        .groupBy("content")
        .agg(
            F.min(page_key).alias("original"),
            count("*").alias("copies"),
            salt_bitmask("page_id"),
        )
        .filter(col("copies") > 1)
    )
    return (
        join_group_summary(page_index, originals, ["content"], by="page_id")
        .filter(page_key != col("original"))
        .select("page_id", "uri", "content", "original")
    )


def _record_id(page_id: Column, uri: Column) -> Column:
    """Return a name-based version 8 UUID for the record."""
    digest = fingerprint(page_id.alias("page_id"), uri.alias("uri"), "content")
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_headers(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format the header lines and the terminating blank line, omitting null fields."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _block() -> Column:
    """Build the record's HTTP response block. Revisit records have headers but no body."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload").cast("string"),
    }
    body = when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    return concat(_format_headers("HTTP/1.1 200 OK", fields), body)


def _format_warc_record(date: str) -> Column:
    original = col("original")
    is_revisit = original.isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("uri")),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original.page_id, original.uri)),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Refers-To-Page-ID": original.page_id.cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(col("payload"))),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1_base32(col("block"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("block").cast("string"),
    }
    return concat(_format_headers("WARC/1.1", fields), "block", lit(b"\r\n\r\n"))


def _build_sorted_records(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return ``(shard, record)`` rows, partitioned by shard and sorted in write order."""
    captures = pages.select(
        col("page_id").cast("long"),
        _target_uri().alias("uri"),
        coalesce_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    page_index = storage.materialize(
        captures.withColumn("size", length("payload")).drop("payload")
    )
    boundaries = _compute_range_boundaries(page_index, settings)

    # A marker row without a payload sorts just before each revisit, to avoid joining the payloads.
    sort_cols = ("shard", "uri", "page_id", "content")
    marker_first_window = Window.partitionBy(*sort_cols).orderBy(
        desc_nulls_last("original")
    )
    running_window = marker_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        captures.unionByName(
            _find_revisits(page_index, settings.revisit_from_bytes), True
        )
        .withColumn("shard", _find_shard_id(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumn("original", first("original").over(running_window))
        .filter(col("payload").isNotNull())
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", evaluate_once(_block()))
        .select("shard", _format_warc_record(settings.date).alias("record"))
    )


def write_archive(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new directory and return its manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads, the page with
    the smallest id (nulls last, ties broken by URL) is a response and the rest are revisits; exact
    duplicate rows produce identical records. A null or empty URL is written as ``about:blank``.
    Empty input produces an empty manifest. Other columns are ignored. Fails if ``path`` exists.
    """
    spark = pages.sparkSession

    def write(staging_path: str) -> None:
        staging_uri = storage.qualify_path(
            spark, storage.make_directory(spark, staging_path)
        )
        write_partition = partial(
            warc_files.write_files,
            folder=staging_uri,
            date=settings.date,
            max_bytes=settings.file_bytes,
        )
        manifest = _build_sorted_records(pages, settings).mapInArrow(
            write_partition, warc_files.MANIFEST
        )
        manifest.write.parquet(f"{staging_path}/manifest")

    storage.write_atomically(spark, path, write)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's name, ``shard``, number of page ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(warc_files.MANIFEST).parquet(f"{path}/manifest")


def _extract_header_field(header: Column | str, name: str) -> Column:
    return nullif(regexp_extract(header, f"\r\n{name}: ([^\r]*)", 1), lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response or revisit record in the manifest's files, one task per file.

    ``payload`` is null for revisits, and ``refers_to`` is null for responses. ``payload_bytes`` and
    ``payload_digest`` describe the full payload in both cases. ``intact`` is true if the digests
    in the header match the bytes that were read.
    """
    manifest = read_manifest(spark, path)
    read_partition = partial(
        warc_files.read_files, folder=storage.qualify_path(spark, path)
    )
    records = manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, warc_files.RECORD
    )

    def extract_digest(digest_type: str) -> Column:
        return substring_index(
            _extract_header_field("header", f"WARC-{digest_type}-Digest"), ":", -1
        )

    is_response = col("record_type") == "response"
    http_headers = substring_index(col("block").cast("string"), "\r\n\r\n", 1)
    body = substr("block", octet_length("http_head") + 5)
    content_length = _extract_header_field("http_head", "Content-Length").cast("long")
    payload_digest = coalesce(sha1_base32(col("payload")), extract_digest("Payload"))
    is_intact = (sha1_base32(col("block")) == extract_digest("Block")) & (
        col("payload_digest") == extract_digest("Payload")
    )
    return (
        records.withColumns(
            {
                "record_type": _extract_header_field("header", "WARC-Type"),
                "http_head": http_headers,
            }
        )
        .filter(col("record_type").isin("response", "revisit"))
        .withColumn("payload", when(is_response, body))
        .withColumn("payload_digest", payload_digest)
        .select(
            _extract_header_field("header", "WARC-Page-ID")
            .cast("long")
            .alias("page_id"),
            coalesce(length("payload").cast("long"), content_length).alias(
                "payload_bytes"
            ),
            "payload_digest",
            "record_type",
            _extract_header_field("header", "WARC-Refers-To-Page-ID")
            .cast("long")
            .alias("refers_to"),
            _extract_header_field("header", "WARC-Target-URI").alias("url"),
            "file",
            is_intact.alias("intact"),
            "payload",
        )
    )
