"""Executor-side file I/O for writing and reading WARC archives, one record at a time."""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql.pandas.types import from_arrow_schema

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "header": pa.string(), "block": pa.binary()}
)
MANIFEST = from_arrow_schema(_MANIFEST_SCHEMA)
RECORD = from_arrow_schema(_RECORD_SCHEMA)

_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def _compress_gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, without a timestamp, so readers can seek to it."""
    return gzip.compress(record, compresslevel=6, mtime=0)


def _file_name(shard: int, file_index: int) -> str:
    return f"pages-{shard:05d}-{file_index:05d}.warc.gz"


def _build_warcinfo_record(file_name: str, date: str, first_record: bytes) -> bytes:
    """Build the compressed warcinfo record that starts each file."""
    block = "software: txnwatch\r\nformat: WARC File Format 1.1\r\n"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, file_name.encode() + first_record)
    return _compress_gzip_member(
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Filename: {file_name}\r\nContent-Type: application/warc-fields\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    )


def _assign_rolling_files(
    shard: int, records: Iterable[bytes], date: str, max_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(file name, compressed record)``, rolling over before exceeding ``max_bytes``."""
    file_index, file_bytes = -1, max_bytes
    for record in records:
        member = _compress_gzip_member(record)
        if file_bytes + len(member) > max_bytes:
            file_index, file_bytes = file_index + 1, 0
            member = (
                _build_warcinfo_record(_file_name(shard, file_index), date, record)
                + member
            )
        file_bytes += len(member)
        yield _file_name(shard, file_index), member


def _write_file_atomically(
    folder: str, file_name: str, members: Iterable[bytes]
) -> dict:
    """Write to a per-attempt temporary file, then rename. All attempts write identical bytes."""
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/_{file_name}.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    record_count = 0
    file_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            digest.update(member)
            record_count, file_bytes = record_count + 1, file_bytes + stream.write(
                member
            )
    fs.move(temp_path, f"{root}/{file_name}")
    return {
        "file": file_name,
        "records": record_count,
        "bytes": file_bytes,
        "sha256": digest.hexdigest(),
    }


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write sorted ``(shard, record)`` rows and yield one manifest row per file."""
    rows = (
        (shard.as_py(), record.as_py())
        for batch in batches
        for shard, record in zip(batch["shard"], batch["record"])
    )
    for shard, records in groupby(rows, itemgetter(0)):
        file_members = _assign_rolling_files(
            shard, map(itemgetter(1), records), date, max_bytes
        )
        for file_name, members in groupby(file_members, itemgetter(0)):
            entry = _write_file_atomically(
                folder, file_name, map(itemgetter(1), members)
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, **entry}], _MANIFEST_SCHEMA
            )


def _parse_records(stream: io.BufferedIOBase, file_name: str) -> Iterator[dict]:
    while line := stream.readline():
        header_lines = [line]
        while header_lines[-1] not in (b"\r\n", b""):
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or not header.startswith(b"WARC/")
            or stream.read(4) != b"\r\n\r\n"
        ):
            raise ValueError(f"{file_name} holds a broken WARC record")
        yield {
            "file": file_name,
            "header": header.decode(errors="replace"),
            "block": block,
        }


def read_files(
    manifest: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from the files in ``manifest``. Raise on a file size mismatch."""
    fs, root = FileSystem.from_uri(folder)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        path = f"{root}/{entry['file']}"
        if fs.get_file_info(path).size != entry["bytes"]:
            raise ValueError(f"{entry['file']} is missing or differs from the manifest")
        with io.BufferedReader(
            fs.open_input_stream(path, compression="gzip")
        ) as stream:
            records, batch_bytes = [], 0
            for record in _parse_records(stream, entry["file"]):
                if batch_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
                records.append(record)
                batch_bytes += len(record["header"]) + len(record["block"])
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
