"""Read ledger CSV files as numbered lines. Large files are read and numbered in parallel."""

from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from txnwatch.operators.ledger import with_field_indices
from txnwatch.schemas import LEDGER_LINE_SCHEMA
from txnwatch.sources.tables import BYTES_PER_CORE, create_file_stream_reader
from txnwatch.storage import materialize, qualify_path

_SPLIT_COLUMNS = ("file_name", "file_path", "split_start")


def _add_file_metadata(text_df: DataFrame, file_name: Column) -> DataFrame:
    # Spark percent-encodes file names but leaves "+" literal, so escape it before decoding.
    return text_df.select(
        url_decode(replace(file_name, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_scan_order(raw_lines: DataFrame) -> DataFrame:
    """Add a ``scanned`` column recording the read order. Must be called before any shuffle."""
    return raw_lines.withColumn("scanned", monotonically_increasing_id())


def compute_split_offsets(scanned_lines: DataFrame) -> DataFrame:
    """Compute the offset that converts scan order to line numbers for each file split.

    The input must be the materialized or cached output of ``add_scan_order``. A line's number is
    its position in its split plus the line counts of the file's preceding splits, so only one row
    per split needs to be sorted.
    """
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    return (
        scanned_lines.groupBy(*_SPLIT_COLUMNS)
        .agg(count("*").alias("lines"), F.max("scanned").alias("last_scanned"))
        .select(
            *_SPLIT_COLUMNS, (cumulative_lines - col("last_scanned")).alias("shift")
        )
    )


def add_line_numbers(scanned_lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Number the lines of each file, returning ``(file_name, line_no, line_text)``.

    Materialize or cache the output of ``compute_split_offsets`` first, so that Spark knows its
    size and can broadcast it where allowed instead of shuffling the lines.
    """
    line_no = (col("scanned") + col("shift")).alias("line_no")
    return scanned_lines.join(split_offsets, list(_SPLIT_COLUMNS)).select(
        "file_name", line_no, "line_text"
    )


def _validate_unique_file_names(split_offsets: DataFrame) -> None:
    name_counts = (
        split_offsets.filter(col("split_start") == 0).groupBy("file_name").count()
    )
    if duplicate := name_counts.filter(col("count") > 1).first():
        raise ValueError(f"{duplicate['file_name']} is the name of several files")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, directory or glob, or a ``.parquet`` table of lines.

    CSV fields are located by the file's header; a table must use the standard field order.
    Raises ``FileNotFoundError`` if there is no input, and ``ValueError`` on duplicate file names.
    """
    try:
        if path.rstrip("/").endswith(".parquet"):
            return spark.read.schema(LEDGER_LINE_SCHEMA).parquet(path)
        text_df = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no ledger at {path}") from error
    if text_df.isEmpty():
        raise FileNotFoundError(f"no ledger at {path}")
    scanned_lines = materialize(
        add_scan_order(_add_file_metadata(text_df, col("_metadata.file_name")))
    )
    split_offsets = materialize(compute_split_offsets(scanned_lines))
    _validate_unique_file_names(split_offsets)
    return with_field_indices(add_line_numbers(scanned_lines, split_offsets))


def stream_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw lines from the files under ``folder``, with ``file_name`` as the relative path.

    A file is never split across micro-batches.
    """
    depth = len(PurePosixPath(urlsplit(qualify_path(spark, folder)).path).parts) - 1
    relative_path = regexp_replace(
        "_metadata.file_path", rf"\A[^:]+:(//[^/]*)?/([^/]+/){{{depth}}}", ""
    )
    reader = create_file_stream_reader(spark, BYTES_PER_CORE).option(
        "recursiveFileLookup", True
    )
    return _add_file_metadata(reader.text(folder), relative_path)
