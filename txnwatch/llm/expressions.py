"""Column expressions and join hints shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# At this row count, a table with a few fixed-width columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark allows them, but Python cannot decode them."""
    return make_valid_utf8(text)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("long")


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def constant(value, schema: str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    Expects a materialized DataFrame with fixed-width columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded``, using a null-safe anti join."""
    excluded_ids = excluded.select("doc_id").alias("unwanted")
    join_condition = col("document.doc_id").eqNullSafe(col("unwanted.doc_id"))
    return documents.alias("document").join(excluded_ids, join_condition, "left_anti")
