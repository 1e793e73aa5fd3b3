"""Strict parsing of CSV lines and numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_csv,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import DataType

from txnwatch.schemas import DOUBLE, INT, TEXT, build_schema

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def split_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields into a struct of strings, null if empty or missing."""
    schema = build_schema({f"field_{index}": TEXT for index in range(num_fields)})
    return from_csv(line, schema.simpleString(), {"escape": '"'})


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return regexp_count(line, lit(rf"\G{_FIELD_PATTERN},")) + 1


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of unquoted column names."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G\uFEFF?({_FIELD_PATTERN}),")
    )
    return transform(fields, lambda field: regexp_replace(field, r'\A"(.*)"\z', "$1"))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Invalid numbers become null; empty string fields stay ''.

    A plain cast is too lenient: it accepts NaN, Infinity, ``1d`` and hexadecimal floats.
    """
    if data_type == INT:
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(INT))
    if data_type == DOUBLE:
        number = text.try_cast(DOUBLE)
        return when(
            (F.abs(number) < float("inf")) & text.rlike(_DECIMAL_PATTERN), number
        )
    return coalesce(text, lit(""))
