"""General-purpose column expressions shared by the operators."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    when,
)


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Catalyst inlines a projected expression into each filter that it pushes down, but it never
    pushes a filter through the generator that produces the filtered column.
    """
    return explode(array(value))


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in column_names))


def explode_literals(values: Iterable) -> Column:
    """Generate one row per value in a small collection of literals."""
    return explode(array(*map(lit, values)))


def record(**fields) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with its fields as columns."""
    return inline(array(*structs))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the rows matching the optional condition, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def label_by_range(value: Column, default_label: str, **lower_bounds: float) -> Column:
    """Return the label with the highest lower bound <= ``value``, or ``default_label`` if none."""
    label = lit(default_label)
    for name in sorted(lower_bounds, key=lower_bounds.get):
        label = when(value >= lower_bounds[name], name).otherwise(label)
    return label


def fingerprint(*fields: Column | str) -> Column:
    """Return a deterministic SHA-256 hex digest of the fields, distinguishing null from ''."""
    return sha2(to_json(struct(*fields), {"ignoreNullFields": "false"}), 256)
