"""Row validation results and the column constraint checks applied to every table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import DataType, DecimalType, VarcharType

from txnwatch.storage import materialize


@dataclass(frozen=True)
class Checked:
    """Validated rows and the columns to select for accepted and rejected output.

    The ``reason`` column is null for valid rows.
    """

    rows: DataFrame
    accepted_columns: Sequence[Column | str]
    rejected_columns: Sequence[Column | str]

    @property
    def accepted(self) -> DataFrame:
        return self.accepted_with()

    def accepted_with(self, *extra_columns: str) -> DataFrame:
        return self.rows.filter(col("reason").isNull()).select(
            *self.accepted_columns, *extra_columns
        )

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(col("reason").isNotNull()).select(
            *self.rejected_columns
        )

    def over(self, rows: DataFrame) -> "Checked":
        """Apply the same accepted/rejected split to a materialized copy or micro-batch of the rows."""
        return replace(self, rows=rows)

    def stored(self) -> "Checked":
        """Materialize the rows so that expensive validation runs once for both outputs."""
        return self.over(materialize(self.rows))


def _cast_to_column_type(name: str, data_type: DataType) -> Column:
    return (
        col(name).try_cast(data_type)
        if isinstance(data_type, DecimalType)
        else col(name)
    )


def _constraint_violation(name: str, data_type: DataType) -> Column:
    violation = when(col(name).isNull(), "null_value")
    if isinstance(data_type, VarcharType):
        return violation.when(length(name) > data_type.length, "too_long")
    if isinstance(data_type, DecimalType):
        return violation.when(
            _cast_to_column_type(name, data_type).isNull(), "out_of_range"
        )
    return violation


def validate_constraints(
    df: DataFrame, column_types: Mapping[str, DataType]
) -> Checked:
    """Validate rows against a table's column types, as a relational database would on insert.

    In accepted rows, decimals are rounded half away from zero and strings are never truncated.
    Rejected rows keep their original values and report the first ``bad_field`` with its
    ``reason``: null_value, too_long or out_of_range.
    """
    violations = {
        name: _constraint_violation(name, data_type)
        for name, data_type in column_types.items()
    }
    bad_field = coalesce(
        *(when(violation.isNotNull(), name) for name, violation in violations.items())
    )
    return Checked(
        df.withColumns(
            {"reason": coalesce(*violations.values()), "bad_field": bad_field}
        ),
        [
            _cast_to_column_type(name, column_types.get(name)).alias(name)
            for name in df.columns
        ],
        [*df.columns, "reason", "bad_field"],
    )
