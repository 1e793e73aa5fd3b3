"""Strict parsing and lossless serialization of JSON objects."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from txnwatch.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_object(payload: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse the declared fields, or return null unless the payload is exactly one JSON object.

    A type mismatch also returns null. Missing fields are null and undeclared fields are ignored.

    ``from_json`` stops after the first object and ignores trailing content. To detect this, the
    payload is wrapped in an array, followed by a sentinel derived from the payload's hash. The
    sentinel is parsed as the second element only if there is no trailing content.
    """
    sentinel = xxhash64(payload).cast(TEXT)
    envelope = concat(
        lit('{"items":['), payload, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    schema = build_schema(
        {"items": ArrayType(build_schema({**fields, "_seal": TEXT})), "corrupt": TEXT}
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["corrupt"].isNull() & (get(items, 1)["_seal"] == sentinel)
        return when(is_valid, get(items, 0))

    return transform(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def round_cents_from_literal(payload: Column, field_name: str, value: Column) -> Column:
    """Round a parsed number to cents from its JSON literal if the double could round incorrectly.

    1.005 and 1.0049999999999999 parse to the same double but round to different cents, so values
    near a half cent are reparsed from the payload as decimals. Other values are left unchanged.
    """
    near_half_cent = F.abs(F.abs(value) * 100 % 1 - 0.5) < 0.25
    rounded_literal = from_json(payload, f"{field_name} decimal(20,2)")[
        field_name
    ].cast("double")
    return coalesce(when(near_half_cent, rounded_literal), value)


def to_json_object(*fields: Column | str) -> Column:
    """Serialize fields to a JSON object with explicit nulls and millisecond ISO-8601 timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    }
    return to_json(struct(*fields), options)
