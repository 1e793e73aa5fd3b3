"""Normalization of JSON chat records in various layouts into canonical turns.

A record's schema fingerprint is the hash of its nested field paths, such as ``$.messages[].role``.
A layout is chosen once per distinct fingerprint, and declares how fields map to turns. Records
too large for a Spark variant are parsed in Python, using the same layout definitions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    lit,
    map_entries,
    nullif,
    octet_length,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from txnwatch.functions.columns import evaluate_once, record
from txnwatch.llm.expressions import sanitize_utf8, coalesce_empty
from txnwatch.primitives.lanes import join_key_counts
from txnwatch.storage import materialize

# A variant is limited to 128 MiB and can be several times the size of its JSON. Records below this
# threshold always fit.
_LARGE_RECORD_BYTES = 16 << 20


def _parsed(text: Column | str) -> Column:
    """Parse JSON into a variant, or null. ``try_parse_json`` would reject very long strings."""
    options = {"singleVariantColumn": "value", "maxStringLen": str(2**31 - 1)}
    return from_json(text, "value variant", options).value


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", kind)


def _get_json_field(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _to_canonical_json(value) -> str:
    if value is None or isinstance(value, str):
        return value or ""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


@dataclass(frozen=True)
class Turn:
    """Maps the non-empty fields at ``paths``, joined by blank lines, to a single turn.

    The first field is required unless the turn is optional. An empty optional turn is dropped.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    @property
    def required(self) -> list[str]:
        return [] if self.optional else [f"$.{self.paths[0]}"]

    def turns(self, value: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_get_variant_field(value, path), lit("")) for path in self.paths),
        )
        turns = array(record(role=self.role, text=text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns

    def read(self, value) -> list[tuple[str, str]]:
        """Extract turns from a record parsed in Python, mirroring ``turns``."""
        text = "\n\n".join(
            filter(
                None,
                (
                    _to_canonical_json(_get_json_field(value, path))
                    for path in self.paths
                ),
            )
        )
        return [(self.role, text)] if text or not self.optional else []


@dataclass(frozen=True)
class Messages:
    """Maps each element of the list at ``path`` to a turn, using the fields ``role`` and ``text``.

    ``roles`` maps source role names to canonical ones. A text may be a list of parts, each either
    a string or an object with a "text" field.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [f"$.{self.path}[].{name}" for name in (self.role, self.text)]

    def turns(self, value: Column) -> Column:
        return transform(
            _get_variant_field(value, self.path, "array<variant>"), self._turn
        )

    def _turn(self, message: Column) -> Column:
        def extract_text(part: Column) -> Column:
            string_value = when(
                schema_of_variant(part) == "STRING", _get_variant_field(part, "")
            )
            return coalesce(_get_variant_field(part, "text"), string_value)

        role = coalesce_empty(_get_variant_field(message, self.role))
        role_cases = (
            when(role == alias, canonical) for alias, canonical in self.roles.items()
        )
        joined_parts = array_join(
            transform(
                _get_variant_field(message, self.text, "array<variant>"), extract_text
            ),
            "",
        )
        text = coalesce(
            joined_parts, coalesce_empty(_get_variant_field(message, self.text))
        )
        return record(role=coalesce(*role_cases, role), text=text)

    def read(self, value) -> list[tuple[str, str]]:
        """Extract turns from a record parsed in Python, mirroring ``turns``."""

        def extract_text(part) -> str:
            return (
                part
                if isinstance(part, str)
                else _to_canonical_json(_get_json_field(part, "text"))
            )

        def extract_turn(message) -> tuple[str, str]:
            role = _to_canonical_json(_get_json_field(message, self.role))
            text = _get_json_field(message, self.text)
            text = (
                "".join(map(extract_text, text))
                if isinstance(text, list)
                else _to_canonical_json(text)
            )
            return self.roles.get(role, role), text

        return [
            extract_turn(message) for message in _get_json_field(value, self.path) or ()
        ]


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Layouts of common public datasets. A record uses the first one whose required fields it has.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, Messages("messages", "role", "content")),
    "conversations": (
        _SYSTEM_TURN,
        Messages("conversations", "from", "value", _ROLE_ALIASES),
    ),
    "turns": (Messages("turns", "role", "text"),),
    **{
        f"{prompt_fields[0]}_{response_field}": (
            _SYSTEM_TURN,
            Turn("user", prompt_fields),
            Turn("assistant", (response_field,)),
        )
        for prompt_fields, response_field in (
            (("instruction", "input"), "output"),
            (("instruction", "context"), "response"),
            (("prompt",), "completion"),
            (("prompt",), "response"),
            (("question",), "answer"),
        )
    },
}


def _field_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the path of a JSON value and its distinct nested paths, up to ``depth`` levels."""
    if depth == 0:
        return array(path)
    fields = transform(
        map_entries(_get_variant_field(value, "", "map<string, variant>")),
        lambda entry: record(path=concat(path, lit("."), entry.key), value=entry.value),
    )
    elements = transform(
        _get_variant_field(value, "", "array<variant>"),
        lambda element: record(path=concat(path, lit("[]")), value=element),
    )
    child_paths = transform(
        coalesce(fields, elements),
        lambda child: _field_paths(child.value, child.path, depth - 1),
    )
    return array_union(array(path), coalesce(flatten(child_paths), array()))


def _required_paths(specs: Sequence[Turn | Messages]) -> list[str]:
    return [path for spec in specs for path in spec.required]


def _max_path_depth(layouts: Layouts) -> int:
    required_paths = (
        path for specs in layouts.values() for path in _required_paths(specs)
    )
    return max(
        (path.count(".") + path.count("[]") for path in required_paths), default=1
    )


def _parse_large_record(text: Column, layouts: Layouts) -> Column:
    """Parse a JSON record into ``(layout, turns)`` in Python, avoiding the variant size limit."""

    def collect_paths(value, path: str, depth: int) -> set[str]:
        paths = {path}
        if depth and isinstance(value, dict):
            for name, child in value.items():
                paths |= collect_paths(child, f"{path}.{name}", depth - 1)
        elif depth and isinstance(value, list):
            for child in value:
                paths |= collect_paths(child, f"{path}[]", depth - 1)
        return paths

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(fields := dict(pairs)) < len(pairs):
            raise ValueError("a key occurs twice")
        return fields

    def parse_record(text: str) -> tuple | None:
        try:
            value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
        except (ValueError, RecursionError):
            return None
        paths = collect_paths(value, "$", _max_path_depth(layouts))
        for name, specs in layouts.items():
            if paths.issuperset(_required_paths(specs)):
                turns = (turn for spec in specs for turn in spec.read(value))
                # Unpaired surrogates become "?", matching Spark.
                return name, [
                    tuple(s.encode(errors="replace") for s in turn) for turn in turns
                ]
        return None

    @arrow_udf("layout string, turns array<struct<role: string, text: string>>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
        chats = [text and parse_record(text) for text in texts.to_pylist()]
        return pa.array(chats, pa.struct({"layout": pa.string(), "turns": turns_type}))

    return parse_batch(sanitize_utf8(text))


def _with_schema_fingerprint(
    records: DataFrame, column: str, layouts: Layouts
) -> DataFrame:
    """Return ``(row, value, paths, fingerprint)``, with paths as deep as any layout requires.

    An extra ``large`` column holds the raw JSON of records that may have been too large to parse
    into ``value``.
    """
    row = struct(records.drop("layout", "turns")["*"]).alias("row")
    paths = sort_array(_field_paths(col("value"), lit("$"), _max_path_depth(layouts)))
    large_json = when(octet_length(column) > _LARGE_RECORD_BYTES, col(column)).alias(
        "large"
    )
    return (
        records.select(row, large_json, evaluate_once(_parsed(column)).alias("value"))
        .withColumn("large", when(col("value").isNull(), col("large")))
        .withColumn("paths", evaluate_once(paths))
        .withColumn("fingerprint", xxhash64("paths"))
    )


def build_layout_catalog(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, record ``count`` and ``layout`` (or null)."""
    layout_matches = (
        when(size(array_except(lit(_required_paths(specs)), "paths")) == 0, name)
        for name, specs in layouts.items()
    )
    return (
        _with_schema_fingerprint(records, column, layouts)
        .groupBy("fingerprint", "paths")
        .count()
        .withColumn("layout", coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add each JSON record's ``layout`` and its ``turns``, an array of ``(role, text)``.

    Null roles and texts become empty strings, and fields outside the layout are ignored. Both
    columns are null if the record is null, is invalid JSON, has duplicate keys or matches no
    layout. All rows are kept, including duplicates, and existing ``layout`` and ``turns`` columns
    are replaced.
    """
    catalog = materialize(build_layout_catalog(records, column, layouts).drop("paths"))
    turns_by_layout = (
        when(
            col("layout") == name, concat(*(spec.turns(col("value")) for spec in specs))
        )
        for name, specs in layouts.items()
    )
    return (
        join_key_counts(
            _with_schema_fingerprint(records, column, layouts), catalog, "fingerprint"
        )
        .withColumn("large", _parse_large_record(col("large"), layouts))
        .select(
            "row.*",
            coalesce("layout", "large.layout").alias("layout"),
            coalesce(*turns_by_layout, "large.turns").alias("turns"),
        )
    )
