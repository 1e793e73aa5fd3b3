"""Parse the lines of ledger CSV files into typed transaction events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    reverse,
    sha2,
    size,
    struct,
    transform,
    when,
)

from txnwatch.functions.columns import evaluate_once, record
from txnwatch.functions.csv_text import (
    count_fields,
    parse_header,
    parse_field,
    split_fields,
)
from txnwatch.functions.times import time_literal
from txnwatch.operators.checked import Checked
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.primitives.numbering import add_global_rank
from txnwatch.primitives.scans import Ordered, total
from txnwatch.schemas import LEDGER_FIELDS, TEXT
from txnwatch.storage import materialize

# The ledger measures time in one-hour steps from this timestamp.
LEDGER_START = datetime(2026, 4, 1)

LEDGER_SORT_KEY = ("file_name", "line_no")

# Up to this limit, a top-k is cheaper than a full sort and its result fits in one task.
_MAX_TOP_K = 100_000


def with_field_indices(lines: DataFrame) -> DataFrame:
    """Add ``places``, the zero-based index of each ledger field in the header of the line's file.

    Names must match exactly, the last occurrence of a duplicate name is used, and extra columns
    are ignored. The column is null if the header is missing or lacks a required name. Its
    ``width`` metadata holds the number of fields to read.
    """
    names = col("names")
    reversed_names = reverse("names")
    required_names = lit([field.wire_name for field in LEDGER_FIELDS])
    indices = transform(
        required_names, lambda name: size(names) - array_position(reversed_names, name)
    )
    headers = materialize(
        lines.filter(col("line_no") == 1)
        .select("file_name", parse_header(col("line_text")).alias("names"))
        .filter(size(array_except(required_names, names)) == 0)
        .select("file_name", indices.cast("array<int>").alias("places"))
    )
    width = headers.agg(F.max(array_max("places")) + 1).first()[0] or 1
    return lines.join(headers, "file_name", "left").withMetadata(
        "places", {"width": width}
    )


def _split_fields(lines: DataFrame) -> tuple[DataFrame, list[Column], Column]:
    """Return the split lines, each ledger field's raw value, and the rejection reason if any is missing."""
    line = col("line_text")
    has_field_indices = "places" in lines.columns
    width = (
        lines.schema["places"].metadata["width"]
        if has_field_indices
        else len(LEDGER_FIELDS)
    )
    split_lines = lines.withColumn("text", evaluate_once(split_fields(line, width)))
    raw_values = [col(f"text.field_{index}") for index in range(width)]

    def check_field_count(last_value: Column, last_index: Column | int) -> Column:
        return when(
            last_value.isNull(),
            when(count_fields(line) <= last_index, "too_few_fields"),
        )

    if not has_field_indices:
        return split_lines, raw_values, check_field_count(raw_values[-1], width - 1)
    fields = col("fields")
    indices = col("places")
    max_index = array_max("places")
    return (
        split_lines.withColumn("fields", evaluate_once(array(*raw_values))),
        [fields[indices[i]] for i in range(len(LEDGER_FIELDS))],
        when(indices.isNull(), "bad_header").otherwise(
            check_field_count(fields[max_index], max_index)
        ),
    )


def parse_ledger(lines: DataFrame, start: datetime = LEDGER_START) -> Checked:
    """Parse ``(file_name, line_no, line_text)`` rows, skipping headers and empty lines.

    Fields are read in their standard order unless ``with_field_indices`` was applied to the lines.
    Each accepted record gets an event time from its step and an id from its location and text, so
    identical lines get distinct ids and reruns are deterministic. A rejected line has the reason
    bad_header, too_few_fields, or bad_number along with the header name of the first invalid field.
    """
    line = col("line_text")
    column_names = [field.column for field in LEDGER_FIELDS]
    split_lines, raw_values, split_error = _split_fields(
        lines.filter((col("line_no") != 1) & (line != ""))
    )
    typed_values = {
        f.column: parse_field(raw_value, f.kind)
        for f, raw_value in zip(LEDGER_FIELDS, raw_values)
    }
    numeric_fields = [field for field in LEDGER_FIELDS if field.kind != TEXT]
    first_invalid_field = coalesce(
        *(when(col(f.column).isNull(), f.wire_name) for f in numeric_fields)
    )

    parsed = (
        split_lines.withColumn(
            "typed", evaluate_once(record(**typed_values, reason=split_error))
        )
        .select(*LEDGER_SORT_KEY, line, "typed.*")
        .withColumn(
            "reason",
            coalesce("reason", when(first_invalid_field.isNotNull(), "bad_number")),
        )
        .withColumn(
            "bad_field", when(col("reason") == "bad_number", first_invalid_field)
        )
    )
    event_time = time_literal(start) + col("step") * expr("INTERVAL 1 HOUR")
    hash_input = concat_ws(":", "line_no", length("file_name"), "file_name", line)
    return Checked(
        parsed,
        accepted_columns=[
            *LEDGER_SORT_KEY,
            sha2(hash_input, 256).alias("transaction_id"),
            *column_names,
            event_time.alias("event_time"),
        ],
        rejected_columns=[*LEDGER_SORT_KEY, line, "reason", "bad_field"],
    )


def _find_covering_prefix(lines: DataFrame, cap: int) -> DataFrame:
    """Return a ledger prefix verified to hold at least ``cap`` records, falling back to all lines."""
    prefix_size = 2 * cap
    while 0 < prefix_size <= _MAX_TOP_K:
        prefix = materialize(lines.orderBy(*LEDGER_SORT_KEY).limit(prefix_size))
        if parse_ledger(prefix).accepted.count() >= cap or prefix.count() < prefix_size:
            return prefix
        prefix_size *= 8
    return lines


def take_lines_up_to_cap(lines: DataFrame, cap: int) -> DataFrame:
    """Return the lines up to and including accepted record number ``cap``, where a trial run stops reading.

    Returns all lines if ``cap`` is 0 or the ledger has fewer records.
    """
    if not cap:
        return lines
    prefix = _find_covering_prefix(lines, cap)
    sort_key = struct(*LEDGER_SORT_KEY)
    records = take_first_records(
        parse_ledger(prefix).accepted.select(*LEDGER_SORT_KEY), cap
    )
    last_record = records.filter(col("record_no") == cap).drop("record_no").first()
    return (
        prefix.filter(sort_key <= record(**last_record.asDict()))
        if last_record
        else prefix
    )


def take_first_records(records: DataFrame, cap: int) -> DataFrame:
    """Return the first ``cap`` records in ledger order, numbered by ``record_no``; 0 means no limit."""
    if cap < 0:
        raise ValueError(f"the record cap must not be negative: {cap}")
    if 0 < cap <= _MAX_TOP_K:
        row_number = F.row_number().over(Window.orderBy(*LEDGER_SORT_KEY))
        return (
            records.orderBy(*LEDGER_SORT_KEY)
            .limit(cap)
            .withColumn("record_no", row_number.cast("long"))
        )
    numbered, _ = add_global_rank(records, LEDGER_SORT_KEY, "record_no")
    return numbered.filter(col("record_no") <= cap) if cap else numbered


def with_ledger_position(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each record's zero-based ``position`` among all the ``lines`` it was parsed from.

    Only one row per file is sorted, and the records are not shuffled as long as there are few files.
    """
    first_line_no = F.min("line_no")
    last_line_no = F.max("line_no")
    file_stats = lines.groupBy("file_name").agg(
        first_line_no.alias("first"),
        (last_line_no - first_line_no + 1).alias("span"),
        salt_bitmask("line_no"),
    )
    offset = (coalesce("before", lit(0)) - col("first")).alias("shift")
    file_offsets = materialize(
        Ordered.by(file_stats, [], ["file_name"])
        .running(before=total("span"))
        .rows.select("file_name", "lanes", offset)
    )
    with_offsets = join_group_summary(
        records, file_offsets, ["file_name"], by="line_no"
    )
    return with_offsets.withColumn("position", col("line_no") + col("shift")).drop(
        "shift"
    )


def load_records(lines: DataFrame, parsed: Checked) -> DataFrame:
    """Summarize accepted and rejected counts and the event time range per file, even one with no records."""
    outcomes = (
        lines.select("file_name")
        .unionByName(
            parsed.accepted.select("file_name", "event_time"), allowMissingColumns=True
        )
        .unionByName(
            parsed.rejected.select("file_name", "line_no"), allowMissingColumns=True
        )
    )
    return outcomes.groupBy("file_name").agg(
        count("event_time").alias("accepted"),
        count("line_no").alias("rejected"),
        F.min("line_no").alias("first_bad_line"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
