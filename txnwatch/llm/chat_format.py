"""Formatting of chats as training text with a loss mask, using a losslessly parseable template."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    pandas_udf,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from txnwatch.functions.columns import record
from txnwatch.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns
from txnwatch.llm.expressions import broadcast_if_small, coalesce_empty
from txnwatch.storage import materialize

# Conversations larger than this are formatted in segments of about this size.
SEGMENT_BYTES = 1 << 20

# Approximate size of a turn, excluding its role and text.
_TURN_OVERHEAD_BYTES = 64

_DIGEST_COLUMNS = {"plain": "turns_sha256", "masked": "loss_sha256"}


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``opening``, role, newline, text, ``closing`` and newline.

    Within roles and texts a backslash is escaped as ``\0``, and the two markers as ``\1`` and
    ``\2``; a newline in a role is escaped as ``\3``. This prevents content from injecting or
    terminating a turn. The loss mask covers the texts of the ``trained_roles``.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Markers of this form cannot overlap each other or arise from escaping.
        markers = {self.opening, self.closing}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<[^<>\\\n]+>", marker) for marker in markers
        ):
            raise ValueError("markers must be two different names in angle brackets")

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        reserved = ["\\", self.opening, self.closing, *(["\n"] if in_role else [])]
        return [(lit(token), lit(f"\\{index}")) for index, token in enumerate(reserved)]

    def escape(self, text: Column, in_role: bool = False) -> Column:
        for token, escaped in self._codes(in_role):
            text = replace(text, token, escaped)
        return text

    def unescape(self, text: Column, in_role: bool = False) -> Column:
        for token, escaped in reversed(self._codes(in_role)):
            text = replace(text, escaped, token)
        return text

    def _pieces(self, turns: Column) -> Column:
        """Return a flat array with three strings per turn: header, escaped text and footer."""

        def render_turn_parts(turn: Column) -> Column:
            role = self.escape(coalesce_empty(turn.role), in_role=True)
            header = concat(lit(self.opening), role, lit("\n"))
            return array(
                header, self.escape(coalesce_empty(turn.text)), lit(f"{self.closing}\n")
            )

        return flatten(transform(turns, render_turn_parts))

    def render(self, turns: Column) -> Column:
        return array_join(self._pieces(turns), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return ``(start, end)`` of each trained text in ``render(turns)``, in code points."""

        @pandas_udf("array<int>")
        def compute_text_ends(lengths: pd.Series) -> pd.Series:
            return lengths.map(
                lambda part_lengths: np.cumsum(part_lengths)[1::3], na_action="ignore"
            )

        def build_span(turn: Column, end: Column) -> Column:
            start = end - length(self.escape(coalesce_empty(turn.text)))
            return when(
                turn.role.isin(*self.trained_roles), record(start=start, end=end)
            )

        ends = compute_text_ends(transform(self._pieces(turns), length))
        return array_compact(zip_with(turns, ends, build_span))

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(rendered: Column) -> Column:
            header = substring_index(rendered, "\n", 1)
            return record(
                role=self.unescape(
                    substr(header, lit(len(self.opening) + 1)), in_role=True
                ),
                text=self.unescape(substr(rendered, length(header) + 2)),
            )

        return transform(
            array_remove(split(formatted, f"\\Q{self.closing}\\E\n"), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and joined without a separator."""

        @pandas_udf("string")
        def concat_spans(
            texts: pd.Series, starts: pd.Series, ends: pd.Series
        ) -> pd.Series:
            return pd.Series(
                text and "".join(text[start:end] for start, end in zip(*bounds))
                for text, *bounds in zip(texts, starts, ends)
            )

        return self.unescape(concat_spans(formatted, spans.start, spans.end))


def _estimate_turn_bytes() -> Column:
    return (
        octet_length(coalesce_empty("role"))
        + octet_length(coalesce_empty("text"))
        + _TURN_OVERHEAD_BYTES
    )


def _sorted_turns() -> Column:
    role, text = (coalesce_empty(name).alias(name) for name in ("role", "text"))
    sortable_turn = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    sorted_turns = sort_array(collect_list(sortable_turn))
    return transform(
        sorted_turns, lambda turn: record(role=turn.role, text=turn.text)
    ).alias("turns")


def split_by_length(
    df: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into short conversations (``group_turns``) and long (``group_turn_segments``)."""
    sizes = df.groupBy("conv_id").agg(F.sum(_estimate_turn_bytes()).alias("bytes"))
    long_conversations = materialize(
        sizes.where(col("bytes") > segment_bytes).select("conv_id")
    )
    turns = df.alias("turns")
    long_ids = broadcast_if_small(long_conversations).alias("long")
    join_condition = col("turns.conv_id").eqNullSafe(col("long.conv_id"))
    return turns.join(long_ids, join_condition, "left_anti"), turns.join(
        long_ids, join_condition, "left_semi"
    )


def group_turns(df: DataFrame) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into one ``(conv_id, turns)`` per conversation.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null id form one conversation. Use
    ``group_turn_segments`` for conversations that are too large for a single row.
    """
    return df.groupBy("conv_id").agg(_sorted_turns())


def group_turn_segments(df: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Like ``group_turns``, but return ``(conv_id, run, turns)`` segments with increasing ``run``.

    A segment exceeds ``segment_bytes`` by at most two turns. The first two turns stay together, so
    a single exchange is never split. A conversation's segments are distributed across partitions.
    """
    turns = df.select(
        "conv_id",
        "turn",
        *(coalesce_empty(name).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    preceding_bytes = F.sum(_estimate_turn_bytes()).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -2)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        turns.withColumn(
            "run", floor(coalesce(preceding_bytes, lit(0)) / segment_bytes)
        )
        .repartition(num_partitions, "conv_id", "run")
        .groupBy("conv_id", "run")
        .agg(_sorted_turns())
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    column: str = "record",
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Apply ``normalize_turns``, then add the ``formatted`` text and its ``loss_spans``.

    Both are null when ``turns`` is null. A chat without a trained turn has no spans, and an empty
    trained text has an empty span. Empty input gives an empty result.
    """
    turns = col("turns")
    return normalize_turns(records, column, layouts).withColumns(
        {"formatted": template.render(turns), "loss_spans": template.loss_spans(turns)}
    )


def _extract_chat_contents(
    chats: DataFrame, template: ChatTemplate, *keys: str
) -> DataFrame:
    """Return each chat's summary counts, and the ``plain`` and ``masked`` bytes to be hashed."""
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return chats.select(
        *keys,
        "layout",
        template.parse(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("masked"),
        length(formatted).cast("long").alias("formatted_chars"),
    ).select(
        *keys,
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("plain"),
        length("masked").cast("long").alias("loss_chars"),
        col("masked").cast("binary"),
        "formatted_chars",
        "layout",
    )


def summarize_formatted_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests from each chat's ``formatted`` text and ``loss_spans``.

    They are derived from those two columns alone, so they reflect what a trainer would see.
    """
    digests = {name: sha2(name, 256) for name in _DIGEST_COLUMNS}
    return (
        _extract_chat_contents(chats, template, "conv_id")
        .withColumns(digests)
        .withColumnsRenamed(_DIGEST_COLUMNS)
    )


def _merge_segment_summaries(segments: Iterator[dict]) -> dict:
    """Accumulate a conversation's counts and digests, one segment at a time."""
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    digests = {name: sha256() for name in _DIGEST_COLUMNS}
    layout = None
    for segment in segments:
        if segment["layout"] is None:
            return {}
        layout = layout or segment["layout"]
        for name in counts:
            counts[name] += segment[name]
        for name, digest in digests.items():
            digest.update(segment[name])
    hex_digests = {
        _DIGEST_COLUMNS[name]: digest.hexdigest() for name, digest in digests.items()
    }
    return {**counts, **hex_digests, "layout": layout}


def summarize_formatted_segments(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``summarize_formatted_chats``, but treat each conversation's segments as one text.

    The layout comes from the first segment. If any segment has a null layout, the conversation's
    summary columns are null.
    """
    schema = summarize_formatted_chats(segments, template).schema
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_segment_summaries(conv_rows)}],
                arrow_schema,
            )

    return (
        _extract_chat_contents(segments, template, "conv_id", "run")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
        .mapInArrow(summarize_partition, schema)
    )
