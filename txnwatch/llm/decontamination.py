"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each benchmark item is split into sliding word windows, and each window is treated as a set of
positional shingles. A matching passage contains all of these shingles, or all but a bounded number
when mismatches are allowed. It must therefore contain one of the window's rarest shingles (its
prefix), so only those are joined. The position of a joined shingle determines where the window
would start; if the window is within the document's bounds, the match is verified word by word.

The corpus is never shuffled. It is scanned once to count shingles and once to join the prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from txnwatch.functions.columns import record, sum_or_zero
from txnwatch.llm.expressions import coalesce_empty, exclude_documents
from txnwatch.primitives.lanes import SaltedRows
from txnwatch.storage import materialize

# ASCII letters, ASCII digits and all non-ASCII characters count as word characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Conservative estimate of the per-row or per-word overhead in a broadcast table, excluding text.
_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching benchmark text in documents.

    A window is ``window_words`` consecutive words of an item; a shorter item forms a single window.
    It matches a passage of the same length if at least a ``min_containment`` fraction of the words
    agree by position. ``shingle_words`` only affects performance. If the benchmark index would
    exceed ``broadcast_bytes``, it is split into blocks that are searched sequentially.
    """

    window_words: int = 10
    min_containment: float = 1.0
    shingle_words: int = 3
    broadcast_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")
        if min(self.window_words, self.shingle_words, self.broadcast_bytes) < 1:
            raise ValueError("sizes must be positive")


def words(text: Column | str) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only. Null yields an empty array."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        coalesce_empty(text), ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return array_remove(split(normalized, " "), "")


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Split benchmark items into sliding windows and return distinct ``(item_id, window)`` rows."""
    starts = sequence(lit(1), greatest(size("words") - length + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, length))
    return (
        benchmark.select("item_id", words("text").alias("words"))
        .filter(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _with_match_bounds(windows: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Add the ``required`` number of matching words, the shingle ``width`` and ``prefix_length``.

    Each mismatched word invalidates at most ``width`` shingles, so a prefix one longer than the
    maximum number of invalidated shingles has no false negatives. The width is reduced as needed
    for the window to have that many shingles.
    """
    length = size("window")
    required = ceil(F.round(length * settings.min_containment, 9)).cast("int")
    max_mismatches = length - greatest(required, lit(1))
    width = least(
        lit(settings.shingle_words), floor(length / (max_mismatches + 1))
    ).cast("int")
    return windows.withColumns(
        {
            "required": length - max_mismatches,
            "width": width,
            "prefix_length": max_mismatches * width + 1,
        }
    )


def _iter_broadcast_blocks(windows: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition materialized windows into blocks with an index small enough to broadcast."""
    entry_bytes = octet_length(array_join("window", "")) + _OVERHEAD_BYTES * (
        size("window") + 1
    )
    index_bytes = windows.agg(sum_or_zero(entry_bytes * col("prefix_length"))).first()[
        0
    ]
    num_blocks = index_bytes // max_bytes + 1
    for block_id in range(num_blocks):
        yield windows.filter(pmod(xxhash64("window"), lit(num_blocks)) == block_id)


def _explode_document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Return a ``(doc_id, words, place, shingle)`` row for each word position and shingle width.

    Consume the result only within whole-stage codegen, which passes ``words`` without copying it.
    A shuffle or a higher-order function would copy the document once per word.
    """
    position = col("place")
    shingles = (
        xxhash64(*(get("words", position + i) for i in range(width)))
        for width in widths
    )
    return (
        documents.select("doc_id", words("text").alias("words"))
        .select("doc_id", "words", posexplode_outer("words").alias("place", "word"))
        .select(
            "doc_id",
            "words",
            "place",
            stack(lit(len(widths)), *shingles).alias("shingle"),
        )
    )


def _select_prefix_shingles(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's rarest shingles in the corpus, with their ``offset`` in the window."""
    offsets = sequence(lit(0), size("window") - col("width"))
    shingles = windows.withColumn("offset", explode(offsets)).withColumn(
        "shingle", xxhash64(F.slice("window", col("offset") + 1, col("width")))
    )
    distinct_shingles = broadcast(shingles.select("shingle").distinct())
    counts = (
        corpus.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(counts, "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter((col("rank") <= col("prefix_length")) & col("count").isNotNull())
        .select("shingle", "offset", "window", "required")
    )


def _with_word_positions(passage: Column) -> Column:
    """Pair each word in a passage with its position, so set intersection compares by position."""
    pairs = arrays_zip(sequence(lit(1), size("window")), passage)
    return pairs.cast("array<struct<place:int,word:string>>")


def _match_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    widths = [row.width for row in windows.select("width").distinct().collect()]
    corpus = _explode_document_shingles(documents, widths or [1])
    prefixes = materialize(_select_prefix_shingles(windows, corpus))

    start = col("place") - col("offset")
    length = size("window")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    passage = F.slice("words", start + 1, length)
    match_count = size(
        array_intersect(
            _with_word_positions(passage), _with_word_positions(col("window"))
        )
    )
    return (
        corpus.join(broadcast(prefixes), "shingle")
        .filter(when(in_bounds, match_count >= col("required")))
        .select(
            "doc_id", start.alias("start"), (start + length).alias("end"), _window_key()
        )
        .distinct()
    )


def _window_key() -> Column:
    return unhex(sha2(array_join("window", " "), 256)).alias("window_key")


def find_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``(doc_id, item_id, start, end)`` for each occurrence of a benchmark window.

    ``benchmark`` has columns ``(item_id, text)``. Positions are zero-based word offsets, and
    ``end`` is exclusive. Null texts and texts without words never match. Duplicate rows count once,
    and rows with the same ID (including null) are treated as one.
    """
    item_windows = materialize(_windows(benchmark, settings.window_words))
    windows = materialize(
        _with_match_bounds(item_windows.select("window").distinct(), settings)
    )
    blocks = _iter_broadcast_blocks(windows, settings.broadcast_bytes)
    matches = reduce(
        DataFrame.union,
        (materialize(_match_windows(documents, block)) for block in blocks),
    )
    return (
        SaltedRows(matches, "window_key", by="doc_id")
        .join(item_windows.select("item_id", _window_key()))
        .select("doc_id", "item_id", "start", "end")
    )


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Compute contamination statistics for each input row.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.
    ``spans`` holds the disjoint word ranges covered by matches, and ``n_hit`` is their total
    length. Both arrays are sorted and may be empty. Items with a null ID produce hits but are
    omitted from ``item_ids``. An empty benchmark flags no documents. See ``find_occurrences`` for
    null and duplicate handling.
    """
    intervals = (
        find_occurrences(documents, benchmark, settings)
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
    )
    by_start = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = array_distinct(flatten(collect_set("item_ids")))
    hits = (
        intervals.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(by_start))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
        .groupBy(col("doc_id").alias("hit_id"))
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(item_ids).alias("item_ids"),
            collect_list(record(start=col("start"), end=col("end"))).alias("spans"),
        )
    )
    n_words = size(words("text")).cast("long")
    return (
        documents.select("doc_id", n_words.alias("n_words"))
        .join(hits, col("doc_id").eqNullSafe(col("hit_id")), "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(sort_array("spans"), array()).alias("spans"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return documents with no benchmark match, preserving all columns and duplicate rows."""
    return exclude_documents(
        documents,
        materialize(
            find_occurrences(documents, benchmark, settings).select("doc_id").distinct()
        ),
    )
