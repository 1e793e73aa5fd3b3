"""Detect license notices in documents using conditional compression.

Candidate blocks are extracted from the sentences around license keywords. Each distinct block is
compressed once as a baseline and once with each template as a raw Zstandard dictionary. If the
block contains a template, that template saves nearly as many bytes as it does when compressing its
own text. Templates are ranked by bytes saved, and the candidates are verified word by word.
"""

import re
from collections.abc import Iterator, Sequence

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    inline_outer,
    lit,
    pandas_udf,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from txnwatch.functions.columns import evaluate_once, record
from txnwatch.llm.expressions import constant, sanitize_utf8
from txnwatch.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from txnwatch.llm.license_wording import confirm_notices, normalize_words
from txnwatch.primitives.lanes import join_group_summary, salt_bitmask
from txnwatch.storage import materialize

_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|reserved|permission|redistribut|public domain|\bcc(0|\W{1,5}by\b)"
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s+(?=[^\W\d][^\sA-Z])|\.\n(?!\d)")

# Maximum context on either side of a keyword. Keywords within this distance share a block.
_CONTEXT_CHARS = 400


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Merge nearby keyword matches into spans and expand them to sentence boundaries."""
    spans: list[list[int]] = []
    for keyword in re.finditer(_LICENSE_KEYWORD_PATTERN, text):
        if spans and keyword.start() - spans[-1][1] <= _CONTEXT_CHARS:
            spans[-1][1] = keyword.end()
        else:
            spans.append(list(keyword.span()))
    for span_start, span_end in spans:
        low, high = max(span_start - _CONTEXT_CHARS, 0), min(
            span_end + _CONTEXT_CHARS, len(text)
        )
        start = max(
            [
                low,
                *(
                    match.end()
                    for match in _SENTENCE_END_PATTERN.finditer(
                        text, low, span_start + 2
                    )
                ),
            ]
        )
        next_boundary = _SENTENCE_END_PATTERN.search(text, span_end, high)
        yield min(start, span_start), next_boundary.start() if next_boundary else high


def _extract_candidate_blocks(text: Column, stride: int) -> Column:
    """Extract candidate blocks as an array of ``(offset, own, block)`` structs.

    Long spans are split into blocks that overlap by ``stride`` characters, so a notice that starts
    within the first ``own`` characters of a block is fully contained in that block.
    """

    def split_blocks(document: str) -> Iterator[tuple[int, int, str]]:
        for start, end in _find_candidate_spans(document):
            while end - start > 2 * stride:
                yield start, stride, document[start : start + 2 * stride]
                start += stride
            yield start, end - start, document[start:end]

    @pandas_udf("array<struct<offset: int, own: int, block: string>>")
    def candidate_blocks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda document: list(split_blocks(document)))

    return candidate_blocks(sanitize_utf8(text))


def _normalize_for_compression(text: str) -> bytes:
    """Encode the normalized words, padded so the compressor can match through the last word."""
    return f" {' '.join(normalize_words(text))} {'.' * 8}".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a Zstandard compressor from a raw-content dictionary.

    A negative level leaves literals uncompressed, so only matches affect the output size.
    """
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=-1, dict_data=dict_data)


def compute_compression_savings(
    blocks: Sequence[str], templates: Sequence[str]
) -> Iterator[list[int]]:
    """For each block, yield the bytes saved by using each template as the dictionary."""
    baseline_compressor = _build_compressor(_normalize_for_compression(""))
    template_compressors = [
        _build_compressor(_normalize_for_compression(template))
        for template in templates
    ]
    for normalized in map(_normalize_for_compression, blocks):
        baseline_size = len(baseline_compressor.compress(normalized))
        yield [
            baseline_size - len(compressor.compress(normalized))
            for compressor in template_compressors
        ]


def _rank_candidate_templates(
    block: Column, template_texts: list[str], min_saving: float
) -> Column:
    """Return candidates as an array of ``(saved_bytes, template)``, highest savings first."""

    @pandas_udf("array<int>")
    def compression_savings(blocks: pd.Series) -> pd.Series:
        return pd.Series(list(compute_compression_savings(blocks, template_texts)))

    thresholds = constant(
        [
            min_saving * next(compute_compression_savings([t], [t]))[0]
            for t in template_texts
        ],
        "array<double>",
    )
    savings = transform(
        compression_savings(block),
        lambda saved_bytes, idx: record(saved_bytes=saved_bytes, template=idx),
    )
    return sort_array(
        F.filter(savings, lambda x: x.saved_bytes >= thresholds[x.template]), False
    )


def _match_notices(
    block: Column, candidates: Column, template_texts: list[str]
) -> Column:
    template_words = [normalize_words(text) for text in template_texts]

    @pandas_udf(
        "array<struct<template: int, start: int, end: int, wording: string,"
        " missing: array<string>, added: array<string>>>"
    )
    def confirmed_notices(blocks: pd.Series, ranked_indices: pd.Series) -> pd.Series:
        return pd.Series(
            confirm_notices(text, {int(idx): template_words[idx] for idx in indices})
            for text, indices in zip(blocks, ranked_indices)
        )

    return confirmed_notices(block, candidates.template)


def find_notices(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_saving: float = 0.2,
) -> DataFrame:
    """Return one row per license notice found in the documents.

    Each row has ``doc_id``, ``start``, ``end``, ``license``, ``category`` and match details. A
    template is a candidate if it saves at least a ``min_saving`` fraction of the bytes it saves on
    its own text. ``wording`` is "exact", "reworded", or "altered" if the ``missing`` or ``added``
    words include a version, license name or negation. Offsets are in code points, and ``end`` is
    exclusive. Null texts produce no rows.
    """
    template_texts = [template.text for template in templates]
    if not template_texts or not all(
        re.search(_LICENSE_KEYWORD_PATTERN, text) for text in template_texts
    ):
        raise ValueError(
            f"there must be templates, each with a cue word: {_LICENSE_KEYWORD_PATTERN}"
        )

    blocks = materialize(
        documents.where(col("text").rlike(_LICENSE_KEYWORD_PATTERN))
        .select(
            "doc_id",
            inline(
                _extract_candidate_blocks(
                    col("text"), stride=2 * max(map(len, template_texts))
                )
            ),
        )
        .withColumn("block_key", unhex(sha2("block", 256)))
    )
    block = col("block")
    candidates = col("winners")
    notices = materialize(
        blocks.groupBy("block_key", "block")
        .agg(salt_bitmask("doc_id"))
        .withColumn(
            "winners",
            evaluate_once(_rank_candidate_templates(block, template_texts, min_saving)),
        )
        .select(
            "block_key",
            "lanes",
            "winners",
            inline_outer(_match_notices(block, candidates, template_texts)),
        )
        .withColumn(
            "won", get(F.filter(candidates, lambda x: x.template == col("template")), 0)
        )
        .drop("winners")
    )
    license_info = constant(
        [
            {"license": template.license, "category": template.category}
            for template in templates
        ],
        "array<struct<license: string, category: string>>",
    )[col("template")]
    return (
        join_group_summary(blocks.drop("block"), notices, ["block_key"], by="doc_id")
        .where(col("start") < col("own"))
        .select(
            "doc_id",
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
            *(license_info[field].alias(field) for field in ("license", "category")),
            "won.saved_bytes",
            "wording",
            "missing",
            "added",
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_saving: float = 0.2,
) -> DataFrame:
    """Summarize the license notices for each input row.

    Returns ``doc_id``, ``licenses``, the most restrictive ``category``, ``needs_review`` and
    ``notices``. Altered notices set ``needs_review`` instead of contributing a license. Texts with
    no notice, including null and empty texts, get empty arrays and the category "unknown". Rows
    with the same ID (including null) share their notices. Only ``doc_id`` and ``text`` are read.
    """
    matches = find_notices(documents, templates, min_saving)
    notices_by_document = matches.groupBy(col("doc_id").alias("found_id")).agg(
        sort_array(collect_set(struct(matches.drop("doc_id").columns))).alias("notices")
    )
    notices = coalesce("notices", array())
    unaltered = F.filter(notices, lambda notice: notice.wording != "altered")
    matched_categories = array_intersect(
        array(*map(lit, reversed(CATEGORIES))), unaltered.category
    )
    return (
        documents.select("doc_id")
        .join(notices_by_document, col("doc_id").eqNullSafe(col("found_id")), "left")
        .select(
            "doc_id",
            sort_array(array_distinct(unaltered.license)).alias("licenses"),
            coalesce(get(matched_categories, 0), lit("unknown")).alias("category"),
            (size(unaltered) < size(notices)).alias("needs_review"),
            notices.alias("notices"),
        )
    )
