"""Tests for detecting verbatim and deliberately reworded license notices in synthetic text."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from txnwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from txnwatch.llm.license_wording import confirm_notices, normalize_words
from txnwatch.llm.licenses import find_notices, scan_licenses
from txnwatch.llm.tables import DOCUMENTS

CONTEXT_TEMPLATES = ["{0}", "{1} \U0001f600.\n{0}\nSo {2}", "{1} {0} {2}", "{1} |\n{0}"]


def test_detects_every_template_at_correct_offsets_in_any_context(spark):
    cases = [
        (
            template,
            context.format(style(template.text), prose(index, 150), prose(-index, 90)),
        )
        for index, template in enumerate(TEMPLATES)
        for context in CONTEXT_TEMPLATES
        for style in (str, str.upper, lambda text: text.replace("\n", "\n * "))
    ]
    result = collect_by_id(scan_licenses(documents(spark, (text for _, text in cases))))
    for doc_id, (template, text) in enumerate(cases):
        assert result[doc_id][1:4] == (
            [template.license],
            template.category,
            False,
        ), text
        (notice,) = result[doc_id].notices
        assert normalize_words(text[notice.start : notice.end]) == normalize_words(
            template.text
        )


def test_compression_prefilter_matches_exhaustive_template_search(spark, sample_dir):
    corpus = DOCUMENTS.read(spark, sample_dir).filter("length(text) < 2500")
    all_templates = dict(
        enumerate(normalize_words(template.text) for template in TEMPLATES)
    )
    expected = [
        (row.doc_id, notice.start, notice.end, TEMPLATES[notice.template].license)
        for row in corpus.collect()
        for notice in confirm_notices(row.text, all_templates)
    ]
    assert expected
    assert_same_rows(
        find_notices(corpus).select("doc_id", "start", "end", "license"), expected
    )


def test_wording_differences_determine_classification(spark):
    mit = next(
        template.text for template in TEMPLATES if "free of charge" in template.text
    )
    texts = [
        "Distributed under the MIT licence.",
        mit.replace("and/or sell", "but not sell"),
        "Licensed under the GNU General Public License, version 4.",
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        "She lost her driving license, and had reserved a table under the trees.",
    ]
    result = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [result[n][1:4] for n in range(5)] == [
        (["MIT"], "permissive", False),
        ([], "unknown", True),
        ([], "unknown", True),
        (["CC-BY-NC-4.0", "MIT"], "restricted", False),
        ([], "unknown", False),
    ]
    assert result[1].notices[0][-3:] == ("altered", ["and", "or"], ["but", "not"])


def test_handles_edge_case_rows_and_many_consecutive_notices(spark):
    notice = "All rights reserved. "
    rows = [
        (0, None),
        (1, ""),
        *[(2, notice * 500)] * 2,
        (None, f"{prose(1, 200_000)} {notice}"),
    ]
    result = scan_licenses(with_conflicting_columns(table(spark, DOCUMENTS, rows)))
    counts = result.selectExpr("doc_id", "size(notices)")
    assert_same_rows(counts, [(0, 0), (1, 0), (2, 500), (2, 500), (None, 1)])


def test_rejects_template_without_cue_word(spark):
    with pytest.raises(ValueError, match="cue word"):
        find_notices(
            documents(spark, []),
            [LicenseTemplate("X", "permissive", "Do as you like.")],
        )
