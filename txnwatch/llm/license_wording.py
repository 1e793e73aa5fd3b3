"""Word-level fuzzy matching of text blocks against license templates."""

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

# Captures runs of letters and version numbers, skipping numbered-list markers.
_WORD_PATTERN = re.compile(r"(?m:^[ \t*#/]*\d[.)] )|([^\W\d_]+|\d+(?:\.\d+)*)")

# Words that change the identity or terms of a license when added or removed.
_SIGNIFICANT_WORD_PATTERN = re.compile(
    r"[\d.]+|no|not|non|nor|neither|never|only|except|(non)?commercial|noderivatives|sharealike"
    r"|cc|nc|nd|sa|mit|isc|bsd|apache|mozilla|gnu|lesser|affero"
)

# Maximum number of missing and added words, as a fraction of the template's word count.
_MISMATCH_TOLERANCE = 0.2


class NoticeMatch(NamedTuple):
    """A template match within a block, with its code point offsets and wording differences."""

    template: int
    start: int
    end: int
    wording: str
    missing: list[str]
    added: list[str]


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _find_words(text: str) -> list[re.Match]:
    return [match for match in _WORD_PATTERN.finditer(text) if match[1]]


def normalize_words(text: str) -> list[str]:
    """Tokenize text into lowercase words, dropping punctuation and normalizing spelling."""
    return [_normalize_word(match[1]) for match in _find_words(text)]


def _find_alignments(
    template: list[str], block: list[str]
) -> Iterator[tuple[range, list, list]]:
    """Yield (word span, missing words, added words) for each approximate match of the template."""
    max_edits = int(_MISMATCH_TOLERANCE * len(template))
    remaining = list(block)
    while True:
        anchor = SequenceMatcher(
            None, template, remaining, autojunk=False
        ).find_longest_match()
        if anchor.size < max((len(template) - max_edits) / (max_edits + 1), 1):
            return
        window_start = max(anchor.b - anchor.a - max_edits, 0)
        window = remaining[
            window_start : anchor.b - anchor.a + len(template) + max_edits
        ]
        runs = SequenceMatcher(
            None, template, window, autojunk=False
        ).get_matching_blocks()
        alignment = {
            run.a + i: window_start + run.b + i for run in runs for i in range(run.size)
        }
        matched = set(alignment.values())
        span = range(min(matched), max(matched) + 1)
        missing = [
            word for index, word in enumerate(template) if index not in alignment
        ]
        added = [block[index] for index in span if index not in matched]
        if len(missing) + len(added) <= max_edits:
            yield span, missing, added
        else:
            span = range(anchor.b, anchor.b + anchor.size)
        remaining[span.start : span.stop] = [""] * len(span)


def _classify_wording(differences: list[str]) -> str:
    if any(map(_SIGNIFICANT_WORD_PATTERN.fullmatch, differences)):
        return "altered"
    return "reworded" if differences else "exact"


def confirm_notices(
    block: str, ranked_templates: dict[int, list[str]]
) -> list[NoticeMatch]:
    """Return the non-overlapping license notices in a block.

    ``ranked_templates`` maps each candidate template's index to its words, in rank order. Overlaps
    are resolved by preferring unaltered notices, then the highest score (matched words minus
    missing and added words).
    """
    tokens = _find_words(block)
    words = [_normalize_word(match[1]) for match in tokens]
    candidates = []
    for template_idx, template in ranked_templates.items():
        for span, missing, added in _find_alignments(template, words):
            start = tokens[span[0]].start()
            end = tokens[span[-1]].end()
            notice = NoticeMatch(
                template_idx,
                start,
                end,
                _classify_wording(missing + added),
                missing,
                added,
            )
            score = len(span) - 2 * len(added) - len(missing)
            candidates.append(((notice.wording == "altered", -score), span, notice))

    notices, used_positions = [], set()
    for _, span, notice in sorted(candidates, key=lambda candidate: candidate[0]):
        if used_positions.isdisjoint(span):
            used_positions.update(span)
            notices.append(notice)
    return notices
