"""DuckDB SQL equivalents of the corpus queries, for columns determined by the input data alone."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

QUALITY_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest(list_transform(range(1, len(words) - 6), lambda n: words[n:n + 7])) AS passage
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) r(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

SOURCE_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The target per weight if just the sources that fill up before this one are at their limit.
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_LOWER_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (
    SELECT doc_id, {_LOWER_WORDS_EXPR} AS words FROM documents
), windows AS (
    SELECT item_id, unnest(list_transform(range(1, greatest(len(words) - 8, 2)),
        lambda n: words[n:n + 9])) AS passage
    FROM (SELECT item_id, {_LOWER_WORDS_EXPR} AS words FROM benchmark) WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda n: words[n:n + width - 1])) AS passage
    FROM split, (SELECT DISTINCT len(passage) AS width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS covered, count(DISTINCT item) AS items,
        array_to_string(list_sort(list(DISTINCT item)), ',') AS listed
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS word
        FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

PAYLOAD_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digest, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)
    ]), '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
"""
