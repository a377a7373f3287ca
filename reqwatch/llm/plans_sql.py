"""DuckDB reference queries for the reports in ``plans`` that can be expressed in SQL."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT number, place, word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM places WINDOW in_order AS (PARTITION BY number ORDER BY place)
), repeated AS (
    SELECT number, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1
), covered AS (
    SELECT number, count(DISTINCT place + step) AS covered_words FROM repeated, range(3) AS steps (step) GROUP BY number
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (number)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
           + 4 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
           + 8 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 16 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::BIGINT
           + 32 * (100 * n_letterless_words > 20 * n_words)::BIGINT
           + 64 * (100 * n_capitals > 50 * word_chars)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits & 3 <> 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 2 AS policy_version
FROM ledger
"""

EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_rank AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_rank = 1 AS kept, text_sha256
FROM digests WINDOW by_rank AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS original FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original <> page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""
