"""DuckDB SQL reference implementations for some of `queries`. Not optimized for scale."""

# Reproduces the columns of `quality_verdicts` up to and including `base_failed`.
QUALITY_COUNTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word, lead(word, 1) OVER onward AS second, lead(word, 2) OVER onward AS third
    FROM placed WINDOW onward AS (PARTITION BY doc ORDER BY place)
), twins AS (
    SELECT doc, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc, word, second, third) > 1
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS covered FROM twins) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc)
"""

# Reproduces the per-pattern match counts of `secret_findings`.
SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(
        regexp_extract_all(text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 2),
        lambda found: length(found) >= 12)) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{14,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{16,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""
