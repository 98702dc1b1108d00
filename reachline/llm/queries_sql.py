"""Brute-force DuckDB SQL for exact passage and line deduplication, checking every window."""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), ranked AS (
    SELECT *, place + 19 <= n
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
    FROM windows
), marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM ranked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES = r"""
WITH docs AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text != ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs
), contents AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
), runs AS (
    SELECT doc_id, place AS first_line, place AS last_line, [content] AS run
    FROM contents WHERE content != ''
    UNION ALL
    SELECT doc_id, place, lead(place) OVER ahead, [content, lead(content) OVER ahead]
    FROM contents WHERE content != ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM runs WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM later
        WHERE later.doc_id = lines.doc_id AND place BETWEEN first_line AND last_line) AS gone
    FROM lines
)
SELECT doc_id,
    CASE WHEN any_value(text) IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') END AS text,
    count(line) AS n_lines, count(*) FILTER (gone) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
