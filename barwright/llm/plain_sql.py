"""Reference DuckDB SQL over ``documents`` for some of the built-in queries."""

LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY source) AS pages
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, pages, unnest(parts) AS line,
                 generate_subscripts(parts, 1) AS place
          FROM split)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS holders FROM lines
), judged AS (
    SELECT *, trimmed <> '' AND holders >= 3 AND holders / pages > 0.02 AS removed FROM counted
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
           first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""
