WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place, regexp_full_match(line, '[ \t\v\f\r]*') AS is_blank
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)
),
firsts AS MATERIALIZED (
    SELECT line, min(place) AS place, length(line) AS size FROM lines GROUP BY line
),
-- Two edits cannot damage all of the first three tens of characters.
pairs AS MATERIALIZED (
    SELECT later.place, earlier.line AS a, later.line AS b
    FROM firsts AS earlier
    JOIN firsts AS later ON later.size BETWEEN earlier.size - 2 AND earlier.size + 2 AND earlier.place < later.place
    WHERE least(earlier.size, later.size) >= 30
        AND (contains(b, a[:10]) OR contains(b, a[11:20]) OR contains(b, a[21:30]))
),
-- DuckDB counts edits in bytes, so the other characters of each pair stand in as control characters.
near AS (
    SELECT place
    FROM (
        SELECT
            *,
            array_to_string(list_distinct(regexp_extract_all(a || b || 'é', '[^\x00-\x7F]')), '') AS wide,
            array_to_string([chr(code::INTEGER) FOR code IN range(1, 32) IF code NOT IN (9, 13)], '') AS narrow
        FROM pairs
    )
    WHERE levenshtein(translate(a, wide, narrow), translate(b, wide, narrow)) <= 2
),
marked AS (
    SELECT *, is_blank OR place IN (SELECT place FROM firsts) AND NOT is_near AS is_kept
    FROM (SELECT *, NOT is_blank AND place IN (SELECT place FROM near) AS is_near FROM lines)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (NOT is_kept) AS n_removed,
    count(*) FILTER (is_near) AS n_near,
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_kept), '') AS kept_text
FROM marked
GROUP BY doc_id
