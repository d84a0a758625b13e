WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS MATERIALIZED (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT
        *,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM placed
),
counted AS (
    SELECT row_id, place, word, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS is_repeated
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split
LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
