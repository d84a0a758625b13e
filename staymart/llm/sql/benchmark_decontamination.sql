WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_id, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
windows AS MATERIALIZED (
    SELECT id AS item_id, run FROM runs WHERE is_item AND (place = 1 OR len(run) = 10)
),
hits AS (
    SELECT row_id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT row_id, place, size, run[:size] AS run
          FROM runs, (SELECT DISTINCT len(run) AS size FROM windows)
          WHERE NOT is_item AND len(run) >= size)
    JOIN windows USING (run)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (row_id)
WHERE NOT is_item
GROUP BY row_id, id
