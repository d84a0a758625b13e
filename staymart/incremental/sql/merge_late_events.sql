-- What each delivery inserts and updates, and the size of the deduplicated log after it.
WITH arrivals AS (
    SELECT *, TIMESTAMP '-infinity' AS loaded_at FROM train_log
    UNION ALL
    SELECT * EXCLUDE (source_file) FROM train_late
), sightings AS (
    SELECT loaded_at, count(*) AS copies, loaded_at = min(loaded_at) OVER (PARTITION BY content) AS is_first
    FROM (SELECT loaded_at, struct_pack(*COLUMNS(* EXCLUDE (loaded_at))) AS content FROM arrivals)
    GROUP BY loaded_at, content
)
SELECT
    loaded_at,
    sum(copies)::BIGINT AS delivered_rows,
    count(*) FILTER (is_first) AS inserted_rows,
    count(*) FILTER (NOT is_first) AS updated_rows,
    (sum(inserted_rows) OVER (ORDER BY loaded_at))::BIGINT AS table_rows,
    (sum(delivered_rows) OVER (ORDER BY loaded_at))::BIGINT AS table_copies
FROM sightings
GROUP BY loaded_at
QUALIFY isfinite(loaded_at)
