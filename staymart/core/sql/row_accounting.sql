-- Row counts of each log from raw to eligible.
SELECT
    source_dataset,
    count(*) AS raw_rows,
    count(*) AS staging_rows,
    count(*) FILTER (duplicate_group_size > 1) AS duplicates_flagged,
    count(*) FILTER (duplicate_rank > 1) AS duplicates_removed,
    100 * duplicates_removed / raw_rows AS removed_pct,
    count(*) FILTER (duplicate_rank = 1) AS core_rows,
    count(user_id) FILTER (duplicate_rank = 1 AND source_dataset = 'train' AND year(event_ts) BETWEEN 2013 AND 2016)
        AS eligible_rows
FROM stg_interaction
GROUP BY source_dataset
