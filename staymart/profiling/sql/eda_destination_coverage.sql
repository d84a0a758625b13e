-- How well the destination features cover the train log.
WITH searches AS (
    SELECT *, if(srch_destination_id IN (SELECT srch_destination_id FROM destinations), 1, 0) AS covered
    FROM dated_train_rows
    WHERE srch_destination_id IS NOT NULL
)
SELECT
    count(DISTINCT srch_destination_id) AS train_destination_ids,
    count(DISTINCT srch_destination_id) FILTER (covered = 1) AS covered_ids,
    train_destination_ids - covered_ids AS missing_ids,
    100 * covered_ids / nullif(train_destination_ids, 0) AS coverage_pct,
    100 * sum(covered * weight) / nullif(sum(weight), 0) AS event_coverage_pct,
    100 * avg(covered) FILTER (is_booking = 1) AS booking_coverage_pct,
    (SELECT count(*) FROM destinations ANTI JOIN searches USING (srch_destination_id)) AS unused_ids,
    (SELECT count(*) FROM destinations) - (SELECT count(*) FROM destinations WHERE COLUMNS(*) IS NOT NULL)
        AS incomplete_ids
FROM searches
