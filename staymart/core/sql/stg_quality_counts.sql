-- Flagged rows and flagged bookings per log and flag.
SELECT
    source_dataset, flag,
    count(*) AS total_rows,
    count(*) FILTER (raised) AS flagged_rows,
    100 * flagged_rows / total_rows AS flagged_pct,
    count(*) FILTER (raised AND is_booking = 1) AS flagged_booking_rows
FROM flagged_rows UNPIVOT (raised FOR flag IN (distance_is_missing, COLUMNS('^q_')))
GROUP BY source_dataset, flag
