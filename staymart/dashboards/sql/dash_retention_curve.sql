-- The repeat-booking curve over all cohorts.
SELECT
    months_since_first_booking,
    sum(COLUMNS('^(cohort_users|returned_bookers|bookings)$'))::BIGINT AS "\1",
    sum(returned_bookers) / sum(cohort_users) AS retention_rate
FROM mart_retention_cohort
GROUP BY months_since_first_booking
