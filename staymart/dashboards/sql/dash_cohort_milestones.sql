-- Retention of each cohort after one, three and six months.
SELECT cohort_month, cohort_users, rates[1] AS retention_1, rates[3] AS retention_3, rates[6] AS retention_6
FROM (
    SELECT cohort_month, cohort_users, map(list(months_since_first_booking), list(booking_retention_rate)) AS rates
    FROM mart_retention_cohort
    GROUP BY cohort_month, cohort_users
)
