-- Users, bookers and repeat bookers of the train files.
WITH parsed AS (
    SELECT
        len(fields) = 24 AS is_whole,
        if(is_whole, TRY_CAST(regexp_extract(fields[8], '^[+-]?\d+$') AS BIGINT), NULL) AS user_id,
        TRY_CAST(regexp_extract(fields[19], '^[+-]?\d+$') AS BIGINT) AS is_booking
    FROM csv_fields
    WHERE dataset = 'train'
)
SELECT
    count(*) FILTER (is_whole) AS processed_rows,
    count(*) FILTER (NOT is_whole) AS malformed_rows,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (bookings > 0) AS bookers,
    count(DISTINCT user_id) FILTER (bookings > 1) AS repeat_bookers,
    repeat_bookers / nullif(users, 0) AS repeat_share_of_users,
    repeat_bookers / nullif(bookers, 0) AS repeat_share_of_bookers
FROM (SELECT *, count(*) FILTER (is_booking = 1) OVER (PARTITION BY user_id) AS bookings FROM parsed)
