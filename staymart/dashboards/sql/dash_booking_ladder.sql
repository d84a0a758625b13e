-- Users by number of bookings up to twenty and more, and how many of them go on to book again.
WITH per_user AS (
    SELECT sum(booked)::BIGINT AS n FROM eligible_events GROUP BY user_id
), steps AS (
    SELECT least(n, 20) AS bookings, count(*) AS users FROM per_user GROUP BY bookings
)
SELECT
    bookings,
    bookings = 20 AS is_open_ended,
    users,
    users / (SELECT count(*) FROM per_user) AS user_share,
    (SELECT count(*) FROM per_user WHERE n >= bookings) AS users_with_at_least,
    (SELECT avg(if(n > bookings, 1, 0)) FROM per_user WHERE n >= bookings AND bookings < 20) AS next_booking_rate
FROM steps
