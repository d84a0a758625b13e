-- Users by their exact number of bookings.
WITH per_user AS (SELECT sum(booked)::BIGINT AS bookings FROM eligible_events GROUP BY user_id)
SELECT bookings, count(*) AS users, count(*) / (SELECT count(*) FROM per_user) AS user_share
FROM per_user
GROUP BY bookings
