-- Each eligible event with what its user had done strictly before it.
WITH marked AS (
    SELECT
        *,
        coalesce(event_ts > lag(event_ts) OVER in_order + INTERVAL 1800 SECOND, true) AS opens_session,
        destination_id IS NOT NULL AND row_number() OVER at_place = 1 AS is_new_destination
    FROM eligible_events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts),
        at_place AS (PARTITION BY user_id, destination_id ORDER BY event_ts)
)
SELECT
    source_row_id, user_id, event_ts, is_booking,
    count(*) OVER history AS prior_events,
    count(*) FILTER (opens_session) OVER history AS prior_sessions,
    count(*) FILTER (is_new_destination) OVER history AS prior_destinations,
    count(*) FILTER (booked = 1) OVER history AS prior_bookings,
    count(destination_id) FILTER (booked = 1) OVER (
        PARTITION BY user_id, destination_id ORDER BY event_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS prior_destination_bookings,
    event_date - max(event_date) OVER history AS days_since_last_event,
    event_date - max(event_date) FILTER (booked = 1) OVER history AS days_since_last_booking
FROM marked
WINDOW history AS (
    PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
