-- Sessions split where the destination, the stay (by more than three days) or the travellers change.
WITH searches AS (
    SELECT
        user_id, session_id, event_ts, weight, booked,
        min(event_ts) OVER (PARTITION BY session_id) AS session_start_ts,
        destination_id AS s_place, checkin_date AS s_in, checkout_date AS s_out,
        srch_adults_cnt AS s_adults, srch_children_cnt AS s_children, srch_rm_cnt AS s_rooms,
        row_number() OVER (
            ORDER BY event_ts, destination_id NULLS FIRST, checkin_date NULLS FIRST, checkout_date NULLS FIRST,
                srch_adults_cnt NULLS FIRST, srch_children_cnt NULLS FIRST, srch_rm_cnt NULLS FIRST
        ) AS place
    FROM session_events
), compared AS (
    SELECT *, lag(COLUMNS('^s_(.*)') IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY place) AS "p_\1"
    FROM searches
), changes AS (
    SELECT
        *,
        nullif(concat_ws(
            '+',
            if(s_place <> p_place, 'destination', NULL),
            if(abs(s_in - p_in) > 3 OR abs(s_out - p_out) > 3, 'stay', NULL),
            if(s_adults <> p_adults OR s_children <> p_children OR s_rooms <> p_rooms, 'travellers', NULL)
        ), '') AS change
    FROM compared
)
SELECT
    user_id, session_start_ts, intent_no,
    coalesce(any_value(change), 'session_start') AS opened_by,
    min(event_ts) AS intent_start_ts,
    max(event_ts) AS intent_end_ts,
    max_by(s_place, place) AS destination_id,
    max_by(s_in, place) AS checkin_date,
    max_by(s_out, place) AS checkout_date,
    max_by(s_adults, place) AS adults_cnt,
    max_by(s_children, place) AS children_cnt,
    max_by(s_rooms, place) AS room_cnt,
    count(*) AS row_count,
    sum(weight)::BIGINT AS weighted_event_count,
    sum(booked)::BIGINT AS booking_row_count
FROM (SELECT *, 1 + count(change) OVER (PARTITION BY session_id ORDER BY place) AS intent_no FROM changes)
GROUP BY user_id, session_start_ts, intent_no
