-- Staged rows with their quality flags.
SELECT *, list_sum([distance_is_missing, *COLUMNS('^q_')]::INTEGER[])::BIGINT AS quality_issue_count
FROM (
    SELECT
        *,
        orig_destination_distance IS NULL AS distance_is_missing,
        checkin_date IS NULL AS q_missing_checkin,
        checkout_date IS NULL AS q_missing_checkout,
        (checkin_date - event_ts::DATE < 0) IS TRUE AS q_checkin_before_event,
        (checkout_date - checkin_date < 0) IS TRUE AS q_checkout_before_checkin,
        (checkout_date - checkin_date = 0) IS TRUE AS q_same_day_stay,
        (srch_adults_cnt = 0) IS TRUE AS q_zero_adults,
        (srch_rm_cnt = 0) IS TRUE AS q_zero_rooms,
        (srch_adults_cnt + srch_children_cnt = 0) IS TRUE AS q_zero_travelers,
        (year(event_ts) NOT BETWEEN 2013 AND 2016
            OR year(checkin_date) NOT BETWEEN 2013 AND 2016
            OR year(checkout_date) NOT BETWEEN 2013 AND 2016) IS TRUE AS q_extreme_future_date,
        duplicate_group_size > 1 AS q_exact_duplicate
    FROM stg_interaction
)
