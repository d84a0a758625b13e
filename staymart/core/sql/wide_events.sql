-- One row per event with its features, date keys and dimension ids.
WITH kept AS (
    SELECT
        *,
        row_number() OVER (ORDER BY source_dataset, source_row_id) AS event_id,
        event_ts::DATE AS event_date,
        if(q_extreme_future_date OR checkin_date < event_date, NULL, checkin_date - event_date) AS lead_days,
        if(q_extreme_future_date OR checkout_date <= checkin_date, NULL, checkout_date - checkin_date) AS stay_nights,
        srch_adults_cnt + srch_children_cnt AS party_size,
        srch_children_cnt > 0 AS has_children,
        CASE is_booking WHEN 0 THEN 0 WHEN 1 THEN if(is_package = 1, 2, 1) END::BIGINT AS booking_value_proxy
    FROM flagged_rows
    WHERE duplicate_rank = 1
)
SELECT
    *,
    srch_destination_id AS destination_id,
    lead_days IS NOT NULL AS valid_for_lead_time,
    stay_nights IS NOT NULL AS valid_for_stay_length,
    (srch_adults_cnt > 0 AND srch_rm_cnt > 0 AND party_size > 0) IS TRUE AS valid_for_party_metrics,
    if(year(event_date) BETWEEN 2013 AND 2016, strftime(event_date, '%Y%m%d'), NULL)::BIGINT AS event_date_key,
    if(year(checkin_date) BETWEEN 2013 AND 2016, strftime(checkin_date, '%Y%m%d'), NULL)::BIGINT AS checkin_date_key,
    if(year(checkout_date) BETWEEN 2013 AND 2016, strftime(checkout_date, '%Y%m%d'), NULL)::BIGINT AS checkout_date_key,
    dense_rank() OVER (
        ORDER BY user_location_country NULLS FIRST, user_location_region NULLS FIRST, user_location_city NULLS FIRST
    ) AS user_location_id,
    dense_rank() OVER (ORDER BY site_name NULLS FIRST, posa_continent NULLS FIRST) AS platform_id,
    if(hotel_market IS NULL, NULL, dense_rank() OVER (
        ORDER BY hotel_market NULLS LAST, hotel_country NULLS FIRST, hotel_continent NULLS FIRST
    )) AS hotel_market_id,
    dense_rank() OVER (
        ORDER BY srch_adults_cnt NULLS FIRST, srch_children_cnt NULLS FIRST, srch_rm_cnt NULLS FIRST,
            stay_nights NULLS FIRST
    ) AS search_params_id
FROM kept
