-- The three daily marts in long form.
WITH wide AS (
    SELECT
        full_date, bookings, bookings / row_events AS conversion, checkins_on_date, checkouts_on_date,
        missing_distance_share, imputed_distance_share, invalid_lead_time_share, invalid_stay_share,
        quality_issue_share
    FROM mart_travel_calendar_daily
    LEFT JOIN mart_product_daily USING (date_key)
    LEFT JOIN mart_data_quality_daily USING (date_key)
)
SELECT * FROM wide UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (full_date))))
