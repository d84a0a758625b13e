-- Control figures without and with the late deliveries.
WITH runs AS (
    SELECT false AS is_rerun, * FROM train_log
    UNION ALL SELECT true, * FROM train_log
    UNION ALL SELECT true, * EXCLUDE (source_file, loaded_at) FROM train_late
), dated AS (
    SELECT
        *,
        runs AS whole_row,
        if(strftime(TRY_CAST(date_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_time,
           TRY_CAST(date_time AS DATE), NULL) AS event_date,
        TRY_CAST(regexp_extract(COLUMNS('^srch_(c[io])$'), '^ *(\d{4}-\d\d?-\d\d?)( \d\d:\d\d:\d\d)? *$', 1) AS DATE)
            AS "\1"
    FROM runs
), figures AS (
    SELECT
        is_rerun,
        count(*) AS "rows",
        count(DISTINCT whole_row) AS distinct_rows,
        count(DISTINCT user_id) AS users,
        coalesce(sum(cnt), 0)::BIGINT AS weighted_events,
        count(*) FILTER (is_booking = 0) AS click_rows,
        count(*) FILTER (is_booking = 1) AS booking_rows,
        count(*) - count(orig_destination_distance) AS missing_distance,
        count(*) - count(ci) AS missing_checkin,
        count(*) - count(co) AS missing_checkout,
        count(*) FILTER (ci < event_date) AS checkin_before_event,
        count(*) FILTER (co < ci) AS checkout_before_checkin,
        count(*) FILTER (co = ci) AS same_day_stay
    FROM dated
    GROUP BY is_rerun
)
SELECT
    metric,
    max(if(is_rerun, 0, value)) AS previous_value,
    max(if(is_rerun, value, 0)) AS current_value,
    current_value - previous_value AS delta,
    delta = 0 AS is_match
FROM figures UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (is_rerun))))
GROUP BY metric
