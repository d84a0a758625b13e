-- Date problems and date ranges of the raw train log.
SELECT
    count(*) AS row_count,
    row_count - count(checkin_date) AS missing_checkin,
    row_count - count(checkout_date) AS missing_checkout,
    count(*) FILTER (checkin_date < event_date) AS checkin_before_event,
    count(*) FILTER (checkout_date < checkin_date) AS checkout_before_checkin,
    count(*) FILTER (checkout_date = checkin_date) AS same_day_stay,
    count(*) FILTER (year(checkin_date) NOT BETWEEN 2013 AND 2016) AS outside_range_checkin,
    count(*) FILTER (year(checkout_date) NOT BETWEEN 2013 AND 2016) AS outside_range_checkout,
    min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts,
    min(checkin_date) AS min_checkin, max(checkin_date) AS max_checkin,
    min(checkout_date) AS min_checkout, max(checkout_date) AS max_checkout
FROM dated_train_rows
