-- Every row of both logs with its event time, check-in and check-out; null where unreadable.
SELECT
    *,
    event_ts::DATE AS event_date,
    TRY_CAST(regexp_extract(srch_ci, '^ *(\d{4}-\d\d?-\d\d?)( \d\d:\d\d:\d\d)? *$', 1) AS DATE) AS checkin_date,
    TRY_CAST(regexp_extract(srch_co, '^ *(\d{4}-\d\d?-\d\d?)( \d\d:\d\d:\d\d)? *$', 1) AS DATE) AS checkout_date
FROM (
    SELECT
        'train' AS source_dataset,
        *,
        if(strftime(TRY_CAST(date_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_time,
           TRY_CAST(date_time AS TIMESTAMP), NULL) AS event_ts
    FROM train_log
    UNION ALL BY NAME
    SELECT 'test' AS source_dataset, * EXCLUDE (date_time) REPLACE (srch_co::VARCHAR AS srch_co), date_time AS event_ts
    FROM test_log
)
