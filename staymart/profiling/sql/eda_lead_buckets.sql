-- The weighted booking rate by band of planning horizon.
SELECT
    ['invalid', '0', '1-3', '4-7', '8-14', '15-30', '31-60', '61-120', '121+'][
        1 + len([b FOR b IN [0, 1, 4, 8, 15, 31, 61, 121] IF checkin_date - event_date >= b])
    ] AS lead_bucket,
    count(*) AS row_count,
    sum(weight)::BIGINT AS events,
    100 * sum(booked_weight) / nullif(events, 0) AS booking_event_rate_pct
FROM dated_train_rows
WHERE checkin_date - event_date IS NOT NULL
GROUP BY lead_bucket
