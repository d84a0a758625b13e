-- Volume and conversion of valid trips under six groupings.
SELECT
    concat_ws(
        '_',
        if(grouping(year_month), NULL, 'month'), if(grouping(lead_time_bucket), NULL, 'lead'),
        if(grouping(stay_length_bucket), NULL, 'stay'), if(grouping(party_segment), NULL, 'party'),
        if(grouping(is_package), NULL, 'package')
    ) AS cut,
    year_month, lead_time_bucket, stay_length_bucket, party_segment, is_package,
    count(*) AS events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    sum(booked * weight)::BIGINT AS weighted_bookings,
    avg(booked) AS booking_row_rate,
    weighted_bookings / nullif(weighted_events, 0) AS booking_weighted_event_rate
FROM eligible_events
WHERE valid_trip
GROUP BY GROUPING SETS (
    lead_time_bucket, stay_length_bucket, party_segment, is_package,
    (lead_time_bucket, stay_length_bucket), (year_month, party_segment)
)
