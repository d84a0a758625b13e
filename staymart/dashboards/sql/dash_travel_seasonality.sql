-- Bookings and check-ins by month and by weekday.
SELECT
    if(year_month IS NULL, 'weekday', 'month') AS cut,
    coalesce(year_month, weekday) AS period,
    count(*) AS calendar_days,
    sum(bookings_made_on_date)::BIGINT AS bookings_made,
    sum(checkins_on_date)::BIGINT AS checkins,
    checkins / calendar_days AS avg_checkins_per_day
FROM (SELECT *, dayname(full_date) AS weekday FROM mart_travel_calendar_daily)
GROUP BY GROUPING SETS (year_month, weekday)
