-- Every day between the first and the last accepted date of the logs.
WITH seen AS (
    SELECT unnest([event_date, checkin_date, checkout_date]) AS d FROM dated_rows
), days AS (
    SELECT min(d) + unnest(range(max(d) - min(d) + 1))::INTEGER AS d FROM seen WHERE year(d) BETWEEN 2013 AND 2016
)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_key,
    d AS full_date,
    year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter,
    format('{}-Q{}', year(d), quarter(d)) AS year_quarter,
    month(d)::INTEGER AS month,
    monthname(d) AS month_name,
    left(d::VARCHAR, 7) AS year_month,
    weekofyear(d)::INTEGER AS iso_week,
    day(d)::INTEGER AS day_of_month,
    dayofyear(d)::INTEGER AS day_of_year,
    isodow(d)::INTEGER AS day_of_week,
    dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend,
    ['winter', 'spring', 'summer', 'autumn'][quarter(d + INTERVAL 1 MONTH)] AS season
FROM days
