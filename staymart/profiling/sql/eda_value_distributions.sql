-- Histograms of cnt and of the years of check-in and check-out.
WITH cells AS (
    SELECT
        unnest(['cnt', 'checkin_year', 'checkout_year']) AS attribute,
        unnest([cnt, year(checkin_date), year(checkout_date)]) AS value
    FROM dated_train_rows
)
SELECT attribute, value, count(*) AS row_count, 100 * row_count / sum(count(*)) OVER (PARTITION BY attribute) AS row_pct
FROM cells
WHERE value IS NOT NULL
GROUP BY attribute, value
