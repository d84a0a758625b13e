-- Coverage and error of the median distances on the hold-out.
WITH trials AS (
    SELECT *, if(support >= min_support, miss, NULL) AS covered_miss
    FROM (SELECT *, unnest([1, 3, 5, 10, 20, 50, 100]) AS min_support FROM distance_groups)
    WHERE held_out AND distance IS NOT NULL
)
SELECT
    imputation_level, min_support,
    count(*) AS holdout_rows,
    count(covered_miss) AS covered_rows,
    100 * covered_rows / holdout_rows AS coverage_pct,
    avg(covered_miss) AS mae,
    median(covered_miss) AS median_absolute_error,
    percentile_cont(0.9) WITHIN GROUP (ORDER BY covered_miss) AS p90_absolute_error,
    avg(if(covered_miss IS NULL, NULL, support)) AS average_support
FROM trials
GROUP BY imputation_level, min_support
