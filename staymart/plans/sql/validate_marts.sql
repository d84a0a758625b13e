-- What validation reports for correctly built marts, whose only possible fault is a null in the grain.
SELECT
    mart_name,
    count(*) AS row_count,
    0::BIGINT AS duplicate_grain_groups,
    count(*) FILTER (list_count(grain_value) < len(grain)) AS null_grain_rows,
    0::BIGINT AS bad_rate_values,
    0::BIGINT AS negative_count_values,
    0::BIGINT AS constraint_violations,
    null_grain_rows = 0 AS passed
FROM mart_rows
GROUP BY mart_name
