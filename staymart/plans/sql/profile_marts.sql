-- Type, nulls, distinct values and grain role of every mart column.
SELECT
    mart_name, column_name,
    CASE sql_type WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' ELSE sql_type END AS data_type,
    count(*) AS row_count,
    row_count - count(cell) AS null_count,
    null_count / row_count AS null_share,
    if(sql_type = 'double', NULL, count(DISTINCT cell)) AS distinct_count,
    list_contains(grain, column_name) AS is_grain_key
FROM mart_cells
GROUP BY mart_name, column_name, sql_type, grain
