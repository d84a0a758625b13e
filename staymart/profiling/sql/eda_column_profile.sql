-- Missing values, cardinality and range of every raw column.
SELECT
    column_name,
    count(*) AS row_count,
    row_count - count(cell) AS missing_count,
    100 * missing_count / row_count AS missing_pct,
    count(DISTINCT cell) AS distinct_count,
    min(TRY_CAST(cell AS DOUBLE)) FILTER (column_name NOT IN ('date_time', 'srch_ci', 'srch_co')) AS min_value,
    max(TRY_CAST(cell AS DOUBLE)) FILTER (column_name NOT IN ('date_time', 'srch_ci', 'srch_co')) AS max_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM train_log) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
