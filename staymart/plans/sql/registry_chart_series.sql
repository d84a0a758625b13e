-- Every sound metric of the marts with several key columns, per period and per value of each other key column.
WITH terms AS (
    SELECT
        mart_name, item AS metric, split_part(item, '__', 1) AS function, cell, number,
        list_intersect(json_keys(content), [time_column])[1] AS axis,
        if(axis IS NULL, 'all', json_extract_string(content, axis)) AS period,
        unnest(mart_cells.grain) AS group_column,
        unnest(grain_value) AS group_value
    FROM validate_registry
    JOIN mart_cells USING (mart_name)
    JOIN mart_registry USING (mart_name)
    WHERE kind = 'metric' AND status = 'ok' AND item = function || '__' || column_name AND len(grain_value) > 1
        AND (function = 'count' OR sql_type IN ('integer', 'bigint', 'double'))
)
SELECT
    mart_name, group_column, group_value, period, metric,
    CASE function
        WHEN 'sum' THEN sum(number) WHEN 'avg' THEN avg(number) WHEN 'min' THEN min(number)
        WHEN 'max' THEN max(number) ELSE count(cell)
    END AS value
FROM terms
WHERE period IS NOT NULL AND group_column IS DISTINCT FROM axis
GROUP BY mart_name, group_column, group_value, period, metric, function
