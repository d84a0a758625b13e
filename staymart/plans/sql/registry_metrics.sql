-- Every sound metric of the registry, in total and per period.
WITH terms AS (
    SELECT
        mart_name, item AS metric, split_part(item, '__', 1) AS function, cell, number,
        unnest(['all', json_extract_string(content, list_intersect(json_keys(content), [time_column])[1])]) AS period
    FROM validate_registry
    JOIN mart_cells USING (mart_name)
    JOIN mart_registry USING (mart_name)
    WHERE kind = 'metric' AND status = 'ok' AND item = function || '__' || column_name
        AND (function = 'count' OR sql_type IN ('integer', 'bigint', 'double'))
)
SELECT
    mart_name, metric, period,
    CASE function
        WHEN 'sum' THEN sum(number) WHEN 'avg' THEN avg(number) WHEN 'min' THEN min(number)
        WHEN 'max' THEN max(number) ELSE count(cell)
    END AS value
FROM terms
WHERE period IS NOT NULL
GROUP BY mart_name, metric, function, period
