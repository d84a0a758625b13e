-- The status of every mart, time column and metric of the registry.
WITH entries AS (
    SELECT *, mart_name IN (SELECT mart_name FROM mart_registry) AS is_registered
    FROM mart_registry
    FULL JOIN (SELECT DISTINCT mart_name, json_keys(content) AS names FROM mart_rows) USING (mart_name)
)
SELECT
    mart_name, 'mart' AS kind, mart_name AS item,
    CASE WHEN names IS NULL THEN 'unknown_mart' WHEN is_registered THEN 'ok' ELSE 'not_registered' END AS status
FROM entries
UNION ALL
SELECT mart_name, 'time_column', time_column, if(list_contains(names, time_column), 'ok', 'missing_column')
FROM entries
WHERE names IS NOT NULL AND time_column <> ''
UNION ALL
SELECT
    mart_name, 'metric', item,
    CASE
        WHEN NOT contains(item, '__') THEN 'malformed'
        WHEN split_part(item, '__', 1) NOT IN ('sum', 'avg', 'min', 'max', 'count') THEN 'unsupported_function'
        WHEN list_contains(names, item[strpos(item, '__') + 2:]) THEN 'ok'
        ELSE 'missing_column'
    END
FROM (SELECT *, unnest(list_distinct(metrics)) AS item FROM entries WHERE names IS NOT NULL)
