-- Every value of every mart, as text and, in numeric columns, as a number.
SELECT
    *,
    lower(regexp_extract(row_type, '[( ]"?' || column_name || '"? (\w+)', 1)) AS sql_type,
    content ->> column_name AS cell,
    if(sql_type IN ('integer', 'bigint', 'double'), cell::DOUBLE, NULL) AS number
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM mart_rows)
