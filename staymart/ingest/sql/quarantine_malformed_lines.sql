-- The lines with a wrong number of fields.
SELECT
    file_name, line_no, dataset,
    len(fields) AS field_count,
    CASE dataset WHEN 'train' THEN 24 WHEN 'test' THEN 22 WHEN 'destinations' THEN 150 END::BIGINT AS expected_fields,
    line
FROM csv_fields
WHERE field_count <> expected_fields
