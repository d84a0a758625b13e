-- The quality flags of every log row.
SELECT source_dataset, source_row_id, distance_is_missing, COLUMNS('^q_'), quality_issue_count
FROM flagged_rows
