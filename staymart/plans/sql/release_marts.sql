-- The four stages of a release of correctly built marts.
WITH faults AS (
    SELECT mart_name FROM validate_marts WHERE NOT passed
    UNION ALL SELECT mart_name FROM validate_registry WHERE status <> 'ok'
), stages (stage_no, stage, table_count, row_count, failures) AS (
    SELECT 1, 'build_analytics', count(*), sum(row_count), 0 FROM build_analytics
    UNION ALL SELECT 2, 'build_extra_marts', count(*), sum(row_count), 0 FROM build_extra_marts
    UNION ALL SELECT 3, 'validate_marts', count(*), sum(row_count), (SELECT count(*) FROM faults) FROM validate_marts
    UNION ALL SELECT 4, 'publish_marts', count(*), sum(row_count), 0 FROM validate_marts
)
SELECT
    stage_no, stage,
    CASE WHEN is_skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(is_skipped, NULL, COLUMNS('^(table_count|row_count|failures)$'))::BIGINT AS "\1"
FROM (SELECT *, stage_no = 4 AND EXISTS (SELECT 1 FROM faults) AS is_skipped FROM stages)
