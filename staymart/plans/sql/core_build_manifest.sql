-- The figures that the manifest of a correct core build holds.
WITH entries (section, item, figures) AS (
    SELECT 'table', table_name, to_json(struct_pack(row_count, null_pk, duplicate_pk_groups)) FROM build_core
    UNION ALL SELECT 'quality', flag, to_json({flagged_rows: sum(flagged_rows)}) FROM stg_quality_counts GROUP BY flag
    UNION ALL SELECT 'duplicates', 'all',
        to_json({duplicates_flagged: sum(duplicates_flagged), duplicates_removed: sum(duplicates_removed)})
        FROM row_accounting
    UNION ALL SELECT 'mapping', mapping, to_json(struct_pack(violations)) FROM mapping_stability
        WHERE mapping IN ('user_location', 'market_geography', 'site_continent', 'destination_type')
    UNION ALL SELECT 'integrity', check_name, to_json(struct_pack(violations)) FROM core_integrity_checks
    UNION ALL SELECT 'distance', 'all',
        to_json(struct_pack(
            raw_missing_rows, imputed_rows, final_missing_rows, minimum_support := 5, holdout_modulus := 10
        ))
        FROM distance_summary
    UNION ALL SELECT 'used_level', unnest(['city_destination', 'city_market', 'region_destination', 'region_market']),
        to_json({fallback_order: unnest([1, 2, 3, 4])})
    UNION ALL SELECT 'holdout', imputation_level || ':' || min_support,
        to_json(struct_pack(
            holdout_rows, covered_rows, coverage_pct, mae, median_absolute_error, p90_absolute_error, average_support
        ))
        FROM mart_distance_quality
)
SELECT section, item, measure, json_extract_string(figures, measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(figures)) AS measure FROM entries)
