-- The train lines as the log's columns, and whether each line fits their types.
WITH padded AS (
    SELECT file_name, line, [nullif(field, '') FOR field IN list_resize(fields, 24)] AS text
    FROM csv_fields
    WHERE dataset = 'train'
), typed AS (
    SELECT
        *,
        [TRY_CAST(regexp_extract(field, '^[+-]?\d+$') AS BIGINT) FOR field IN text] AS whole,
        TRY_CAST(regexp_extract(text[7], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS distance
    FROM padded
)
SELECT
    file_name,
    line <> ''
        AND (text[7] IS NULL OR isfinite(distance)) IS TRUE
        AND [i FOR i IN range(2, 25) IF i NOT IN (7, 12, 13) AND text[i] IS NOT NULL AND whole[i] IS NULL] = []
        AS fits,
    text[1] AS date_time, whole[2] AS site_name, whole[3] AS posa_continent, whole[4] AS user_location_country,
    whole[5] AS user_location_region, whole[6] AS user_location_city, distance AS orig_destination_distance,
    whole[8] AS user_id, whole[9] AS is_mobile, whole[10] AS is_package, whole[11] AS channel,
    text[12] AS srch_ci, text[13] AS srch_co, whole[14] AS srch_adults_cnt, whole[15] AS srch_children_cnt,
    whole[16] AS srch_rm_cnt, whole[17] AS srch_destination_id, whole[18] AS srch_destination_type_id,
    whole[19] AS is_booking, whole[20] AS cnt, whole[21] AS hotel_continent, whole[22] AS hotel_country,
    whole[23] AS hotel_market, whole[24] AS hotel_cluster
FROM typed
