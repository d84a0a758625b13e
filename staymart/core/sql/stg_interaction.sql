-- Both logs with row numbers and duplicate marks.
WITH packed AS (
    SELECT
        *,
        struct_pack(
            site_name, posa_continent, user_location_country, user_location_region, user_location_city,
            orig_destination_distance, user_id, is_mobile, is_package, channel, srch_adults_cnt, srch_children_cnt,
            srch_rm_cnt, srch_destination_id, srch_destination_type_id, is_booking, cnt, hotel_continent,
            hotel_country, hotel_market, hotel_cluster
        ) AS copied
    FROM dated_rows
), placed AS (
    SELECT
        *,
        coalesce(id, row_number() OVER (
            PARTITION BY source_dataset
            ORDER BY date_time, srch_ci, srch_co,
                struct_update(copied, orig_destination_distance := coalesce(orig_destination_distance, '-inf'))
        )) AS source_row_id
    FROM packed
)
SELECT
    source_dataset, source_row_id, event_ts, checkin_date, checkout_date,
    srch_ci AS raw_srch_ci, srch_co AS raw_srch_co, unnest(copied),
    row_number() OVER (duplicates ORDER BY source_row_id) AS duplicate_rank,
    count(*) OVER duplicates AS duplicate_group_size
FROM placed
WINDOW duplicates AS (PARTITION BY source_dataset, event_ts, srch_ci, srch_co, copied)
