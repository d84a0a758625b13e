-- Every event at each of the seven levels, with the medians of its group with and without the hold-out.
WITH placed AS (
    SELECT
        event_id,
        orig_destination_distance AS distance,
        source_row_id % 10 = 0 AS held_out,
        unnest(range(7)) AS priority,
        unnest(['city_destination', 'city_market', 'region_destination', 'region_market', 'country_destination',
                'country_market', 'country_hotel_country']) AS imputation_level,
        unnest(repeat([user_location_city], 2) || repeat([user_location_region], 2)
               || repeat([user_location_country], 3)) AS origin_id,
        unnest(repeat([destination_id, hotel_market], 3) || [hotel_country]) AS target_id
    FROM wide_events
), usable AS (
    SELECT *, if(origin_id IS NULL OR target_id IS NULL, NULL, distance) AS known FROM placed
)
SELECT
    *,
    count(known) OVER peers AS observations,
    median(known) OVER peers AS median_distance,
    count(if(held_out, NULL, known)) OVER peers AS support,
    abs(distance - median(if(held_out, NULL, known)) OVER peers) AS miss
FROM usable
WINDOW peers AS (PARTITION BY priority, origin_id, target_id)
