-- The raw train rows with their dates, weight and booked weight.
SELECT *, coalesce(cnt, 0) AS weight, if(is_booking = 1, weight, 0) AS booked_weight
FROM dated_rows
WHERE source_dataset = 'train'
