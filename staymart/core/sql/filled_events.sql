-- The eligible events with their filled distances.
SELECT * FROM eligible_events JOIN impute_distance USING (event_id)
