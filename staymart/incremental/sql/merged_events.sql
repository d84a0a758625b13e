-- The eligible events of the train log and the late deliveries together, with their sessions before and after.
WITH known AS (
    SELECT DISTINCT *, false AS is_late FROM train_log
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (source_file, loaded_at) FROM train_late EXCEPT SELECT * FROM train_log)
), timed AS (
    SELECT user_id, is_booking, coalesce(cnt, 0) AS weight, is_late, TRY_CAST(date_time AS TIMESTAMP) AS t
    FROM known
    WHERE user_id IS NOT NULL AND strftime(t, '%Y-%m-%d %H:%M:%S') = date_time AND year(t) BETWEEN 2013 AND 2016
), paused AS (
    SELECT
        *,
        epoch(t - lag(t) OVER (PARTITION BY user_id ORDER BY t)) AS pause,
        NOT is_late AND (epoch(t - lag(t) OVER (PARTITION BY user_id, is_late ORDER BY t)) <= 1800) IS NOT TRUE
            AS opened_earlier_session
    FROM timed
)
SELECT *, max(if(pause <= 1800, NULL, t)) OVER (PARTITION BY user_id ORDER BY t) AS session_start_ts
FROM paused
