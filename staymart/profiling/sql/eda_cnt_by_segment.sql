-- Event multiplicity and its heavy tail by channel, device, package and month.
SELECT
    dimension, segment,
    count(cnt) AS row_count,
    avg(cnt) AS mean_cnt,
    max(cnt) AS max_cnt,
    100 * count(*) FILTER (cnt > 1) / nullif(row_count, 0) AS multi_event_row_pct,
    100 * count(*) FILTER (cnt >= 10) / nullif(row_count, 0) AS heavy_row_pct,
    100 * sum(if(cnt >= 10, cnt, 0)) / nullif(sum(cnt), 0) AS heavy_event_pct
FROM (SELECT *, 100 * year(event_date) + month(event_date) AS month FROM dated_train_rows)
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, is_mobile, is_package, month))
GROUP BY dimension, segment
