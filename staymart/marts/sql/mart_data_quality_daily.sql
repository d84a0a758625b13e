-- Daily shares of events with missing, imputed or invalid values.
SELECT
    date_key,
    count(*) AS "rows",
    sum(weight)::BIGINT AS weighted_events,
    count_if(distance_raw IS NULL) / "rows" AS missing_distance_share,
    count(distance_imputation_support) / "rows" AS imputed_distance_share,
    count_if(lead_days IS NULL) / "rows" AS invalid_lead_time_share,
    count_if(stay_nights IS NULL) / "rows" AS invalid_stay_share,
    count_if(q_zero_travelers) / "rows" AS zero_party_share,
    count_if(quality_issue_count > 0) / "rows" AS quality_issue_share
FROM filled_events
GROUP BY date_key
