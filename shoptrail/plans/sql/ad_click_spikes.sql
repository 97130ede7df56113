WITH once AS (SELECT DISTINCT click_id, user_id, ad_id, date, date_trunc('hour', click_time) AS hour_start FROM clicks)
SELECT
    hour_start, ad_id, click_count, users, ad_clicks / day_clicks * hour_clicks AS expected_clicks,
    (click_count - expected_clicks) / sqrt(expected_clicks) AS score
FROM (SELECT date, hour_start, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS users FROM once GROUP BY ALL)
JOIN (SELECT date, ad_id, count(*) AS ad_clicks FROM once GROUP BY ALL) USING (date, ad_id)
JOIN (SELECT hour_start, count(*) AS hour_clicks FROM once GROUP BY ALL) USING (hour_start)
JOIN (SELECT date, count(*) AS day_clicks FROM once GROUP BY ALL) USING (date)
WHERE score >= 4 AND click_count >= 10
