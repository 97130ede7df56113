SELECT
    date_trunc('hour', click_time) AS hour_start, ad_id,
    count(*) FILTER (received_time <= click_time + INTERVAL 1 HOUR) AS on_time_clicks,
    count(*) FILTER (received_time > click_time + INTERVAL 1 HOUR) AS late_clicks
FROM clicks GROUP BY ALL
