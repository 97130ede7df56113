SELECT
    time_bucket(INTERVAL 10 MINUTES, click_time) + to_minutes(10 * ahead) AS window_end, ad_id,
    count(*) AS click_count
FROM (SELECT *, unnest(range(1, 7)) AS ahead FROM clicks) GROUP BY ALL
