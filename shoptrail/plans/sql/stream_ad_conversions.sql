SELECT
    click_time::DATE AS click_day, ad_id, count(*) AS click_count, count(*) FILTER (converted) AS converted_clicks,
    converted_clicks / click_count AS conversion_rate
FROM (
    SELECT
        *,
        EXISTS (
            FROM actions a
            WHERE a.is_order AND a.user_id = c.user_id AND a.time BETWEEN click_time AND click_time + INTERVAL 30 MINUTES
        ) AS converted
    FROM (SELECT DISTINCT * FROM clicks) c
)
GROUP BY click_day, ad_id
