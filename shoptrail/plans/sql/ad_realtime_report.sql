SELECT
    date::DATE AS click_day, count(*) AS all_clicks, count(*) FILTER (NOT banned) AS kept_clicks,
    (SELECT coalesce(sum(click_count), 0)::BIGINT FROM province_leaders l WHERE l.date = clicks.date) AS top_clicks,
    count(DISTINCT (user_id, ad_id)) AS user_count_rows,
    count(DISTINCT (province, city, ad_id)) FILTER (NOT banned) AS stat_rows,
    (SELECT count(*) FROM province_leaders l WHERE l.date = clicks.date) AS top_rows,
    count(DISTINCT (date_trunc('minute', click_time), ad_id)) FILTER (NOT banned) AS trend_rows,
    count(DISTINCT user_id) FILTER (
        user_id IN (SELECT user_id FROM clicks GROUP BY date, user_id, ad_id HAVING count(*) >= 20)
    ) AS blacklisted_users
FROM clicks GROUP BY date
