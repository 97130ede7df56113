WITH usable AS (
    SELECT
        *, strftime(click_time, '%Y-%m-%d') AS date, strftime(click_time, '%H') AS hour,
        strftime(click_time, '%M') AS minute
    FROM decoded_messages WHERE status = 'ok'
), unbanned AS (
    FROM usable ANTI JOIN ad_banned_users USING (user_id)
), per_user AS (
    SELECT date, user_id, ad_id, count(*) AS click_count FROM usable GROUP BY ALL
), per_province AS (
    SELECT date, province, ad_id, count(*) AS click_count FROM unbanned GROUP BY ALL
)
SELECT table_name, date, hour, minute, province, city, user_id, ad_id, click_count FROM (
    SELECT 'ad_user_click_count' AS table_name, * FROM per_user
    UNION ALL BY NAME
    SELECT DISTINCT 'ad_blacklist' AS table_name, user_id FROM per_user WHERE click_count >= 20
    UNION ALL BY NAME
    SELECT 'ad_stat' AS table_name, date, province, city, ad_id, count(*) AS click_count FROM unbanned GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'ad_province_top3' AS table_name, * FROM per_province
    QUALIFY row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) <= 3
    UNION ALL BY NAME
    SELECT 'ad_click_trend' AS table_name, date, hour, minute, ad_id, count(*) AS click_count FROM unbanned GROUP BY ALL
)
