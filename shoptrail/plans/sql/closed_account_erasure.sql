WITH visited AS (
    SELECT session_id FROM actions ANTI JOIN user_info USING (user_id) WHERE user_id IS NOT NULL
), remaining AS (
    SELECT session_id, user_id, log_day, time FROM actions SEMI JOIN user_info USING (user_id)
    UNION ALL
    SELECT session_id, user_id, log_day, time FROM actions ANTI JOIN visited USING (session_id) WHERE user_id IS NULL
), filed AS (
    SELECT 'actions' AS table_name, log_day AS stored_day, user_id, false AS later FROM actions
    UNION ALL SELECT 'actions', log_day, user_id, true FROM remaining
    UNION ALL SELECT 'ad_clicks', received_time::DATE, user_id, false FROM ad_clicks
    UNION ALL SELECT 'ad_clicks', received_time::DATE, user_id, true FROM ad_clicks
        WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM user_info)
    UNION ALL SELECT 'sessions', start_time::DATE, user_id, false FROM sessions
    UNION ALL SELECT 'sessions', min(time)::DATE, min(user_id), true FROM remaining
        WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT
    table_name, stored_day,
    count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT later) AS users_before, count(DISTINCT user_id) FILTER (later) AS users_after
FROM filed GROUP BY ALL
