WITH active AS (
    SELECT DISTINCT user_id, time::DATE AS day, min(time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT
    action_day, count(DISTINCT user_id) FILTER (day = action_day) AS users_1d,
    count(DISTINCT user_id) FILTER (day > action_day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = action_day) AS new_users
FROM (SELECT DISTINCT day AS action_day FROM active) JOIN active ON day BETWEEN action_day - 27 AND action_day
GROUP BY action_day
