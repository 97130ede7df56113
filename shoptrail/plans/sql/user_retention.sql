WITH firsts AS (
    SELECT user_id, min(time)::DATE AS first_day, count(*) OVER (PARTITION BY min(time)::DATE) AS first_day_users
    FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY user_id
)
SELECT
    first_day, (time::DATE - first_day)::INT AS days_later, count(DISTINCT user_id) AS active_users,
    first_day_users, active_users / first_day_users AS retention
FROM actions JOIN firsts USING (user_id) WHERE time IS NOT NULL GROUP BY first_day, days_later, first_day_users
