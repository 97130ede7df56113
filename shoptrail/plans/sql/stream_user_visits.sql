WITH gaps AS (
    SELECT *, date_diff('second', lag(time) OVER (PARTITION BY user_id ORDER BY time), time) AS gap
    FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT
    user_id, min(time) AS visit_start, max(time) AS visit_end, count(*) AS actions,
    count(*) FILTER (is_payment) AS payments
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM gaps)
GROUP BY user_id, visit
