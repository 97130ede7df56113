WITH daily AS (
    SELECT time::DATE AS day, keyword, count(DISTINCT session_id) AS n
    FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL
)
SELECT
    now.day AS search_day,
    row_number() OVER (PARTITION BY now.day ORDER BY now.n - coalesce(earlier.n, 0) DESC, now.keyword)::INT AS rank,
    now.keyword, now.n AS sessions, coalesce(earlier.n, 0) AS previous_sessions
FROM daily now LEFT JOIN daily earlier ON earlier.keyword = now.keyword AND earlier.day = now.day - 1
WHERE now.n > coalesce(earlier.n, 0) QUALIFY rank <= 10
