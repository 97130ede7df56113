SELECT
    keyword, next_keyword, count(*) AS refinements, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM (
    SELECT *, lead(keyword) OVER (PARTITION BY session_id ORDER BY time, keyword) AS next_keyword
    FROM (
        SELECT DISTINCT session_id, time, keyword
        FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL AND keyword IS NOT NULL
    )
)
WHERE keyword <> next_keyword GROUP BY keyword, next_keyword
