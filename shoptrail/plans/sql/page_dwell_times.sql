SELECT
    page_id, len(seconds) AS dwells, list_avg(seconds) AS mean_seconds,
    seconds[(dwells + 1) // 2] AS median_seconds, seconds[(9 * dwells + 9) // 10] AS p90_seconds
FROM (
    SELECT page_id, list_sort(list(date_diff('second', time, next_time))) AS seconds
    FROM path_views WHERE next_time IS NOT NULL GROUP BY page_id
)
