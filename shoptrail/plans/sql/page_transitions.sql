SELECT
    page_id AS from_page, next_page AS to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS probability
FROM path_views GROUP BY page_id, next_page
