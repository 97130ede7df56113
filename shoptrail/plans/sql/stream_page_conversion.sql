SELECT
    time::DATE AS view_day, step, page AS from_page, next AS to_page, count(*) AS from_views,
    count(*) FILTER (next_page = next) AS transitions, transitions / from_views AS convert_rate
FROM flow_pages f JOIN task_views v ON v.task_id = f.task_id AND v.page_id = f.page
WHERE f.task_id = 3 AND next IS NOT NULL
GROUP BY view_day, step, page, next
