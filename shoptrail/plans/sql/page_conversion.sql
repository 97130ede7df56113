SELECT
    f.task_id, step, page AS from_page, next AS to_page,
    count(page_id) AS from_views, count(*) FILTER (next_page = next) AS transitions,
    transitions / nullif(from_views, 0) AS convert_rate
FROM flow_pages f LEFT JOIN task_views v ON v.task_id = f.task_id AND v.page_id = f.page
WHERE task_type = 'page' AND next IS NOT NULL
GROUP BY f.task_id, step, page, next
