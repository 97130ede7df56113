WITH RECURSIVE reached AS (
    SELECT DISTINCT task_id, session_id, 0 AS step, 0::BIGINT AS place FROM task_views
    UNION ALL
    SELECT r.task_id, r.session_id, f.step, min(v.place)
    FROM reached r
    JOIN flow_pages f ON f.task_id = r.task_id AND f.step = r.step + 1
    JOIN task_views v
        ON v.task_id = r.task_id AND v.session_id = r.session_id AND v.page_id = f.page AND v.place > r.place
    GROUP BY ALL
)
SELECT
    task_id, step, page AS page_id, count(session_id) AS sessions,
    count(session_id) / nullif(lag(count(session_id)) OVER (PARTITION BY task_id ORDER BY step), 0) AS step_rate
FROM flow_pages LEFT JOIN reached USING (task_id, step)
WHERE task_type = 'page' GROUP BY task_id, step, page
