WITH members AS (
    SELECT task_id, list_distinct(list(session_id)) AS session_ids, list_distinct(list(user_id)) AS user_ids
    FROM valid_tasks t LEFT JOIN cohorts USING (task_id) WHERE t.task_type = 'session' GROUP BY task_id
)
SELECT
    a.task_id AS task_a, b.task_id AS task_b,
    len(list_intersect(a.session_ids, b.session_ids)) AS shared_sessions,
    len(list_intersect(a.user_ids, b.user_ids)) AS shared_users,
    shared_users / nullif(len(list_distinct(a.user_ids || b.user_ids)), 0) AS user_jaccard
FROM members a JOIN members b ON a.task_id < b.task_id
