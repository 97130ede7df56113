SELECT
    task_id, if(t.task_id IS NULL, 'rejected', 'done') AS outcome,
    t.session_count, t.action_count, t.visit_seconds, t.sample_sessions
FROM task LEFT JOIN (
    SELECT
        task_id, count(session_id) AS session_count,
        coalesce(sum(step_length), 0)::BIGINT AS action_count,
        coalesce(sum(visit_length), 0)::BIGINT AS visit_seconds,
        count(draw) AS sample_sessions
    FROM valid_tasks LEFT JOIN cohorts USING (task_id) LEFT JOIN samples USING (task_id, session_id)
    GROUP BY task_id
) t USING (task_id)
WHERE task_type = 'session' AND finish_time IS NULL
