SELECT *, (SELECT count(*) FROM task_actions WHERE task_id = 1) AS log_rows
FROM task SEMI JOIN valid_tasks USING (task_id) WHERE task_id = 1
