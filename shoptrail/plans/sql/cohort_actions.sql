FROM details SEMI JOIN cohorts USING (task_id, session_id) WHERE task_id = 1
