FROM details SEMI JOIN samples USING (task_id, session_id) WHERE task_id = 2
