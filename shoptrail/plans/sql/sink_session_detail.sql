FROM details SEMI JOIN (FROM samples WHERE task_type = 'session') USING (task_id, session_id)
