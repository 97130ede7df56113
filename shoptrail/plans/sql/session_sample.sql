SELECT * EXCLUDE (task_type) FROM samples WHERE task_id = 2
