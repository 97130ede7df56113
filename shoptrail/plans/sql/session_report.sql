SELECT * EXCLUDE (task_type) FROM length_stats WHERE task_id IN (1, 2)
