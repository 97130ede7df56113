SELECT * EXCLUDE (task_type) FROM length_stats WHERE task_type = 'session'
