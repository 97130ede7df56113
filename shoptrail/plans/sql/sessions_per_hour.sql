SELECT task_id, start_day, start_hour, session_count FROM quotas WHERE task_id = 1
