FROM quotas WHERE task_id IN (1, 2)
