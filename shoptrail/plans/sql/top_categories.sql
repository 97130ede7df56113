FROM category_ranks WHERE task_id = 1 AND rank <= 10
