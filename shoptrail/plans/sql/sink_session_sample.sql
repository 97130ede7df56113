SELECT task_id, session_id, start_time, search_keywords, click_category_ids
FROM samples WHERE task_type = 'session'
