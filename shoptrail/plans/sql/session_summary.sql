SELECT session_id, user_id, search_keywords, click_category_ids, start_time, end_time, visit_length, step_length
FROM sessions JOIN (
    SELECT
        session_id, list_sort(list_distinct(list(keyword))) AS search_keywords,
        list_sort(list_distinct(list(click_category_id))) AS click_category_ids
    FROM actions GROUP BY session_id
) USING (session_id)
