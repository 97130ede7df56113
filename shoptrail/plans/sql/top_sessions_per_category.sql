SELECT
    rank AS category_rank, category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS session_rank,
    session_id, user_id, count(*) AS click_count
FROM cohort_events JOIN category_ranks USING (task_id, category_id)
WHERE task_id = 1 AND rank <= 10 AND kind = 'click'
GROUP BY rank, category_id, session_id, user_id
QUALIFY session_rank <= 10
