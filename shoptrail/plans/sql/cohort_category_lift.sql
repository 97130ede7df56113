WITH clicked AS (
    SELECT task_id, session_id, click_category_id AS category_id, c.step_length IS NOT NULL AS member
    FROM task_actions LEFT JOIN cohorts c USING (task_id, session_id)
    WHERE task_id IN (SELECT task_id FROM valid_tasks WHERE task_type = 'session')
        AND session_id IS NOT NULL AND click_category_id IS NOT NULL AND click_product_id IS NOT NULL
), sides AS (
    SELECT
        task_id, count(DISTINCT session_id) FILTER (member) AS cohort_size,
        count(DISTINCT session_id) FILTER (NOT member) AS other_size
    FROM clicked GROUP BY ALL
), shares AS (
    SELECT
        task_id, category_id, count(DISTINCT session_id) FILTER (member) AS cohort_sessions,
        count(DISTINCT session_id) FILTER (NOT member) AS other_sessions,
        cohort_sessions / nullif(cohort_size, 0) AS cohort_share, other_sessions / nullif(other_size, 0) AS other_share,
        (cohort_sessions + other_sessions) / (cohort_size + other_size) AS pooled,
        sqrt(pooled * (1 - pooled) * (1 / nullif(cohort_size, 0) + 1 / nullif(other_size, 0))) AS standard_error
    FROM clicked JOIN sides USING (task_id) GROUP BY task_id, category_id, cohort_size, other_size
)
SELECT
    * EXCLUDE (pooled, standard_error), cohort_share / nullif(other_share, 0) AS lift,
    (cohort_share - other_share) / nullif(standard_error, 0) AS z_score
FROM shares
