SELECT
    task_id, position::INT AS position, filter_name, is_set, count(session_id) AS candidates,
    count(session_id) FILTER (verdicts[position] IS NOT FALSE) AS passed_alone,
    count(session_id) FILTER (NOT list_contains(verdicts[:position], false)) AS passed_so_far
FROM (
    SELECT
        task_id, unnest(range(1, 7)) AS position,
        unnest(['age', 'professional', 'city', 'sex', 'keyword', 'category']) AS filter_name,
        unnest([
            start_age + end_age IS NOT NULL, professionals IS NOT NULL, cities IS NOT NULL,
            sex IS NOT NULL, keywords IS NOT NULL, category_ids IS NOT NULL
        ]) AS is_set
    FROM valid_tasks WHERE task_type = 'session'
) LEFT JOIN candidates USING (task_id)
GROUP BY ALL
