SELECT
    session_id, min(user_id) AS user_id, min(time) AS start_time, max(time) AS end_time,
    coalesce(date_diff('second', min(time), max(time)), 0) AS visit_length, count(*) AS step_length,
    count(DISTINCT keyword) AS keyword_count, min(log_day) AS first_date, max(log_day) AS last_date
FROM actions WHERE session_id IS NOT NULL AND log_day IS NOT NULL GROUP BY session_id
