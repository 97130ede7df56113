SELECT
    start_time::DATE AS start_day, count(*) AS sessions, sum(step_length)::BIGINT AS actions,
    sum(visit_length)::BIGINT AS visit_seconds, count(*) FILTER (step_length = 1) AS one_step_sessions,
    count(*) FILTER (visit_length > 1800) AS long_sessions, count(*) FILTER (pays) AS paying_sessions
FROM sessions GROUP BY ALL
