SELECT
    time::DATE AS action_day, count(*) AS stored_rows, count(*) FILTER (filed > time::DATE) AS late_rows,
    sum(copies - 1)::BIGINT AS dropped_copies, max(filed) AS last_date
FROM (
    SELECT * EXCLUDE (date, log_day), min(log_day) AS filed, count(*) AS copies
    FROM actions WHERE time IS NOT NULL AND log_day IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
