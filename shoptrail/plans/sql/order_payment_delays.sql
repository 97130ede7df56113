SELECT
    pay_day, count(*) AS paid_lines, count(delay) AS ordered_lines,
    count(*) FILTER (delay <= 60) AS within_minute, count(*) FILTER (delay <= 3600) AS within_hour,
    count(*) FILTER (delay <= 86400) AS within_day, avg(delay) AS mean_delay_seconds
FROM (
    SELECT paid.time::DATE AS pay_day, min(date_diff('second', ordered.time, paid.time)) AS delay
    FROM (SELECT user_id, time, unnest(paid_products) AS product FROM actions) paid
    LEFT JOIN (SELECT user_id, time, unnest(ordered_products) AS product FROM actions) ordered
        ON paid.user_id = ordered.user_id AND paid.product = ordered.product AND ordered.time <= paid.time
    WHERE paid.user_id IS NOT NULL AND paid.time IS NOT NULL GROUP BY paid.user_id, paid.time, paid.product
) GROUP BY pay_day
