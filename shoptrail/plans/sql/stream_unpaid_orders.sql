WITH used AS (
    FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL
), payments AS (
    SELECT user_id, time, unnest(paid_products) AS product_id FROM used
)
SELECT DISTINCT user_id, product_id, order_time, order_time + INTERVAL 24 HOURS < (SELECT max(time) FROM used) AS overdue
FROM (SELECT user_id, unnest(ordered_products) AS product_id, time AS order_time FROM used) line
WHERE NOT EXISTS (
    FROM payments p
    WHERE p.user_id = line.user_id AND p.product_id = line.product_id
        AND p.time BETWEEN order_time AND order_time + INTERVAL 24 HOURS
)
