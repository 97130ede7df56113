WITH first_clicks AS (
    SELECT click_product_id AS product_id, user_id, min(time) AS time FROM actions
    WHERE click_product_id IS NOT NULL AND user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
), order_lines AS (
    SELECT user_id, time, unnest(ordered_products) AS product_id FROM actions
), pay_lines AS (
    SELECT user_id, time, unnest(paid_products) AS product_id FROM actions
)
SELECT
    product_id, count(*) AS clicking_users, count(*) FILTER (ordered) AS ordering_users,
    count(*) FILTER (ordered AND paid) AS paying_users, ordering_users / clicking_users AS order_rate
FROM (
    SELECT
        product_id,
        EXISTS (
            FROM order_lines o WHERE o.user_id = c.user_id AND o.product_id = c.product_id AND o.time >= c.time
        ) AS ordered,
        EXISTS (
            FROM pay_lines p WHERE p.user_id = c.user_id AND p.product_id = c.product_id AND p.time >= c.time
        ) AS paid
    FROM first_clicks c
) GROUP BY product_id
