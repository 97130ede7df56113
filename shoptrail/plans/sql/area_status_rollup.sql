WITH product_events AS (
    SELECT city_id, click_product_id AS product_id, 'click' AS kind FROM actions WHERE click_product_id IS NOT NULL
    UNION ALL SELECT city_id, unnest(ordered_products), 'order' FROM actions
    UNION ALL SELECT city_id, unnest(paid_products), 'pay' FROM actions
)
SELECT
    CASE grouping(area, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'area' ELSE 'all' END AS level,
    area, city_id, product_status, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    count(DISTINCT product_id) AS products
FROM product_events JOIN city_info USING (city_id) LEFT JOIN products USING (product_id)
GROUP BY product_status, ROLLUP (area, city_id)
