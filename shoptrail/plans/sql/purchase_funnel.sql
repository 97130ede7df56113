WITH searches AS (
    SELECT session_id, min(time) AS searched FROM actions WHERE keyword IS NOT NULL GROUP BY ALL
), later_clicks AS (
    SELECT session_id, min(time) AS clicked FROM actions JOIN searches USING (session_id)
    WHERE click_product_id IS NOT NULL AND time >= searched GROUP BY ALL
), later_orders AS (
    SELECT session_id, min(time) AS ordered FROM actions JOIN later_clicks USING (session_id)
    WHERE is_order AND time >= clicked GROUP BY ALL
), later_payments AS (
    SELECT session_id, min(time) AS paid FROM actions JOIN later_orders USING (session_id)
    WHERE is_payment AND time >= ordered GROUP BY ALL
)
SELECT
    start_time::DATE AS start_day, count(*) AS sessions, count(searched) AS searched, count(clicked) AS clicked,
    count(ordered) AS ordered, count(paid) AS paid
FROM sessions
LEFT JOIN searches USING (session_id) LEFT JOIN later_clicks USING (session_id)
LEFT JOIN later_orders USING (session_id) LEFT JOIN later_payments USING (session_id)
WHERE start_time IS NOT NULL GROUP BY start_day
