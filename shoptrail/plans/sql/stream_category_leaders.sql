SELECT
    action_day,
    row_number() OVER (
        PARTITION BY action_day ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    category_id, click_count, order_count, pay_count
FROM (
    SELECT
        time::DATE AS action_day, category_id, count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events WHERE time IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
