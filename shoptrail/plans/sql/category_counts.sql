SELECT
    log_day, category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
FROM category_events GROUP BY ALL
