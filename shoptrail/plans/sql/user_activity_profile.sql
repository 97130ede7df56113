SELECT
    u.user_id, count(a.user_id) AS actions, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (is_order) AS order_rows, count(*) FILTER (is_payment) AS payment_rows,
    len(list_distinct(flatten(list(coalesce(a.paid_products, []))))) AS paid_products,
    count(DISTINCT time::DATE) AS active_days, max(time) AS last_seen,
    (
        SELECT click_category_id FROM actions own
        WHERE own.user_id = u.user_id AND click_category_id IS NOT NULL AND click_product_id IS NOT NULL
        GROUP BY click_category_id ORDER BY count(*) DESC, click_category_id LIMIT 1
    ) AS favourite_category
FROM user_info u LEFT JOIN actions a ON a.user_id = u.user_id GROUP BY u.user_id
