SELECT
    time::DATE AS pay_day, ad_id, count(*) AS payments, count(DISTINCT user_id) AS paying_users,
    sum(len(paid_products))::BIGINT AS paid_entries
FROM (
    SELECT
        *,
        (
            SELECT ad_id FROM clicks
            WHERE clicks.user_id = payment.user_id AND click_time BETWEEN time - INTERVAL 24 HOURS AND time
            ORDER BY click_time DESC, click_id DESC LIMIT 1
        ) AS ad_id
    FROM (SELECT DISTINCT * FROM actions WHERE is_payment AND time IS NOT NULL AND user_id IS NOT NULL) payment
)
GROUP BY ALL
