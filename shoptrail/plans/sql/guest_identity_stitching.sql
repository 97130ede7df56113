WITH marked AS MATERIALIZED (
    SELECT
        *, row_number() OVER () AS number,
        user_id IS NULL OR user_id IN (SELECT user_id FROM user_info WHERE username = 'guest') AS anonymous
    FROM actions
), nearest AS (
    SELECT a.number, s.user_id AS found, CASE WHEN s.time <= a.time THEN 'earlier' ELSE 'later' END AS direction
    FROM marked a JOIN marked s USING (session_id)
    WHERE a.anonymous AND NOT s.anonymous AND a.time IS NOT NULL AND s.time IS NOT NULL
        AND session_id != repeat('0', 32)
    QUALIFY row_number() OVER (
        PARTITION BY a.number ORDER BY direction, abs(date_diff('second', s.time, a.time)), s.user_id
    ) = 1
)
SELECT
    date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
    CASE WHEN anonymous THEN found ELSE user_id END AS resolved_user_id,
    CASE WHEN anonymous THEN coalesce(direction, 'none') ELSE 'own' END AS basis
FROM marked LEFT JOIN nearest USING (number)
