SELECT
    log_day, count(*) AS total_rows, count(*) - count(DISTINCT actions) AS repeated_rows,
    count(*) FILTER (session_id IS NULL) AS no_session,
    count(*) FILTER (time IS NULL) AS untimed,
    count(*) FILTER (time::DATE < log_day) AS late,
    count(*) FILTER (len([
        ids FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
        IF NOT regexp_full_match(ids, '( *\d{1,18} *(, *\d{1,18} *)*)?')
    ]) > 0) AS bad_lists,
    count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
    count(click_product_id) FILTER (click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
    count(city_id) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
FROM actions GROUP BY log_day
