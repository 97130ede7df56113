SELECT
    log_day AS date, user_id, session_id, page_id, time AS action_time, keyword AS search_keyword,
    click_category_id, click_product_id, ordered_categories AS order_category_ids,
    ordered_products AS order_product_ids, paid_categories AS pay_category_ids,
    paid_products AS pay_product_ids, city_id
FROM actions
