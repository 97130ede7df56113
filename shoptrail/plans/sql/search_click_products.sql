SELECT
    keyword, row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, click_product_id)::INT AS rank,
    click_product_id AS product_id, count(*) AS click_count,
    (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS keyword_clicks
FROM credited_clicks GROUP BY keyword, click_product_id QUALIFY rank <= 3
