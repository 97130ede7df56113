SELECT
    task_id, area, (SELECT min(area_level) FROM city_info other WHERE other.area = ranked.area) AS area_level,
    rank, product_id, city_infos, click_count, product_name, product_status
FROM (
    SELECT
        task_id, area, click_product_id AS product_id, count(*) AS click_count,
        coalesce(string_agg(DISTINCT city_name, ',' ORDER BY city_name), '') AS city_infos,
        row_number() OVER (PARTITION BY task_id, area ORDER BY count(*) DESC, click_product_id)::INT AS rank
    FROM task_actions JOIN valid_tasks USING (task_id) JOIN city_info USING (city_id)
    WHERE task_type = 'product' AND click_product_id IS NOT NULL AND area IS NOT NULL
    GROUP BY task_id, area, click_product_id
) ranked LEFT JOIN products USING (product_id)
WHERE rank <= 3
